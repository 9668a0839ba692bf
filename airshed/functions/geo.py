"""Great-circle distances and a spatial grid for proximity searches.

A position is a struct of latitude and longitude in degrees. The grid uses cubic cells in 3D
Cartesian space, so the poles and the antimeridian need no special handling. A chord is never
longer than its arc, so searching by Euclidean distance produces no false negatives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two positions, rounded to whole metres."""
    sin_half_dlat = sin(radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    half_chord = least(
        sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        ),
        lit(1.0),
    )
    return floor(2 * EARTH_RADIUS_M * asin(half_chord) + 0.5)


def to_cartesian(position: Column) -> Column:
    """Convert a position to Earth-centred x, y and z coordinates in metres."""
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return struct(
        (EARTH_RADIUS_M * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * sin(latitude)).alias("z"),
    )


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(x * x + y * y + z * z)


def grid_cell(point: Column, cell_size_m: Column | float) -> Column:
    """Return the grid cell that contains a Cartesian point."""
    return struct(*[floor(point[axis] / cell_size_m).alias(axis) for axis in AXES])


def neighbouring_cells(
    point: Column, radius_m: Column | float, cell_size_m: Column | float
) -> Column:
    """Return candidate cells for a radius search around a point: at most 27 if cell size >= radius."""
    xs, ys, zs = (
        sequence(
            floor((point[axis] - radius_m) / cell_size_m),
            floor((point[axis] + radius_m) / cell_size_m),
        )
        for axis in AXES
    )

    def build_z_cells(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(xs, lambda x: flatten(transform(ys, lambda y: build_z_cells(x, y))))
    )


def min_cell_distance_m(cell_a: Column, cell_b: Column, cell_size_m: float) -> Column:
    """Return the minimum distance in metres between points in two grid cells."""
    axis_gaps = [
        greatest(F.abs(cell_a[axis] - cell_b[axis]) - 1, lit(0)) for axis in AXES
    ]
    return length(*[gap * cell_size_m for gap in axis_gaps])
