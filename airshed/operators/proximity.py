"""Exact nearest-neighbour search and distance clustering that scale near-linearly in dense areas.

Both operate on a `position` struct. Identical positions are processed once and the grid is refined
in dense areas, which avoids all-pairs comparisons between dense cells.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.functions import geo
from airshed.operators.components import connected_components
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

# Distances are compared in whole metres, so a point up to this much farther away may still tie.
_TIE_TOLERANCE_M = 1.001

# A one-metre cell with at least this many points is dense, so its smallest ids are searched first.
_DENSE_CELL_THRESHOLD = 64

# Points sampled per cell when comparing two cells. Inconclusive pairs are subdivided.
_POINTS_PER_CELL = 24

# After this many subdivisions a cell is smaller than the precision of the coordinates.
_MAX_SPLITS = 40


def find_nearest_neighbours(points_df: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Find the `k` nearest other ids within the radius for each `id`; smaller ids win ties.

    Returns `id`, `place` (1-based rank), `neighbour` and `distance_m`. `points_df` is scanned
    multiple times.
    """
    k_with_self = k + 1
    max_radius = radius_m + _TIE_TOLERANCE_M
    max_level = int(math.log2(max_radius))
    cell_size = max_radius / F.pow(2, "level")

    # Of the ids that share a position, only the smallest k + 1 can be selected as neighbours.
    sites_df = _top_n_per_group(points_df, ["position"], ["id"], k_with_self)
    sites_df = materialize(
        sites_df.withColumn("point", geo.to_cartesian(col("position"))), "sites"
    )
    targets_df = sites_df.withColumn("level", explode(sequence(lit(0), lit(max_level))))
    targets_df = targets_df.withColumn("cell", geo.grid_cell(col("point"), cell_size))
    search_radii_df = _compute_search_radius(targets_df, k_with_self, radius_m)
    colocated_df = _find_colocated_neighbours(sites_df, k_with_self)
    if colocated_df is not None:
        search_radii_df = search_radii_df.join(colocated_df, "position", "left_anti")
    queries_df = (
        search_radii_df.withColumn(
            "level", floor(log2(max_radius / col("reach"))).cast("int")
        )
        .withColumn("point", geo.to_cartesian(col("position")))
        .withColumn(
            "cell",
            explode(geo.neighbouring_cells(col("point"), col("reach"), cell_size)),
        )
    )
    candidates_df = targets_df.select(
        "level", "cell", struct("id", "position", "point").alias("target")
    )
    euclidean_distance = geo.length(
        *[col("point")[a] - col("target.point")[a] for a in geo.AXES]
    )
    pairs_df = (
        queries_df.join(candidates_df.hint("merge"), ["level", "cell"])
        .filter(euclidean_distance <= col("reach"))
        .select(
            "position",
            geo.distance_m(col("position"), col("target.position")).alias("distance_m"),
            col("target.id").alias("neighbour"),
        )
        .filter(col("distance_m") <= radius_m)
    )
    nearest_df = (
        _top_n_per_group(
            pairs_df, ["position"], ["distance_m", "neighbour"], k_with_self
        )
        .groupBy("position")
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour"))).alias("closest")
        )
    )
    if colocated_df is not None:
        nearest_df = nearest_df.unionByName(colocated_df)
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    return (
        join_lookup(points_df, nearest_df, ["position"])
        .select("id", posexplode(neighbours).alias("index", "near"))
        .select(
            "id", (col("index") + 1).alias("place"), "near.neighbour", "near.distance_m"
        )
    )


def _find_colocated_neighbours(sites_df: DataFrame, k: int) -> DataFrame | None:
    """Find neighbours for positions with `k` points at distance 0, or None if no cell is dense.

    Ties go to the smallest ids, so only each cell's smallest ids are checked. A result is kept
    only if no unchecked id could belong in it. All other positions fall back to the full search.
    """
    cell_size = 1.0
    gridded_df = sites_df.withColumn("cell", geo.grid_cell(col("point"), cell_size))
    if (
        gridded_df.groupBy("cell")
        .count()
        .filter(col("count") >= _DENSE_CELL_THRESHOLD)
        .isEmpty()
    ):
        return None
    cell_candidates = _top_n_per_group(
        gridded_df, ["cell"], ["id"], _DENSE_CELL_THRESHOLD
    ).groupBy("cell")
    cell_candidates = cell_candidates.agg(
        sort_array(collect_list(struct("id", "position"))).alias("least")
    )

    def to_neighbour(target: Column) -> Column:
        distance = geo.distance_m(col("position"), target["position"])
        return struct(distance.alias("distance_m"), target["id"].alias("neighbour"))

    colocated = F.filter(
        transform("least", to_neighbour), lambda candidate: candidate["distance_m"] == 0
    )
    nearest = F.slice(sort_array(flatten(collect_list(F.slice(colocated, 1, k)))), 1, k)
    kth_neighbour_id = get("closest", k - 1)["neighbour"]
    queries_df = sites_df.withColumn(
        "cell",
        explode(geo.neighbouring_cells(col("point"), _TIE_TOLERANCE_M / 2, cell_size)),
    )
    resolved_df = (
        join_lookup(
            queries_df.select("position", "cell").distinct(), cell_candidates, ["cell"]
        )
        .groupBy("position")
        .agg(
            nearest.alias("closest"),
            F.min(get("least", _DENSE_CELL_THRESHOLD - 1)["id"]).alias("tried_to"),
        )
        .filter(kth_neighbour_id <= coalesce("tried_to", kth_neighbour_id))
    )
    return materialize(resolved_df.drop("tried_to"), "crowds")


def _compute_search_radius(targets_df: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Bound each position's search radius by the far corner of a box with at least `k` points."""
    bounding_boxes_df = (
        targets_df.groupBy("level", "cell")
        .agg(
            count("*").alias("points"),
            struct(*[F.min(f"point.{axis}").alias(axis) for axis in geo.AXES]).alias(
                "low"
            ),
            struct(*[F.max(f"point.{axis}").alias(axis) for axis in geo.AXES]).alias(
                "high"
            ),
        )
        .filter(col("points") >= k)
    )
    point = col("point")
    low = col("low")
    high = col("high")
    corner_distance = geo.length(
        *[greatest(point[a] - low[a], high[a] - point[a]) for a in geo.AXES]
    )
    return (
        join_lookup(targets_df, bounding_boxes_df, ["level", "cell"], "left")
        .groupBy("position")
        .agg(
            (least(F.min(corner_distance), lit(radius_m)) + _TIE_TOLERANCE_M).alias(
                "reach"
            )
        )
    )


def cluster_by_distance(
    points_df: DataFrame, group_col: str, radius_m: int
) -> DataFrame:
    """Add a `cluster` label using single-linkage clustering.

    Two rows are linked if they have the same `group_col` value and are at most `radius_m` apart.
    Cells are small enough that all points in a cell are linked, which reduces the problem to
    connected components over cells. `points_df` is scanned multiple times.
    """
    cell_size = (radius_m + 0.25) / 1.75
    point = geo.to_cartesian(col("position"))
    gridded_df = points_df.withColumn(
        "node", struct(group_col, geo.grid_cell(point, cell_size).alias("cell"))
    )
    sites_df = (
        gridded_df.select("node", "position").distinct().withColumn("point", point)
    )
    components_df = connected_components(
        _find_linked_cells(sites_df, group_col, radius_m, cell_size)
    )
    labelled_df = join_lookup(gridded_df, components_df, ["node"], "left")
    return labelled_df.select(
        *points_df.columns, coalesce("component", "node").alias("cluster")
    )


def _find_linked_cells(
    sites_df: DataFrame, group_col: str, radius_m: int, cell_size: float
) -> DataFrame:
    """Return edges between nodes that have points within the radius of each other.

    Two cells are linked if any pair of their sampled points is within the radius, and unlinked if
    none is and both samples are complete. Otherwise both cells are subdivided and compared again.
    """
    search_radius = radius_m + _TIE_TOLERANCE_M
    left, right = col("one"), col("other")
    any_within_radius = exists(
        left["sample"],
        lambda left_pos: exists(
            right["sample"],
            lambda right_pos: geo.distance_m(left_pos, right_pos) <= radius_m,
        ),
    )
    node_pair = struct(left["node"].alias("one"), right["node"].alias("other"))

    edge_dfs = []
    pairs_df = _pair_neighbouring_cells(
        _sample_cell_points(sites_df, cell_size), group_col, cell_size, search_radius
    )
    for _ in range(_MAX_SPLITS):
        compared_df = materialize(
            pairs_df.filter(
                geo.min_cell_distance_m(left["cell"], right["cell"], cell_size)
                <= search_radius
            )
            .select(
                node_pair.alias("nodes"),
                struct("one.node", "one.cell").alias("one_parent"),
                struct("other.node", "other.cell").alias("other_parent"),
                when(any_within_radius, True)
                .when(~(left["whole"] & right["whole"]), False)
                .alias("linked"),
            )
            .filter(col("linked").isNotNull()),
            "cell-pairs",
        )
        edge_dfs.append(compared_df.filter("linked").select("nodes"))
        unresolved_df = compared_df.filter("not linked").join(
            edge_dfs[-1], "nodes", "left_anti"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs).select("nodes.*")
        pairs_df = _subdivide_cell_pairs(unresolved_df, sites_df, cell_size)
        cell_size /= 2
    raise RuntimeError(
        f"some cells are neither linked nor apart after {_MAX_SPLITS} splits"
    )


def _sample_cell_points(
    sites_df: DataFrame, cell_size: float, *passthrough_cols: str
) -> DataFrame:
    """Return one `box` per non-empty cell: its node, sampled positions and a completeness flag."""
    keys = [*passthrough_cols, "node", "cell"]
    gridded_df = sites_df.withColumn("cell", geo.grid_cell(col("point"), cell_size))
    return (
        _top_n_per_group(
            gridded_df, keys, [xxhash64("position"), "position"], _POINTS_PER_CELL
        )
        .groupBy(*keys)
        .agg(
            collect_list("position").alias("sample"),
            (count("*") < _POINTS_PER_CELL).alias("whole"),
        )
        .select(
            *passthrough_cols, struct("node", "cell", "sample", "whole").alias("box")
        )
    )


def _pair_neighbouring_cells(
    cells_df: DataFrame, group_col: str, cell_size: float, search_radius: float
) -> DataFrame:
    """Pair nearby cells by joining on blocks of 64 cells, which bounds each cell's fan-out."""
    block_size = 4 * cell_size
    centre = struct(
        *[((col("box.cell")[a] + 0.5) * cell_size).alias(a) for a in geo.AXES]
    )
    group_key = col("box.node")[group_col].alias("group")
    candidates_df = cells_df.select(
        group_key,
        geo.grid_cell(centre, block_size).alias("district"),
        col("box").alias("other"),
    )
    queries_df = cells_df.select(
        group_key,
        explode(
            geo.neighbouring_cells(centre, search_radius + cell_size, block_size)
        ).alias("district"),
        col("box").alias("one"),
    )
    return queries_df.join(candidates_df, ["group", "district"]).filter(
        "one.cell < other.cell"
    )


def _subdivide_cell_pairs(
    unresolved_df: DataFrame, sites_df: DataFrame, cell_size: float
) -> DataFrame:
    """Replace each cell pair with up to 64 pairs of their non-empty child cells."""
    parents_df = unresolved_df.select(
        explode(array("one_parent", "other_parent")).alias("parent")
    )
    parent = struct("node", geo.grid_cell(col("point"), cell_size).alias("cell"))
    parent_sites_df = join_lookup(
        sites_df.withColumn("parent", parent), parents_df.distinct(), ["parent"]
    )
    children_df = _sample_cell_points(parent_sites_df, cell_size / 2, "parent")
    return unresolved_df.join(children_df.toDF("one_parent", "one"), "one_parent").join(
        children_df.toDF("other_parent", "other"), "other_parent"
    )


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )
