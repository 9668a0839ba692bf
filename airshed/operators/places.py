"""Geospatial station analysis: nearest neighbours, entity resolution and pollution hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, when

from airshed.functions.numbers import round_for_comparison, is_finite
from airshed.functions.times import utc_date
from airshed.operators import proximity
from airshed.operators.components import connected_components
from airshed.operators.readings import STATION_KEYS, filter_particulates
from airshed.operators.relational import join_lookup
from airshed.pollutants import HIGH_PM25_THRESHOLD
from airshed.sources.workspace import materialize


def get_latest_positions(archive_df: DataFrame) -> DataFrame:
    """Return each station's most recently reported valid `position`."""
    positions_df = (
        archive_df.dropna(subset=list(STATION_KEYS))
        .filter(col("latitude").between(-90, 90) & col("longitude").between(-180, 180))
        .groupBy(*STATION_KEYS, "latitude", "longitude")
        .agg(F.max("kafka_timestamp").alias("seen_at"))
    )
    latest = F.max(struct("seen_at", "latitude", "longitude"))
    return positions_df.groupBy(*STATION_KEYS).agg(
        latest.dropFields("seen_at").alias("position")
    )


def find_nearest_stations(
    positions_df: DataFrame, k: int = 3, radius_m: int = 10_000
) -> DataFrame:
    """Find each station's `k` nearest neighbours within the radius, regardless of city."""
    points_df = materialize(
        positions_df.select(struct(*STATION_KEYS).alias("id"), "position"), "positions"
    )
    return proximity.find_nearest_neighbours(points_df, k, radius_m).select(
        "id.*",
        "place",
        col("neighbour.city").alias("neighbour_city"),
        col("neighbour.location").alias("neighbour_location"),
        "distance_m",
    )


def resolve_station_identities(archive_df: DataFrame) -> DataFrame:
    """Group names transitively linked by identical coordinates into one physical station."""
    has_coordinates = is_finite("latitude") & is_finite("longitude")
    positions_df = materialize(
        archive_df.dropna(subset=list(STATION_KEYS))
        .select(*STATION_KEYS, "latitude", "longitude")
        .distinct()
        .select(
            struct(*STATION_KEYS).alias("node"),
            when(has_coordinates, struct("latitude", "longitude")).alias("position"),
        ),
        "sightings",
    )

    # Linking each name to the smallest name at its position gives the same components as all pairs.
    geolocated_df = positions_df.filter(col("position").isNotNull())
    hubs_df = geolocated_df.groupBy("position").agg(F.min("node").alias("other"))
    edges_df = join_lookup(geolocated_df, hubs_df, ["position"]).withColumnRenamed(
        "node", "one"
    )
    components_df = connected_components(edges_df)
    clustered_df = (
        positions_df.select("node")
        .distinct()
        .join(components_df, "node", "left")
        .select("node.*", coalesce("component", "node").alias("cluster"))
    )
    return _relabel_clusters(clustered_df, prefix="group", size="group_size")


def detect_hotspots(
    readings_df: DataFrame,
    positions_df: DataFrame,
    threshold: float = HIGH_PM25_THRESHOLD,
    radius_m: int = 5_000,
) -> DataFrame:
    """Group each day's high-PM2.5 stations into hotspots using single-linkage clustering."""
    high_pm25_df = (
        filter_particulates(readings_df, "pm25")
        .filter(col("value") >= 0)
        .groupBy(utc_date("measurement_time").alias("reading_date"), *STATION_KEYS)
        .agg(avg("value").alias("mean_value"))
        .filter(round_for_comparison("mean_value") > threshold)
    )
    points_df = materialize(
        high_pm25_df.join(positions_df, list(STATION_KEYS)), "high-stations"
    )
    clustered_df = proximity.cluster_by_distance(
        points_df, "reading_date", radius_m
    ).select(*high_pm25_df.columns, "cluster")
    return _relabel_clusters(clustered_df, prefix="hotspot", size="stations")


def _relabel_clusters(members_df: DataFrame, prefix: str, size: str) -> DataFrame:
    """Replace the arbitrary `cluster` label with the cluster's smallest station key and its size."""
    min_station = F.min(struct(*STATION_KEYS))
    label_cols = [
        min_station[field].alias(f"{prefix}_{field}") for field in STATION_KEYS
    ]
    clusters_df = members_df.groupBy("cluster").agg(*label_cols, count("*").alias(size))
    return join_lookup(members_df, clusters_df, ["cluster"]).drop("cluster")
