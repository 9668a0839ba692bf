"""Cluster stations by their diurnal PM2.5 profile using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from airshed.functions.numbers import round_for_comparison
from airshed.operators.readings import STATION_KEYS
from airshed.sources.workspace import materialize

_HOURS = 24
_MAX_ITERATIONS = 300


def cluster_stations(
    profiles_df: DataFrame, n_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Return the peak hour, cluster and distance to centroid for each station with all 24 hours.

    Clusters are numbered in order of their smallest station key. There are fewer than `n_clusters`
    only if there are fewer distinct profile vectors.
    """
    vectors_df = materialize(_build_profile_vectors(profiles_df), "profile-shapes")
    assigned_df = _assign_clusters(vectors_df, n_clusters, seed)
    centroid = array(*[avg(col("shape")[hour]) for hour in range(_HOURS)])

    # One row per cluster, so it is small enough to collect for numbering and then broadcast.
    centroids_df = (
        assigned_df.groupBy("prediction")
        .agg(F.min(struct(*STATION_KEYS)).alias("least"), centroid.alias("centre"))
        .agg(
            sort_array(collect_list(struct("least", "prediction", "centre"))).alias(
                "all"
            )
        )
        .select(posexplode("all").alias("cluster_id", "cluster"))
        .select("cluster_id", "cluster.prediction", "cluster.centre")
    )
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned_df.join(broadcast(centroids_df), "prediction").select(
        *STATION_KEYS, "peak_hour", "cluster_id", distance.alias("distance")
    )


def _build_profile_vectors(profiles_df: DataFrame) -> DataFrame:
    """Build a vector of 24 relative levels per station, rounded so equal profiles match exactly."""
    hourly_level = struct("hour_of_day", F.round("relative_level", 12).alias("level"))
    peak_sort_key = struct(round_for_comparison("median_value"), -col("hour_of_day"))
    return (
        profiles_df.groupBy(*STATION_KEYS)
        .agg(
            sort_array(collect_list(hourly_level))["level"].alias("shape"),
            max_by("hour_of_day", peak_sort_key).alias("peak_hour"),
        )
        .filter(F.size("shape") == _HOURS)
    )


def _assign_clusters(vectors_df: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add a `prediction` column, retrying fits that fail to converge or leave a cluster empty."""
    k = vectors_df.select("shape").distinct().limit(n_clusters).count()
    if k < 2:
        return vectors_df.withColumn("prediction", lit(0))
    features_df = vectors_df.withColumn("features", array_to_vector("shape"))
    for attempt in range(1, 11):
        max_iter = _MAX_ITERATIONS * attempt
        kmeans = KMeans(
            k=k, seed=seed + attempt, initSteps=2 * attempt, maxIter=max_iter, tol=1e-9
        )
        model = kmeans.fit(features_df)
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if n_non_empty == k and model.summary.numIter < max_iter:
            return model.transform(features_df)
    raise RuntimeError(f"k-means did not converge to {k} non-empty clusters")
