"""Forecast when a deployment's storage usage will reach the limit that degrades its status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, regr_slope, when

from airshed.functions.numbers import round_for_comparison
from airshed.functions.times import DAY, seconds_between
from airshed.operators.probes import StatusThresholds, with_storage
from airshed.operators.relational import join_lookup

# Maximum daily growth of the used ratio at which storage is still considered steady.
STEADY_SLOPE = 0.0001


def forecast(
    probes: DataFrame, limit: float = StatusThresholds.used_ratio
) -> DataFrame:
    """Fit a least-squares line per deployment with usable probes at three or more timestamps."""
    # Measure days relative to each deployment's latest probe, since epoch days would lose precision.
    origins = probes.groupBy("deployment_id").agg(F.max("probed_at").alias("origin"))
    usage = with_storage(probes).filter(col("used_ratio").isNotNull())
    slope = col("slope")
    ratio_now = col("ratio_now")
    days_to_limit = when(round_for_comparison(ratio_now) >= limit, 0.0).when(
        slope > STEADY_SLOPE, (limit - ratio_now) / slope
    )
    return (
        join_lookup(usage, origins, ["deployment_id"])
        .withColumn("day", seconds_between("origin", "probed_at") / DAY)
        .groupBy("deployment_id")
        .agg(
            count("*").alias("probes"),
            count_distinct("probed_at").alias("times"),
            regr_slope("used_ratio", "day").alias("slope"),
            avg("used_ratio").alias("mean_ratio"),
            (F.max("day") - avg("day")).alias("days_past_middle"),
        )
        .filter(col("times") >= 3)
        .withColumn("ratio_now", col("mean_ratio") + slope * col("days_past_middle"))
        .select(
            "deployment_id",
            "probes",
            ratio_now,
            (ratio_now + 7 * slope).alias("ratio_in_week"),
            days_to_limit.alias("days_to_limit"),
        )
    )
