"""Impute missing PM10 readings from PM2.5.

The fine particulate fraction is fairly stable at a given location, so the model is a ratio per
station. Stations with few pairs are shrunk towards their city's ratio, and cities with few pairs
towards the global ratio. Medians make all three robust to spikes and stuck sensors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when, zeroifnull

from airshed.functions.times import utc_hour
from airshed.models.scoring import (
    approximate_median,
    bounded_exp,
    error_report,
    log_quantiles,
)
from airshed.operators.readings import STATION_KEYS, filter_particulates
from airshed.operators.relational import join_lookup

HELD_OUT_HOURS = (0, 5, 10, 15, 20)

# Weight of the prior (the city or global ratio), as an equivalent number of pairs.
_PRIOR_PAIRS = 5


def build_pm_pairs(readings_df: DataFrame) -> DataFrame:
    """Pair each positive PM2.5 reading with its PM10, if any, and set `role` (train/test/fill)."""
    pm_columns = [
        F.max(when(col("parameter") == name, col("value"))).alias(name)
        for name in ("pm25", "pm10")
    ]
    role = (
        when(col("pm10").isNull(), "fill")
        .when(utc_hour("measurement_time").isin(*HELD_OUT_HOURS), "test")
        .otherwise("train")
    )
    return (
        filter_particulates(readings_df, "pm25", "pm10")
        .filter(col("value") > 0)
        .groupBy(*STATION_KEYS, "measurement_time")
        .agg(*pm_columns)
        .filter(col("pm25").isNotNull())
        .select(*STATION_KEYS, "measurement_time", role.alias("role"), "pm25", "pm10")
    )


def estimate(pairs_df: DataFrame) -> DataFrame:
    """Fit on the training pairs and add `predicted` to the rest. Scans `pairs_df` repeatedly."""
    train_df = pairs_df.filter(col("role") == "train")
    median_log_ratio = log_quantiles(log("pm10") - log("pm25"), 0.5)
    estimates_df = pairs_df.filter(col("role") != "train").withColumn(
        "log_ratio", train_df.agg(median_log_ratio).scalar()
    )
    for group_keys in (["city"], STATION_KEYS):
        weight = count("*") / (count("*") + _PRIOR_PAIRS)
        ratios_df = train_df.groupBy(*group_keys).agg(
            median_log_ratio.alias("local"), weight.alias("trust")
        )
        adjustment = zeroifnull(col("trust") * (col("local") - col("log_ratio")))
        estimates_df = join_lookup(estimates_df, ratios_df, group_keys, "left").select(
            *pairs_df.columns, (col("log_ratio") + adjustment).alias("log_ratio")
        )
    scaled_pm25 = bounded_exp(log("pm25") + col("log_ratio"))
    predicted = when(col("log_ratio").isNotNull(), scaled_pm25).otherwise(col("pm25"))
    return estimates_df.select(*pairs_df.columns, predicted.alias("predicted"))


def test_errors(pairs_df: DataFrame, estimates_df: DataFrame, *keys: str) -> DataFrame:
    """Compare errors on the held-out pairs with a baseline that predicts the training median."""
    train_median = (
        pairs_df.filter(col("role") == "train")
        .agg(approximate_median(col("pm10")))
        .scalar()
    )
    test_df = estimates_df.filter(col("role") == "test").withColumn(
        "usual", train_median
    )
    return error_report(test_df, "pm10", "usual", *keys)
