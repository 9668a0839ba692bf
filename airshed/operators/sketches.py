"""Approximate aggregations over the full archive, using bounded-size sketches merged map-side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from airshed.functions.numbers import is_finite
from airshed.functions.times import DAY, seconds_between, utc_date

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13


def estimate_value_percentiles(archive: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p98 of the finite values per city, pollutant and unit."""
    return (
        archive.filter(is_finite("value"))
        .groupBy("city", "parameter", "unit")
        .agg(
            count("*").alias("samples"),
            *_approx_quantiles("value", p50=0.5, p90=0.9, p98=0.98),
        )
    )


def estimate_arrival_delays(archive: DataFrame) -> DataFrame:
    """Estimate the latency from measurement to ingestion, per ingestion date and country."""
    return (
        archive.filter(col("measurement_time").isNotNull())
        .withColumn("delay_s", seconds_between("measurement_time", "ingested_at"))
        .groupBy(utc_date("ingested_at").alias("ingest_date"), "source_country")
        .agg(
            count("*").alias("samples"),
            count_if(col("delay_s") > DAY).alias("over_one_day"),
            F.max("delay_s").alias("max_delay_s"),
            *_approx_quantiles("delay_s", p50_s=0.5, p99_s=0.99),
        )
    )


def build_daily_coverage_sketches(archive: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of stations and readings per country and date."""
    station_hash = xxhash64("city", "location")
    reading_hash = xxhash64("city", "location", "parameter", "measurement_time")
    return (
        archive.dropna(
            subset=["source_country", "city", "location", "measurement_time"]
        )
        .groupBy("source_country", "event_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(station_hash, _REGISTER_BITS).alias("stations"),
            hll_sketch_agg(reading_hash, _REGISTER_BITS).alias("readings"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per country and date, plus a country rollup with a null date."""
    sketch_cols = ("stations", "readings")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    ]
    keys = ["source_country", "event_date"]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def _approx_quantiles(column: str, **quantiles: float) -> list[Column]:
    """Return named quantile columns from a single sketch, which keeps them monotonic."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
