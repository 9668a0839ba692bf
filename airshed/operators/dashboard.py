"""Build the time series for the overview dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, unix_seconds, when

from airshed.functions.numbers import is_finite
from airshed.functions.times import DAY, MINUTE, floor_time, add_seconds
from airshed.operators import series
from airshed.operators.runs import freshness_color
from airshed.pollutants import POLLUTANTS

RATE_RANGE_S = 1_800

# Map each chart line to its source metric, for each of the three panels.
AIR_QUALITY_LINES = {name: f"air_quality_{name}_avg" for name in POLLUTANTS}
INGESTION_LINES = {
    "run_rate": "ingestion_runs_total",
    "run_error_rate": "ingestion_run_errors_total",
    "publish_error_rate": "ingestion_publish_errors_total",
}
FRESHNESS_LINES = {"seconds_since_success": "ingestion_last_success_timestamp_seconds"}


def build_overview(
    samples: DataFrame, now: Column, span_s: int = DAY, step_s: int = MINUTE
) -> DataFrame:
    """Return each chart line's data points for the last `span_s` seconds. Gaps are not filled."""
    start = add_seconds(floor_time(now, series.STEP_S), -span_s)

    def select_samples(lines: Mapping[str, str], lookback_s: int) -> DataFrame:
        return series.select(
            samples, lines.values(), since=add_seconds(start, -lookback_s)
        )

    def resample_gauges(lines: Mapping[str, str]) -> DataFrame:
        return series.resample_values(
            select_samples(lines, series.LOOKBACK_S), now, step_s
        )

    ranges = [(metric, RATE_RANGE_S) for metric in INGESTION_LINES.values()]
    rates = series.compute_rates_at_ticks(
        select_samples(INGESTION_LINES, RATE_RANGE_S), ranges, now, step_s
    )
    ages = (
        resample_gauges(FRESHNESS_LINES)
        .filter(is_finite("value"))
        .groupBy(*series.SERIES_KEYS)
        .agg(
            F.max("tick").alias("tick"),
            max_by(unix_seconds("tick") - col("value"), "tick").alias("value"),
        )
    )
    color = when(col("panel") == "freshness", freshness_color(col("value")))
    return (
        _build_panel(
            "air_quality", AIR_QUALITY_LINES, resample_gauges(AIR_QUALITY_LINES)
        )
        .union(
            _build_panel(
                "ingestion", INGESTION_LINES, rates.withColumnRenamed("rate", "value")
            )
        )
        .union(_build_panel("freshness", FRESHNESS_LINES, ages))
        .filter(col("tick") > start)
        .withColumn("color", color)
    )


def _build_panel(name: str, lines: Mapping[str, str], points: DataFrame) -> DataFrame:
    line_name = coalesce(
        *[when(col("metric") == metric, line) for line, metric in lines.items()]
    )
    return points.select(
        "deployment_id",
        "labels",
        lit(name).alias("panel"),
        line_name.alias("line"),
        "tick",
        "value",
    )
