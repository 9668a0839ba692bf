"""Compute and merge city-days: aggregates per date, city, pollutant and unit.

Each batch appends its own partial aggregate to the curated zone, so a city-day has many rows.
Their means must be weighted by sample count when merging; a plain average would be wrong.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from airshed.functions.times import utc_date

CITY_DAY_KEYS = ("event_date", "city", "parameter", "unit")

# Kept as SQL text because the catalog view has to be defined by the same expressions.
_MERGE_EXPRESSIONS = {
    "avg_value": "sum(avg_value * sample_count) / sum(sample_count)",
    "max_value": "max(max_value)",
    "min_value": "min(min_value)",
    "sample_count": "sum(sample_count)",
    "last_measurement_time": "max(last_measurement_time)",
}
_IS_VALID_SQL = (
    "sample_count >= 1 "
    "AND greatest(abs(avg_value), abs(max_value), abs(min_value)) < double('Infinity')"
)


def rollup(measurements: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate processed rows into city-days. Null keys form groups and units are never mixed."""
    return measurements.groupBy(*extra_keys, *CITY_DAY_KEYS).agg(
        avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        count("*").alias("sample_count"),
        F.max("measurement_time").alias("last_measurement_time"),
    )


def curated_rows(measurements: DataFrame, snapshot_ts: datetime) -> DataFrame:
    """Build the partial aggregates that a batch appends to the curated zone."""
    snapshot_ts_col = lit(snapshot_ts)
    snapshot_cols = {
        "snapshot_ts": snapshot_ts_col,
        "snapshot_date": utc_date(snapshot_ts_col),
    }
    return rollup(measurements).withColumns(snapshot_cols)


def merge_aggregates(*statistics: str) -> list[Column]:
    """Return the aggregate expressions that merge the given statistics (all five by default)."""
    return [
        expr(_MERGE_EXPRESSIONS[name]).alias(name)
        for name in statistics or _MERGE_EXPRESSIONS
    ]


def merge(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial aggregates without filtering; equivalent to one rollup of their measurements."""
    return partials.groupBy(*CITY_DAY_KEYS, *extra_keys).agg(*merge_aggregates())


def merge_valid_partials(partials: DataFrame) -> DataFrame:
    """Merge partials for reporting, skipping rows with no samples or with non-finite statistics."""
    groups = partials.filter(_IS_VALID_SQL).groupBy(*CITY_DAY_KEYS)
    return groups.agg(*merge_aggregates(), count("*").alias("partials"))


def merge_valid_partials_sql(table: str) -> str:
    """Return the view query equivalent to `merge_valid_partials` on a catalog table."""
    keys = ", ".join(CITY_DAY_KEYS)
    statistics = ", ".join(
        f"{expression} AS {name}" for name, expression in _MERGE_EXPRESSIONS.items()
    )
    return (
        f"SELECT {keys}, {statistics}, count(*) AS partials "
        f"FROM {table} WHERE {_IS_VALID_SQL} GROUP BY {keys}"
    )
