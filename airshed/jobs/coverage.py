"""Persisted daily sketches for estimating distinct stations and readings over any date range."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.operators import sketches
from airshed.sources.versions import KeyedTable

_SCHEMA = """
    source_country string, event_date date, row_count bigint, stations binary, readings binary"""


def between(start_date: date | None, end_date: date | None) -> Column:
    """Build an inclusive range filter on `event_date`. A bound of None leaves that end open."""
    event_date = col("event_date")
    always_true = lit(True)
    return (event_date >= start_date if start_date else always_true) & (
        event_date <= end_date if end_date else always_true
    )


class CoverageTable:
    """Sketches per country and date, persisted in a folder and updated incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = KeyedTable(spark, path, _SCHEMA, ["event_date", "source_country"])

    def refresh(self, measurements_df: DataFrame) -> None:
        """Upsert daily sketches. The input must contain all measurements for the dates it covers."""
        self._days.upsert(
            sketches.build_daily_coverage_sketches(measurements_df),
            self._days.next_version(),
        )

    def estimate(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Estimate each country's counts per date in a range, plus a range total with a null date."""
        return sketches.estimate_coverage(
            self._days.read(where=between(start_date, end_date))
        )
