"""Shared setup and loading helpers for the predefined queries."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import city_days, metric_pages, readings, responses, snapshots
from airshed.sources.catalog import TableName, create_database
from airshed.sources.tables import read_documents, read_table
from airshed.sources.workspace import create_working_folder

# Fixed processing time used for job runs.
CLOCK = datetime(2025, 7, 1, tzinfo=UTC)


def new_curated_table_name(spark: SparkSession) -> TableName:
    """Create a unique database to isolate this run, and return the curated table name in it."""
    database = f"airshed_{uuid4().hex[:12]}"
    create_database(spark, database, create_working_folder(spark, "database"))
    return TableName(database, "curated_partials")


def read_poll_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the poller inputs: deployments, station list responses and sensor responses."""
    page_dfs = [
        read_documents(spark, data_dir, f"{page_type}_pages")
        for page_type in ("location", "sensor")
    ]
    return read_table(spark, data_dir, "deployments"), *page_dfs


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the poller snapshots from the landed responses."""
    deployments_df, location_pages_df, sensor_pages_df = read_poll_inputs(
        spark, data_dir
    )
    stations_df = responses.parse_stations(location_pages_df)
    return snapshots.build_snapshots(
        deployments_df, stations_df, responses.parse_sensor_hours(sensor_pages_df)
    )


def build_ingestion_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the metrics page for each poller."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("deployments", "poll_runs", "poll_attempts")
    ]
    return metric_pages.render_ingestion_pages(
        *input_dfs, load_snapshots(spark, data_dir)
    )


def load_curated_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated table, merged to one row per date, city, pollutant and unit."""
    return city_days.merge_valid_partials(
        read_table(spark, data_dir, "curated_partials")
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived measurements, including duplicates from repeated polls."""
    return read_table(spark, data_dir, "archived_measurements")


def load_deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, deduplicated by station, pollutant, unit and time."""
    return readings.distinct(read_archive(spark, data_dir))
