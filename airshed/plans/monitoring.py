"""Monitoring queries for metric scrapes, time series, alerts and the dashboard."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.functions.times import DAY, add_seconds
from airshed.jobs.scraper import (
    SeriesStore,
    store_scrapes_and_update_alerts,
    store_scrapes,
)
from airshed.operators import alerts, dashboard, scrapes, series
from airshed.sources.tables import read_documents, read_table
from airshed.sources.workspace import create_working_folder
from airshed.streaming.alerts import AlertStates

# The first of the three simulated monitoring runs processes the scrapes before this time.
CUTOFF = datetime(2025, 6, 28, 1, 30, tzinfo=UTC)

# Counters whose rates are used by the dashboard and alerts, with their lookback ranges in seconds.
COUNTER_RANGES = (
    ("ingestion_runs_total", 1800),
    ("ingestion_run_errors_total", 1800),
    ("ingestion_publish_errors_total", 1800),
    ("ingestion_publish_errors_total", 900),
)


def scrape_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the samples from all scraped pages, quarantining invalid lines."""
    output_dir = create_working_folder(spark, "scrapes")
    return store_scrapes(
        _read_scrapes(spark, data_dir),
        f"{output_dir}/samples",
        f"{output_dir}/rejected",
    )


def scrapes_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scrapes in three runs (partial, full and unchanged input), and return the series."""
    store = _new_series_store(spark)
    for batch_df in _build_scrape_batches(spark, data_dir):
        store.add_new(batch_df)
    return store.read()


def scrapes_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update alerts over the three runs of `scrapes_to_series`, and return their transitions."""
    store = _new_series_store(spark)
    alert_states = AlertStates(spark, create_working_folder(spark, "alerts"))
    for batch_df in _build_scrape_batches(spark, data_dir):
        store_scrapes_and_update_alerts(batch_df, store, alert_states)
    return alert_states.transitions()


def rejected_scrape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped lines that are not valid samples. These mark their target as down."""
    return scrapes.rejected_lines(_read_scrapes(spark, data_dir))


def scrape_target_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uptime and current status of each scrape target."""
    return scrapes.compute_target_uptime(_read_scrapes(spark, data_dir))


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run durations from each scraped histogram."""
    return scrapes.estimate_duration_quantiles(
        scrapes.parse_samples(_read_scrapes(spark, data_dir))
    )


def series_at_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to its current value at each 15-second evaluation tick."""
    return series.resample_values(*_load_samples_and_latest_time(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second run and error rates over sliding windows, handling counter resets."""
    samples_df, latest_time = _load_samples_and_latest_time(spark, data_dir)
    return series.compute_rates_at_ticks(samples_df, COUNTER_RANGES, latest_time)


def max_across_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum current value across series for each metric and deployment."""
    return series.compute_max_across_series(
        *_load_samples_and_latest_time(spark, data_dir)
    )


def series_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each pollutant gauge within the last 24 hours."""
    samples_df, latest_time = _load_samples_and_latest_time(spark, data_dir)
    gauges = dashboard.AIR_QUALITY_LINES.values()
    return series.get_last_values(
        series.select(samples_df, gauges, since=add_seconds(latest_time, -DAY))
    )


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each of the four ingestion alerts became pending, fired and resolved."""
    return alerts.evaluate(*_load_samples_and_latest_time(spark, data_dir))


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert state transition, as a notifier would have received them."""
    return alerts.transitions(evaluate_alert_rules(spark, data_dir))


def overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard data for the last 24 hours: gauges, run and error rates, and freshness."""
    return dashboard.build_overview(*_load_samples_and_latest_time(spark, data_dir))


def _read_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "metric_scrapes")


def _new_series_store(spark: SparkSession) -> SeriesStore:
    root = create_working_folder(spark, "monitor")
    return SeriesStore(spark, f"{root}/series", f"{root}/progress")


def _build_scrape_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    scrapes_df = _read_scrapes(spark, data_dir)
    return [scrapes_df.filter(col("scraped_at") < CUTOFF), scrapes_df, scrapes_df]


def _load_samples_and_latest_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    samples_df = read_table(spark, data_dir, "metric_samples")
    return samples_df, series.last_sample_time(samples_df)
