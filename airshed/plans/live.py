"""Queries that replay stored tables as streams and return the resulting live tables."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.measurements import extract_measurements, to_raw_messages
from airshed.plans.common import CLOCK
from airshed.sources.feeds import (
    compute_replay_sizes,
    stream_in_time_order,
    stream_table,
)
from airshed.sources.tables import read_table
from airshed.sources.workspace import create_working_folder
from airshed.streaming.alerts import AlertStates
from airshed.streaming.live_table import LiveTable
from airshed.streaming.readings import HourlyCityMeans, LatestReadings, PollutantGauges
from airshed.streaming.runs import RunRates, RunState


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each poller's counters, histogram, consecutive failures and last success."""
    return _run_live_table(RunState, stream_table(spark, data_dir, "poll_runs"))


def stream_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide run and error rates over 30-minute windows with a five-minute slide."""
    return _run_live_table(RunRates, stream_table(spark, data_dir, "poll_runs"))


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's state (inactive, pending or firing) after replaying all samples."""
    table = AlertStates(spark, create_working_folder(spark, "live"))
    samples_df = read_table(spark, data_dir, "metric_samples")
    _, batch_size = compute_replay_sizes(samples_df)
    for stream_df in stream_in_time_order(samples_df, "sampled_at", batch_size):
        table.update(stream_df)
    return table.read()


def stream_pollutant_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's mean in the latest poll, per publishing country."""
    return _run_live_table(PollutantGauges, _stream_measurements(spark, data_dir))


def stream_hourly_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly city means from the topic, deduplicating repeatedly polled readings."""
    return _run_live_table(HourlyCityMeans, _stream_measurements(spark, data_dir))


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a serving table with the latest reading per station and pollutant."""
    return _run_live_table(LatestReadings, _stream_measurements(spark, data_dir))


def _stream_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_measurements(
        to_raw_messages(stream_table(spark, data_dir, "topic_messages"), CLOCK)
    )


def _run_live_table(kind: type[LiveTable], stream_df: DataFrame) -> DataFrame:
    table = kind(
        stream_df.sparkSession, create_working_folder(stream_df.sparkSession, "live")
    )
    table.update(stream_df)
    return table.read()
