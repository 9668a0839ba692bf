"""Operational metrics and health queries for pollers, serving tools and deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.operators import alerts, metric_pages, probes, runs, tool_calls
from airshed.plans.common import build_ingestion_pages
from airshed.sources.tables import read_documents, read_table
from airshed.sources.text_pages import read_pages, write_pages
from airshed.sources.workspace import create_working_folder


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's record count and failed stage from attempts, reconciled with the run log."""
    return runs.compute_outcomes(
        read_table(spark, data_dir, "poll_attempts"), _runs(spark, data_dir)
    )


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poller's counters, consecutive failures and last success after every run."""
    return runs.build_state_history(_runs(spark, data_dir))


def attempt_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch errors, publish errors and published records per deployment and hour."""
    return runs.count_hourly_attempts(read_table(spark, data_dir, "poll_attempts"))


def run_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of run durations for each poller."""
    return runs.compute_duration_histogram(_runs(spark, data_dir))


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poller's health status and freshness color as of the end of the run log."""
    runs_df = _runs(spark, data_dir)
    return runs.evaluate_health(
        read_table(spark, data_dir, "deployments"),
        runs_df,
        runs.latest_finish_time(runs_df),
    )


def failure_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poller's outages (consecutive failed runs) and their time to recovery."""
    return runs.detect_outages(_runs(spark, data_dir))


def stale_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the no-successful-run alert on the run log, including non-reporting pollers."""
    runs_df = _runs(spark, data_dir)
    return alerts.find_stale_run_episodes(runs_df, runs.latest_finish_time(runs_df))


def tool_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts, errors and durations per serving tool and overall."""
    return tool_calls.tool_stats(read_table(spark, data_dir, "tool_calls"))


def export_ingestion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each poller's metrics page as text, and return the sample lines written."""
    return _export_pages(build_ingestion_pages(spark, data_dir))


def export_tool_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each deployment's tool metrics page as text, and return the sample lines written."""
    return _export_pages(
        metric_pages.render_tool_pages(read_table(spark, data_dir, "tool_calls"))
    )


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage usage reported by each status probe."""
    usage_df = probes.with_storage(_read_probes(spark, data_dir))
    return usage_df.select(
        "probe_id", "used_bytes", "total_bytes", "used_ratio", "storage_label"
    )


def job_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's active and completed Spark jobs, parsing mixed-format start times."""
    return probes.extract_job_starts(_read_probes(spark, data_dir))


def latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started Spark job and its age for each probe."""
    return (
        probes.with_latest_job(_read_probes(spark, data_dir))
        .filter(col("job_label").isNotNull())
        .select("probe_id", "job_label", "started_at", "minutes_ago")
    )


def deployment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each probe as 'healthy' or 'degraded' from its lag, storage usage and latest job."""
    return probes.status(_read_probes(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poll_runs")


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "status_probes")


def _export_pages(pages_df: DataFrame) -> DataFrame:
    path = f"{create_working_folder(pages_df.sparkSession, 'metrics')}/pages"
    write_pages(pages_df, path)
    return metric_pages.extract_sample_lines(read_pages(pages_df.sparkSession, path))
