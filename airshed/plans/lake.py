"""Topic ingestion into the raw, processed and curated zones, and maintenance of those zones."""

from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.functions.times import utc_hour
from airshed.jobs.backfill import backfill
from airshed.jobs.city_day_table import CityDayTable
from airshed.jobs.compaction import compact
from airshed.jobs.poller import Poller
from airshed.operators import city_days, tool_calls, topic_audit
from airshed.operators.measurements import (
    event_id_hash_input,
    extract_measurements,
    to_raw_messages,
    get_rejected_messages,
)
from airshed.plans.common import CLOCK, read_poll_inputs, new_curated_table_name
from airshed.sources.feeds import compute_replay_sizes
from airshed.sources.tables import read_documents, read_table, table_path
from airshed.sources.topics import FolderTopic
from airshed.sources.workspace import write_table, create_working_folder
from airshed.sources.zones import Lake
from airshed.streaming.lake import BatchReport, ingest, log_batch

# The restart and backfill scenarios start with a lake containing the messages before this time.
CUTOFF = datetime(2025, 6, 1, 12, tzinfo=UTC)


def raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every topic message, unparsed, and return the raw zone."""
    zone = Lake.under(create_working_folder(spark, "lake")).raw
    zone.append(to_raw_messages(read_table(spark, data_dir, "topic_messages"), CLOCK))
    return zone.read(spark)


def processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid measurements partitioned by event date, and return the processed zone."""
    zone = Lake.under(create_working_folder(spark, "lake")).processed
    zone.append(extract_measurements(_read_raw_messages(spark, data_dir)))
    return zone.read(spark)


def measurement_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's deterministic event ID and the string hashed to produce it."""
    return extract_measurements(_read_raw_messages(spark, data_dir)).select(
        "event_id",
        event_id_hash_input().alias("id_text"),
        "kafka_partition",
        "kafka_offset",
    )


def daily_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, max and min per city and pollutant directly from the topic."""
    return city_days.rollup(extract_measurements(_read_raw_messages(spark, data_dir)))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return messages that yield no measurement, with the rejection reason."""
    quarantine_path = f"{create_working_folder(spark, 'lake')}/quarantine"
    return write_table(
        get_rejected_messages(_read_raw_messages(spark, data_dir)), quarantine_path
    )


def late_data_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly partial aggregates to the curated zone, and return them with `days_late`."""
    partials_df = topic_audit.compute_hourly_partials(
        read_documents(spark, data_dir, "topic_messages")
    )
    zone = Lake.under(create_working_folder(spark, "lake")).curated
    zone.append(partials_df)
    return zone.read(spark).select(
        *partials_df.columns, topic_audit.days_late().alias("days_late")
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each hourly batch adds to each zone, and flag empty batches."""
    return topic_audit.count_hourly_batch_rows(
        read_documents(spark, data_dir, "topic_messages")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic, which the lake job silently skips."""
    return topic_audit.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def envelope_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count envelope fields by path and JSON type to detect schema drift."""
    return topic_audit.profile_envelope_fields(_read_raw_messages(spark, data_dir))


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic into a new lake, and return its curated table merged to city-days."""
    root = create_working_folder(spark, "lake")
    table = new_curated_table_name(spark)
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    ingest(spark, topic, Lake.under(root), table, f"{root}/progress", clock=CLOCK)
    return city_days.merge(spark.table(str(table)))


def new_polls_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three daily runs of the poller and lake job, and return the city-days each added.

    The first run receives the polls from even hours. The second receives all polls; its poller
    fails once between publishing and checkpointing, and is restarted. The third has no new data.
    """
    deployments_df, location_pages_df, sensor_pages_df = read_poll_inputs(
        spark, data_dir
    )
    root = create_working_folder(spark, "lake")
    table = new_curated_table_name(spark)
    topic = FolderTopic(f"{root}/topic")
    poller = Poller(spark, topic, f"{root}/poller")

    def inject_failure() -> None:
        raise InterruptedError("rehearsed failure after publishing")

    for day, landed_df in enumerate(
        [
            location_pages_df.filter(utc_hour("requested_at") % 2 == 0),
            location_pages_df,
            location_pages_df,
        ]
    ):
        if day == 1:
            with suppress(InterruptedError):
                poller.publish_new(
                    deployments_df,
                    landed_df,
                    sensor_pages_df,
                    on_published=inject_failure,
                )
        poller.publish_new(deployments_df, landed_df, sensor_pages_df)
        clock = CLOCK + timedelta(days=day)
        ingest(spark, topic, Lake.under(root), table, f"{root}/progress", clock=clock)
    merged_df = city_days.merge(spark.table(str(table)), "snapshot_date")
    return merged_df.select("snapshot_date", *merged_df.drop("snapshot_date").columns)


def resume_after_stop(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Simulate restarts of the lake job, and count the rows written per run and topic partition.

    The first run receives the messages sent before `cutoff`. The second, an hour later, receives
    all messages; it fails once between writing a batch and committing it, and is restarted. The
    third has no new data.
    """
    messages_df = read_table(spark, data_dir, "topic_messages")
    root = create_working_folder(spark, "lake")
    table = new_curated_table_name(spark)
    rows_per_file, batch_limit = compute_replay_sizes(messages_df)
    lake = Lake.under(root)
    topic = FolderTopic(f"{root}/topic", rows_per_file=rows_per_file)
    interrupted_batches = []

    def run_ingestion(hours_later: int, on_batch=log_batch) -> None:
        clock = CLOCK + timedelta(hours=hours_later)
        ingest(
            spark, topic, lake, table, f"{root}/progress", batch_limit, clock, on_batch
        )

    def inject_failure(report: BatchReport) -> None:
        interrupted_batches.append(report)
        raise InterruptedError(
            f"rehearsed failure after writing batch {report.batch_id}"
        )

    is_before_cutoff = col("msg_timestamp") < cutoff
    topic.append(messages_df.filter(is_before_cutoff))
    run_ingestion(0)
    topic.append(messages_df.filter(~is_before_cutoff))
    try:
        run_ingestion(1, inject_failure)
    except StreamingQueryException:
        if not interrupted_batches:
            raise
        run_ingestion(1)
    run_ingestion(2)
    return topic_audit.count_rows_by_run(
        lake.raw.read(spark), lake.processed.read(spark)
    )


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged backfill request and whether its job name and date are valid."""
    return tool_calls.backfill_requests(read_table(spark, data_dir, "tool_calls"))


def backfill_business_dates(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Backfill a lake whose messages from `cutoff` onward were archived but never transformed.

    The dates requested in the tool call log are rebuilt a day later. Returns the curated table
    merged to city-days, each with its snapshot date.
    """
    lake = Lake.under(create_working_folder(spark, "lake"))
    table = new_curated_table_name(spark)
    lake.raw.append(_read_raw_messages(spark, data_dir))
    before_cutoff_df = lake.raw.read(spark).filter(col("kafka_timestamp") < cutoff)
    lake.processed.append(extract_measurements(before_cutoff_df))
    lake.curated.append(city_days.curated_rows(lake.processed.read(spark), CLOCK))

    accepted_df = backfill_requests(spark, data_dir).filter(col("status") == "accepted")
    dates = [
        row.business_date
        for row in accepted_df.select("business_date").distinct().collect()
    ]
    backfill(spark, lake, table, "transform", dates, CLOCK + timedelta(days=1))
    return city_days.merge(spark.table(str(table)), "snapshot_date")


def upsert_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the city-day table from curated partials, upsert topic data, and return it."""
    table = CityDayTable(spark, create_working_folder(spark, "city-days"))
    table.initialize(read_table(spark, data_dir, "curated_partials"))
    table.merge(read_documents(spark, data_dir, "topic_messages"), CLOCK)
    return table.read()


def compact_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive, dropping retry duplicates, and count rows per date before and after."""
    archive_df = read_table(spark, data_dir, "archived_measurements")
    return compact(archive_df, f"{create_working_folder(spark, 'lake')}/processed")


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_raw_messages(read_documents(spark, data_dir, "topic_messages"), CLOCK)
