"""Backfill selected event dates in the processed and curated zones from the raw zone."""

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.operators.city_days import curated_rows
from airshed.operators.measurements import extract_measurements
from airshed.sources.catalog import TableName, publish_curated, recover_partitions
from airshed.sources.feeds import FolderFeed
from airshed.sources.files import Folder
from airshed.sources.zones import Lake
from airshed.streaming.drain import drain

log = logging.getLogger(__name__)


def business_date(text: str) -> date:
    """Parse a date in strict yyyy-MM-dd format, ignoring surrounding whitespace."""
    parsed_date = date.fromisoformat(text.strip())
    if parsed_date.isoformat() != text.strip():
        raise ValueError(f"not a yyyy-MM-dd date: {text!r}")
    return parsed_date


def get_backfill_feed(tools_path: str) -> FolderFeed:
    """Return the feed of accepted backfill requests under the tool service's folder."""
    return FolderFeed(
        f"{tools_path}/backfills", "call_id bigint, job string, business_date date"
    )


def run_pending_backfills(
    spark: SparkSession,
    request_feed: FolderFeed,
    lake: Lake,
    table: TableName,
    checkpoint_path: str,
    snapshot_time: datetime,
) -> list[date]:
    """Process all pending backfill requests and return the rebuilt dates.

    Pending requests share one scan of the raw zone, and their dates are deduplicated so that each
    is rebuilt once. If the run fails, all requests remain pending.
    """
    rebuilt_dates = set()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = [
            day for (day,) in batch_df.select("business_date").distinct().collect()
        ]
        backfill(spark, lake, table, f"orders-{batch_id}", dates, snapshot_time)
        rebuilt_dates.update(dates)

    drain(request_feed.stream(spark), checkpoint_path, process_batch)
    return sorted(rebuilt_dates)


def backfill(
    spark: SparkSession,
    lake: Lake,
    table: TableName,
    job_name: str,
    business_dates: Iterable[date | str],
    snapshot_time: datetime,
) -> None:
    """Replace the rows for the given event dates, stamping new curated rows with `snapshot_time`.

    Any message may contain a reading for any date, so the whole raw zone is scanned, once for all
    dates. Only affected partitions are rewritten. The backfill is idempotent, and rerunning it
    completes an interrupted run. Concurrent writes to the lake are not supported.
    """
    if not job_name.strip():
        raise ValueError("a backfill needs a job name")
    dates = sorted({business_date(str(day)) for day in business_dates})
    raw_df = lake.raw.read_existing(spark)
    for zone in (lake.processed, lake.curated):
        zone.finish_replacements(spark)
    Folder(spark, lake.curated.path).create()
    publish_curated(spark, table, lake.curated)
    if not dates:
        return
    is_requested = col("event_date").isin([lit(str(day)).cast("date") for day in dates])
    lake.processed.replace_dates(
        extract_measurements(raw_df).filter(is_requested), dates
    )

    # Late-arriving readings spread each date's partial aggregates across many snapshot partitions.
    curated_df = lake.curated.read(spark)
    partition_rows = (
        curated_df.filter(is_requested).select("snapshot_date").distinct().collect()
    )
    affected_partitions = {row.snapshot_date for row in partition_rows} | {
        snapshot_time.astimezone(UTC).date()
    }
    retained_df = curated_df.filter(
        col("snapshot_date").isin(affected_partitions) & ~is_requested
    )
    rebuilt_df = curated_rows(
        lake.processed.read(spark).filter(is_requested), snapshot_time
    )
    lake.curated.replace_dates(retained_df.unionByName(rebuilt_df), affected_partitions)

    recover_partitions(spark, table)
    log.info(
        "job=%s rebuilt %d dates from %s to %s",
        job_name.strip(),
        len(dates),
        dates[0],
        dates[-1],
    )
