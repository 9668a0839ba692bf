"""The main job: exactly-once ingestion of the topic into the raw, processed and curated zones.

Plain appends would create duplicates when a batch is retried. Each batch is therefore written to
hidden staging areas, recorded in a commit file, and only then moved into the zones. A retry that
finds the commit file completes the moves; without a commit file, no data has become visible yet.

A micro-batch cannot be smaller than one source file. Batches over the limit are split into parts,
each covering a range of partitions and offsets and having its own commit file.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.functions.numbers import floor_to
from airshed.operators.city_days import curated_rows
from airshed.operators.measurements import extract_measurements, to_raw_messages
from airshed.sources.catalog import TableName, add_partition, publish_curated
from airshed.sources.files import Folder, ManagedFolder
from airshed.sources.tables import repartition_for_parsing
from airshed.sources.topics import Topic
from airshed.sources.zones import Lake, Zone
from airshed.streaming.drain import drain

log = logging.getLogger(__name__)

BATCH_LIMIT = 5_000_000


@dataclass(frozen=True)
class BatchReport:
    """Per-zone row counts and staging area names for one part of a batch.

    `next_part` is the partition and offset where the next part starts, or None for the last part.
    """

    batch_id: int
    part: int
    next_part: list[int] | None
    raw_rows: int
    processed_rows: int
    curated_rows: int
    snapshot_date: str
    staged_as: list[str] = field(repr=False)

    @property
    def status(self) -> str:
        """Return 'empty' if there were no messages, otherwise 'ok', even if none were valid."""
        return "ok" if self.raw_rows else "empty"


def log_batch(report: BatchReport) -> None:
    """Log a batch report."""
    log.info("batch %s: %s", report.status, report)


def ingest(
    spark: SparkSession,
    topic: Topic,
    lake: Lake,
    table: TableName,
    checkpoint_path: str,
    batch_limit: int = BATCH_LIMIT,
    clock: datetime | None = None,
    on_batch: Callable[[BatchReport], None] = log_batch,
) -> None:
    """Ingest new messages, publish the curated zone as `table` and `city_days`, then stop.

    `clock` sets `ingested_at` and the snapshot time, and defaults to each batch's start time.
    Late readings are never dropped: they keep their event date and add a curated row.
    """
    Folder(spark, lake.curated.path).create()
    publish_curated(spark, table, lake.curated)
    commit_log = Folder(spark, f"{checkpoint_path}/receipts")

    def write_part(
        remaining_df: DataFrame, batch_id: int, part: int, split_offsets: Iterator
    ) -> BatchReport:
        commit_file = f"{batch_id}.{part}.json" if part else f"{batch_id}.json"
        if commit_log.exists(commit_file):
            report, new_areas = (
                BatchReport(**json.loads(commit_log.read_text(commit_file))),
                [],
            )
        else:
            now = clock or datetime.now(UTC)
            end_offset = next(split_offsets, None)
            new_areas, row_counts = _stage_messages(
                (
                    remaining_df.filter(_is_before_offset(*end_offset))
                    if end_offset
                    else remaining_df
                ),
                lake,
                now,
            )
            snapshot_date = now.astimezone(UTC).date().isoformat()
            staging_names = [area.name for area in new_areas]
            report = BatchReport(
                batch_id, part, end_offset, *row_counts, snapshot_date, staging_names
            )
            try:
                commit_log.write_text(commit_file, json.dumps(asdict(report)))
            finally:
                if not commit_log.exists(commit_file):
                    _remove_staging_areas(new_areas)
        for zone, staging_name in zip(
            (lake.raw, lake.processed, lake.curated), report.staged_as
        ):
            zone.adopt(spark, staging_name)
        _remove_staging_areas(new_areas)
        if report.curated_rows:
            add_partition(
                spark, table, lake.curated, date.fromisoformat(report.snapshot_date)
            )
        return report

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        def iter_split_offsets() -> Iterator[list[int]]:
            # Runs lazily at the first uncommitted part, so it only sees the remaining messages.
            yield from _find_split_offsets(remaining_df, batch_limit)

        remaining_df, split_offsets = messages, iter_split_offsets()
        for part in count():
            report = write_part(remaining_df, batch_id, part, split_offsets)
            on_batch(report)
            if not report.next_part:
                return
            remaining_df = messages.filter(~_is_before_offset(*report.next_part))

    drain(topic.stream(spark, batch_limit), f"{checkpoint_path}/stream", write_batch)


def _find_split_offsets(messages: DataFrame, limit: int) -> Iterator[list[int]]:
    """Yield the [partition, offset] split points that keep each part within `limit` messages."""
    offset_ranges = messages.groupBy(
        "msg_partition", floor_to(col("msg_offset"), limit).alias("start")
    )
    part_size = 0
    for partition, start_offset, range_size in sorted(offset_ranges.count().collect()):
        if part_size and part_size + range_size > limit:
            yield [partition, start_offset]
            part_size = 0
        part_size += range_size


def _is_before_offset(partition: int, offset: int) -> Column:
    partition_col = col("msg_partition")
    return (partition_col < partition) | (
        (partition_col == partition) & (col("msg_offset") < offset)
    )


def _stage_messages(
    messages: DataFrame, lake: Lake, clock: datetime
) -> tuple[list[ManagedFolder], list[int]]:
    """Write messages to a new staging area in each zone, counting the rows as they are written.

    Each step reads the previous step's files. On failure, all new staging areas are removed.
    """
    areas, row_counts = [], []
    with ExitStack() as on_failure:
        on_failure.callback(_remove_staging_areas, areas)

        def stage_and_count(zone: Zone, df: DataFrame) -> DataFrame:
            observation = Observation()
            area, staged_df = zone.stage(
                df.observe(observation, F.count("*").alias("rows")), "batch"
            )
            areas.append(area)
            row_counts.append(observation.get["rows"] if staged_df.inputFiles() else 0)
            return staged_df

        raw_df = stage_and_count(lake.raw, to_raw_messages(messages, clock))
        processed_df = stage_and_count(
            lake.processed,
            extract_measurements(repartition_for_parsing(raw_df, areas[0].path)),
        )
        stage_and_count(lake.curated, curated_rows(processed_df, clock))
        on_failure.pop_all()
    return areas, row_counts


def _remove_staging_areas(areas: list[ManagedFolder]) -> None:
    for area in areas:
        area.remove()
