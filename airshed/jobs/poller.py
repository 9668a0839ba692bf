"""Poller job: converts landed API responses into one message per station and poll."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    lit,
    octet_length,
    row_number,
    when,
)

from airshed.functions.times import seconds_between
from airshed.operators import responses, snapshots
from airshed.sources.tables import SCHEMAS
from airshed.sources.topics import Topic
from airshed.sources.versions import VersionedTable
from airshed.sources.workspace import materialize

# One row per envelope. A poll with no envelopes gets a single row with a null `record_no`.
_OUTBOX_SCHEMA = """
    delivery string, run_id bigint, deployment_id bigint, sent_at timestamp, finished_at timestamp,
    error string, record_no bigint, payload string"""


def publish_snapshots(
    deployments: DataFrame,
    location_pages: DataFrame,
    sensor_pages: DataFrame,
    topic: Topic,
    source: str = snapshots.SOURCE,
) -> DataFrame:
    """Publish and return the snapshots of all given polls. Use `Poller` to publish incrementally."""
    stations = responses.parse_stations(location_pages)
    sensor_hours = responses.parse_sensor_hours(sensor_pages)
    snapshots_df = materialize(
        snapshots.build_snapshots(deployments, stations, sensor_hours), "snapshots"
    )
    topic.publish(snapshots.build_envelopes(snapshots_df, source), uuid4().hex)
    return snapshots_df


class Poller:
    """Publishes each poll once and records it in the run and attempt logs.

    New polls are written to an outbox, delivered, and then committed to the run log, which also
    serves as the checkpoint. After a crash, the outbox is redelivered with the same delivery ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint_path: str,
        source: str = snapshots.SOURCE,
    ):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{checkpoint_path}/{name}", schema)

        self._topic, self._source = topic, source
        self._outbox = open_table("outbox", _OUTBOX_SCHEMA)
        self._attempts = open_table("attempts", SCHEMAS["poll_attempts"])
        self._runs = open_table("runs", f"{SCHEMAS['poll_runs']}, error string")

    def publish_new(
        self,
        deployments: DataFrame,
        location_pages: DataFrame,
        sensor_pages: DataFrame,
        on_published: Callable[[], None] = lambda: None,
    ) -> int:
        """Publish polls not yet in the run log, regardless of age, and return the message count.

        A poll is considered ready once its station list lands, so its sensor responses must land first.
        """
        version, sent_count = self._runs.next_version(), 0
        if self._outbox.has(version):
            sent_count += self._deliver(version, on_published)
            version += 1
        processed_polls = self._runs.appended(version).select(
            col("run_id").alias("poll_id")
        )
        deployment_polls = location_pages.join(
            deployments, "deployment_id", "left_semi"
        )
        new_polls = materialize(
            deployment_polls.join(processed_polls, "poll_id", "left_anti"), "new-polls"
        )
        if new_polls.isEmpty():
            return sent_count
        self._outbox.write(self._prepare(deployments, new_polls, sensor_pages), version)
        return sent_count + self._deliver(version, on_published)

    def runs(self) -> DataFrame:
        """Return the run log, with the `poll_runs` schema plus an `error` column for failed runs."""
        return self._runs.appended()

    def attempts(self) -> DataFrame:
        """Return the attempt log, with the `poll_attempts` schema."""
        return self._attempts.appended(before=self._runs.next_version())

    def _prepare(
        self, deployments: DataFrame, polls: DataFrame, sensor_pages: DataFrame
    ) -> DataFrame:
        """Build the outbox rows for the given polls."""
        sensor_pages = sensor_pages.join(
            polls.select("poll_id"), "poll_id", "left_semi"
        )
        stations = responses.parse_stations(polls)
        snapshots_df = snapshots.build_snapshots(
            deployments, stations, responses.parse_sensor_hours(sensor_pages)
        )
        envelopes = snapshots.build_envelopes(snapshots_df, self._source).drop(
            "sent_at"
        )
        last_requests = sensor_pages.groupBy("poll_id").agg(
            F.max("requested_at").alias("last_request")
        )
        failed_pages = responses.get_failed_location_pages(polls).select(
            "poll_id", "error"
        )
        station_counts = (
            snapshots.get_polled_stations(deployments, stations)
            .groupBy("poll_id")
            .count()
        )
        for details_df in (last_requests, failed_pages, station_counts, envelopes):
            polls = polls.join(details_df.hint("merge"), "poll_id", "left")

        error = (
            when(col("error").isNotNull(), "bad_response")
            .when(col("count").isNull(), "no_stations")
            .when(col("payload").isNull(), "no_readings")
        )
        record_no = row_number().over(
            Window.partitionBy("poll_id").orderBy("location_pos")
        )
        return polls.select(
            lit(uuid4().hex).alias("delivery"),
            col("poll_id").alias("run_id"),
            "deployment_id",
            col("requested_at").alias("sent_at"),
            greatest("requested_at", "last_request").alias("finished_at"),
            error.alias("error"),
            when(col("payload").isNotNull(), record_no.cast("long")).alias("record_no"),
            "payload",
        )

    def _deliver(self, version: int, on_published: Callable[[], None]) -> int:
        """Publish and log one version of the outbox. An oversized record fails its run."""
        within_size_limit = octet_length("payload") <= self._topic.max_message_bytes
        outbox = self._outbox.read([version]).withColumn("accepted", within_size_limit)
        delivery_id, sent_count = outbox.agg(
            first("delivery"), count_if("accepted")
        ).first()
        if sent_count:
            self._topic.publish(outbox.filter("accepted"), delivery_id)
        on_published()

        def build_attempt_exprs(
            stage: str, record_no: str, attempted_at: str, succeeded: str
        ) -> list[str]:
            sequence_exprs = f"bigint({record_no}) AS record_no", "1L AS attempt_no"
            outcome_exprs = (
                f"{attempted_at} AS attempted_at",
                f"{succeeded} AS succeeded",
            )
            return [
                "run_id",
                "deployment_id",
                f"'{stage}' AS stage",
                *sequence_exprs,
                *outcome_exprs,
            ]

        fetches = outbox.filter("record_no IS NULL OR record_no = 1")
        fetches = fetches.selectExpr(
            *build_attempt_exprs("fetch", "0", "sent_at", "isnull(error)")
        )
        records = outbox.filter("record_no IS NOT NULL")
        records = records.selectExpr(
            *build_attempt_exprs("publish", "record_no", "finished_at", "accepted")
        )
        self._attempts.write(fetches.union(records), version)

        error = coalesce(F.max("error"), when(~bool_and("accepted"), "publish_failed"))
        duration = seconds_between("sent_at", "finished_at").alias("duration_s")
        runs = outbox.groupBy("run_id", "deployment_id", "finished_at", duration)
        self._runs.write(
            runs.agg(error.isNull().alias("succeeded"), error.alias("error")), version
        )
        return sent_count
