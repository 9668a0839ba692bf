"""Live tables updated from the stream of finished poller runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from airshed.operators import runs
from airshed.sources.versions import VERSION_COL, VersionedTable
from airshed.sources.workspace import materialize
from airshed.streaming.live_table import LiveTable


class RunState(LiveTable):
    """Each poller's counters, histogram, failure streak and last success.

    A batch normally just appends its failures to a log and updates the pollers it contains. Runs
    can arrive out of order, however, and a success older than a known failure splits a streak.
    Logged failures are recounted only in that case, and only for the affected poller.
    """

    keys = ("deployment_id",)
    schema = """
        deployment_id bigint, runs_total bigint, run_errors_total bigint, duration_sum double,
        bucket_counts array<bigint>, last_success struct<finished_at: timestamp, run_id: bigint>,
        consecutive_failures bigint, last_success_s bigint,
        streak_end struct<finished_at: timestamp, run_id: bigint>"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        failure_schema = "deployment_id bigint, finished_at timestamp, run_id bigint"
        self._failures = VersionedTable(spark, f"{path}/failures", failure_schema)

    def read(self) -> DataFrame:
        """Return one row per poller."""
        return super().read().drop("last_success", "streak_end")

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log failures with no later success and return updated rows for the batch's pollers."""
        batch_totals = runs.compute_totals(batch_df)
        prev_state = self._table.read(before=batch_id, keys=batch_totals)
        prev_streaks = prev_state.selectExpr(
            "deployment_id",
            "last_success AS old_success",
            "consecutive_failures",
            "streak_end",
        )
        merged_totals = runs.merge_totals(
            batch_totals.union(prev_state.select(*batch_totals.columns))
        )
        pollers = materialize(
            merged_totals.join(prev_streaks, "deployment_id", "left"), "pollers"
        )
        self._failures.write(
            runs.get_unrecovered_failures(runs.get_failed_runs(batch_df), pollers),
            batch_id,
        )

        failures = self._failures.read([batch_id]).drop(VERSION_COL)
        streak_continues = col("last_success").eqNullSafe(col("old_success"))
        split_streaks = pollers.filter(
            ~streak_continues & (col("streak_end") > col("last_success"))
        )
        since_us = split_streaks.agg(
            unix_micros(F.min("last_success.finished_at"))
        ).first()[0]
        if since_us is not None:
            is_recent = col("finished_at") >= timestamp_micros(lit(since_us))
            logged_failures = self._failures.appended(before=batch_id).filter(is_recent)
            logged_failures = logged_failures.join(
                split_streaks, "deployment_id", "left_semi"
            )
            failures = failures.union(
                runs.get_unrecovered_failures(logged_failures, split_streaks)
            )

        streak_increments = failures.select(
            "deployment_id", lit(1), struct(*runs.RUN_ORDER_COLS)
        )
        streaks = (
            pollers.filter(streak_continues)
            .select("deployment_id", "consecutive_failures", "streak_end")
            .union(streak_increments)
            .groupBy("deployment_id")
            .agg(
                F.sum("consecutive_failures").alias("consecutive_failures"),
                F.max("streak_end").alias("streak_end"),
            )
        )
        return (
            pollers.select(*batch_totals.columns)
            .join(streaks, "deployment_id", "left")
            .withColumn("last_success_s", unix_seconds("last_success.finished_at"))
            .fillna(0, ["consecutive_failures", "last_success_s"])
        )


class RunRates(LiveTable):
    """Fleet-wide run and error rates over sliding windows.

    There is no watermark, so no run is dropped. The state grows by one small row per slide.
    """

    keys = ("window_start",)
    schema = """
        window_start timestamp, runs bigint, run_errors bigint, run_rate double,
        error_rate double"""

    def __init__(
        self, spark: SparkSession, path: str, length_s: int = 1_800, slide_s: int = 300
    ):
        super().__init__(spark, path)
        self._length_s, self._slide_s = length_s, slide_s

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Count each run in every window that contains its finish time."""
        window = F.window(
            "finished_at", f"{self._length_s} seconds", f"{self._slide_s} seconds"
        )
        return (
            stream_df.groupBy(window)
            .agg(
                count("*").alias("runs"),
                count_if(~col("succeeded")).alias("run_errors"),
            )
            .select(
                col("window.start").alias("window_start"),
                "runs",
                "run_errors",
                (col("runs") / self._length_s).alias("run_rate"),
                (col("run_errors") / self._length_s).alias("error_rate"),
            )
        )
