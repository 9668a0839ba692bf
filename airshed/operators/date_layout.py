"""Repartition measurements by event date to limit the number of output files per date.

The driver collects and broadcasts only one row per calendar day, regardless of data volume.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, unix_date

from airshed.functions.times import utc_date
from airshed.sources.tables import create_small_table
from airshed.sources.workspace import materialize

TASK_COL = "_task"

# Dates with at most this many rows are never split, to avoid small files.
_SMALL_DATE_ROWS = 100_000
# Keeping dates whole skews task sizes; several tasks per core balance the load.
_MIN_TASKS_PER_CORE = 2
# Represents a null date; outside the signed 32-bit range of epoch days.
_NULL_DAY_SENTINEL = 2**31


class DateLayout:
    """A table's row counts by event date and measurement date, computed in a single scan."""

    def __init__(self, measurements: DataFrame):
        self._measured_on = _to_epoch_day(utc_date("measurement_time"))
        counts = measurements.groupBy(
            "event_date", self._measured_on.alias("measured_on")
        ).count()
        self._counts = materialize(counts, "dates")
        sizes = self.rows_per_date("size").select(_to_epoch_day("event_date"), "size")
        self._sizes = dict(sizes.collect())
        self.total = sum(self._sizes.values())

    def rows_per_date(self, count_col: str) -> DataFrame:
        """Return the row count per event date, in a column named `count_col`."""
        return self._counts.groupBy("event_date").agg(F.sum("count").alias(count_col))

    def spanning_dates(self) -> Column | None:
        """Return a predicate for rows whose measurement date occurs under multiple event dates.

        Returns None if there are no such rows. The lake partitions rows by the date they were
        measured, so matches are usually rows with a null measurement time.
        """
        spanning = self._counts.groupBy("measured_on").count().filter(col("count") > 1)
        days = [row.measured_on for row in spanning.collect()]
        return self._measured_on.isin(days) if days else None

    def deal(self, df: DataFrame, row_hash: Column, rows_per_task: float) -> DataFrame:
        """Repartition into tasks of up to `rows_per_task` rows, adding the task ID as `TASK_COL`.

        Small dates are bin-packed whole into shared tasks. A large date is split by `row_hash`
        across dedicated tasks. Task IDs are assigned explicitly, since hash partitioning would put
        several large dates in the same task.
        """
        spark = df.sparkSession
        min_tasks = _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        rows_per_task = min(rows_per_task, self.total / min_tasks)
        assignments = []
        num_tasks = 0
        remaining_capacity = 0
        for day, size in sorted(self._sizes.items(), key=lambda item: item[1]):
            num_splits = ceil(size / max(rows_per_task, _SMALL_DATE_ROWS))
            if size > remaining_capacity:
                num_tasks = num_tasks + num_splits
                remaining_capacity = rows_per_task
            assignments.append((day, num_tasks - num_splits, num_splits))
            remaining_capacity -= size
        assignments_df = create_small_table(
            spark, "_day bigint, _first int, _parts int", assignments
        )
        joined = df.join(
            broadcast(assignments_df), _to_epoch_day("event_date") == col("_day")
        )
        task_id = (col("_first") + pmod(row_hash, "_parts")).cast("int")
        with_task_id = joined.withColumn(TASK_COL, task_id).drop(
            *assignments_df.columns
        )
        return with_task_id.repartitionById(max(num_tasks, 1), TASK_COL)


def _to_epoch_day(date: Column | str) -> Column:
    return coalesce(unix_date(date), lit(_NULL_DAY_SENTINEL))
