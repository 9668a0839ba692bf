"""Sliding-window aggregates over a trailing time range, in time linear in the row count.

A `rangeBetween` window processes a whole key in one task and recomputes its frame for every row.
This module instead splits time into panes of the same length as the range. Each row emits two
events: an arrival, and an expiry one pane later. After any event, the range contains the rows that
have arrived so far in the current pane and those yet to expire in it. Both are cumulative
aggregates within a single pane, so panes are independent. Values are never subtracted, so an
outlier cannot degrade the precision of later sums.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    last,
    lead,
    lit,
    pmod,
    unix_micros,
    when,
)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class TrailingRange:
    """A per-key time range that retains each row for `lifetime_us` microseconds from its `time`."""

    keys: Sequence[str]
    time: str
    lifetime_us: Column

    def events(self, df: DataFrame) -> DataFrame:
        """Emit an arrival and an expiry per row, with `arrives`, `event_us` and `pane_us`."""
        delay_us = when(col("arrives"), 0).otherwise(self.lifetime_us)
        return (
            df.withColumn("arrives", explode(lit([True, False])))
            .withColumn("event_us", unix_micros(self.time) + delay_us)
            .withColumn("pane_us", col("event_us") - pmod("event_us", self.lifetime_us))
        )

    def with_pane_starts(self, events_df: DataFrame) -> DataFrame:
        """Add a placeholder event at the start of each pane so the events cover the whole pane."""
        pane_starts_df = events_df.select("pane_us", *self.keys).distinct()
        return events_df.unionByName(
            pane_starts_df.withColumn("event_us", col("pane_us")),
            allowMissingColumns=True,
        )

    def holds_until(self) -> Column:
        """Return the next event time, or the pane end if there is none, in epoch microseconds."""
        next_event_us = lead("event_us").over(self._forward())
        return coalesce(next_event_us, col("pane_us") + self.lifetime_us)

    def newer(self, agg_func: Aggregate, column: str) -> Column:
        """Aggregate a column over the rows that have arrived in the current pane, oldest first."""
        frame = self._forward().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return agg_func(when(col("arrives"), col(column))).over(frame)

    def older(self, agg_func: Aggregate, column: str) -> Column:
        """Aggregate a column over the previous pane's unexpired rows, newest first."""
        frame = self._backward().rangeBetween(Window.unboundedPreceding, -1)
        return agg_func(when(~col("arrives"), col(column))).over(frame)

    def previous_arrival(self, column: str) -> Column:
        """Return `column` from the last row to arrive before this event in the current pane."""
        frame = self._forward().rowsBetween(Window.unboundedPreceding, -1)
        return last(when(col("arrives"), col(column)), ignorenulls=True).over(frame)

    def next_expiry(self, column: str) -> Column:
        """Return `column` from the first row to expire after this event in the current pane."""
        frame = self._backward().rowsBetween(Window.unboundedPreceding, -1)
        return last(when(~col("arrives"), col(column)), ignorenulls=True).over(frame)

    def _forward(self) -> WindowSpec:
        return Window.partitionBy("pane_us", *self.keys).orderBy("event_us", "arrives")

    def _backward(self) -> WindowSpec:
        return Window.partitionBy("pane_us", *self.keys).orderBy(desc("event_us"))
