"""Streaming alert evaluation, using the same operators as batch evaluation of stored metrics."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from airshed.functions.times import MICROS_PER_SECOND
from airshed.operators import alerts, series
from airshed.operators.alerts import ALERT_KEYS, INGESTION_RULES, AlertRule
from airshed.operators.relational import join_lookup
from airshed.sources.files import Folder
from airshed.sources.tables import SCHEMAS, create_small_table
from airshed.sources.versions import VERSION_COL, VersionedTable
from airshed.sources.workspace import materialize
from airshed.streaming.live_table import LiveTable

# An entry with weight -1 retracts an earlier entry that a late sample invalidated.
_LOG_SCHEMA = """
    rule string, deployment_id bigint, labels string, changed_at timestamp, previous_state string,
    state string, active_since timestamp, severity string, service string, summary string,
    description string, weight bigint"""

_SOURCE_KEYS = ["deployment_id", "labels"]
_STEP_US = series.STEP_S * MICROS_PER_SECOND
_MIN_TIMESTAMP_US = -62_135_596_800 * MICROS_PER_SECOND


class AlertStates(LiveTable):
    """The current state of every alert, plus a log that records each state transition once.

    The event-time clock is the latest sample time across all series, so a series that stops
    reporting is still evaluated. Each batch evaluates the ticks since the previous batch. If it
    has late samples for earlier ticks, only the affected sources are rolled back and re-evaluated,
    so the result matches batch evaluation regardless of arrival order.
    """

    keys = ALERT_KEYS
    schema = """
        rule string, deployment_id bigint, labels string, state string, active_since timestamp,
        times_fired bigint"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[AlertRule] = INGESTION_RULES,
    ):
        super().__init__(spark, path)
        self._spark, self._rules = spark, rules
        self._reach_us = (
            max(series.LOOKBACK_S, *[rule.range_s for rule in rules])
            * MICROS_PER_SECOND
        )
        self._samples = VersionedTable(
            spark, f"{path}/samples", SCHEMAS["metric_samples"]
        )
        self._log = VersionedTable(spark, f"{path}/transitions", _LOG_SCHEMA)
        self._clocks = Folder(spark, f"{path}/clocks")

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log the batch's state transitions and return the new and updated alerts."""
        self._samples.write(
            series.select(batch_df, {rule.metric for rule in self._rules}), batch_id
        )
        new_samples = self._samples.read([batch_id])
        prev_us = self._clock_us(batch_id - 1)
        now_us = self._set_clock(batch_df, batch_id)
        states = self._table.read(before=batch_id)
        changes = self._changes(
            states, self._in_reach(prev_us + 1, batch_id), prev_us + 1, now_us
        )
        retracted = create_small_table(self._spark, _LOG_SCHEMA)

        late_samples = new_samples.filter(
            col("sampled_at") <= _timestamp_literal(prev_us - prev_us % _STEP_US)
        )
        replay_start_us = late_samples.agg(unix_micros(F.min("sampled_at"))).first()[0]
        if replay_start_us is not None:
            late_sources = materialize(
                late_samples.select(*_SOURCE_KEYS).distinct(), "late-sources"
            )

            def filter_to_late_sources(df: DataFrame) -> DataFrame:
                return join_lookup(df, late_sources, _SOURCE_KEYS, "left_semi")

            log_entries = self._log.read(
                self._batches_since(replay_start_us, batch_id)
            ).drop(VERSION_COL)
            log_entries = filter_to_late_sources(
                log_entries.filter(
                    col("changed_at") >= _timestamp_literal(replay_start_us)
                )
            )
            retracted = materialize(
                _drop_cancelled_entries(log_entries), "undone-changes"
            )
            states = _roll_back_states(states, retracted)
            samples = filter_to_late_sources(self._in_reach(replay_start_us, batch_id))
            replayed = self._changes(
                filter_to_late_sources(states), samples, replay_start_us, now_us
            )
            on_time = join_lookup(changes, late_sources, _SOURCE_KEYS, "left_anti")
            changes = _drop_cancelled_entries(
                on_time.union(replayed).union(retracted.withColumn("weight", lit(-1)))
            )

        self._log.write(changes, batch_id)
        net_changes = _drop_cancelled_entries(
            retracted.union(self._log.read([batch_id]).drop(VERSION_COL))
        )
        affected_keys = self._watched(new_samples).union(retracted.select(*ALERT_KEYS))
        return _apply_state_changes(states, net_changes, affected_keys)

    def transitions(self) -> DataFrame:
        """Return all unretracted transitions, with the rule's severity, service and annotations."""
        return _drop_cancelled_entries(
            self._log.appended(before=self.next_batch_id())
        ).drop("weight")

    def _set_clock(self, batch_df: DataFrame, batch_id: int) -> int:
        if not self._clocks.exists(str(batch_id)):
            prev_us = lit(self._clock_us(batch_id - 1))
            latest_us = batch_df.agg(
                greatest(unix_micros(F.max("sampled_at")), prev_us)
            ).first()[0]
            self._clocks.write_text(str(batch_id), str(latest_us))
        return self._clock_us(batch_id)

    def _clock_us(self, batch_id: int) -> int:
        """Return the latest sample time up to and including the given batch."""
        return (
            _MIN_TIMESTAMP_US
            if batch_id < 0
            else int(self._clocks.read_text(str(batch_id)))
        )

    def _batches_since(self, start_us: int, before: int) -> list[int]:
        """Return IDs of batches that may have data from `start_us` on. Older ones are not read."""
        return list(
            takewhile(
                lambda batch_id: self._clock_us(batch_id) >= start_us,
                reversed(range(before)),
            )
        )

    def _in_reach(self, start_us: int, batch_id: int) -> DataFrame:
        """Read the samples needed for ticks from `start_us` on, including the lookback window."""
        since_us = max(start_us - self._reach_us, _MIN_TIMESTAMP_US)
        samples = self._samples.read(self._batches_since(since_us, batch_id + 1)).drop(
            VERSION_COL
        )
        return samples.filter(col("sampled_at") >= _timestamp_literal(since_us))

    def _watched(self, samples: DataFrame) -> DataFrame:
        """Return an alert key for each series in `samples` and each rule on its metric."""
        rule_names = [
            when(col("metric") == rule.metric, rule.name) for rule in self._rules
        ]
        series_keys = samples.select(*series.SERIES_KEYS).distinct()
        return series_keys.withColumn(
            "rule", explode(array_compact(array(*rule_names)))
        ).select(*ALERT_KEYS)

    def _changes(
        self, states: DataFrame, samples: DataFrame, start_us: int, end_us: int
    ) -> DataFrame:
        """Compute the transitions at ticks in [`start_us`, `end_us`], given the prior states."""
        first_tick_us = start_us + -start_us % _STEP_US
        first_tick = _timestamp_literal(first_tick_us)
        now = _timestamp_literal(end_us)
        open_spans = states.filter(col("state") != "inactive").select(
            *ALERT_KEYS,
            col("active_since").alias("first_tick"),
            _timestamp_literal(first_tick_us - _STEP_US).alias("last_tick"),
        )
        spans = alerts.find_breach_spans(samples, now, self._rules).filter(
            col("last_tick") >= first_tick
        )
        spans = spans.withColumn("first_tick", greatest("first_tick", first_tick))
        episodes = alerts.merge_into_episodes(
            spans.unionByName(open_spans), now, self._rules
        )
        changes = alerts.transitions(episodes, self._rules).filter(
            col("changed_at") >= first_tick
        )
        return changes.withColumn("weight", lit(1).cast("long"))


def _drop_cancelled_entries(entries: DataFrame) -> DataFrame:
    """Sum the weights of identical log entries and drop those that net to zero."""
    net_entries = entries.groupBy(entries.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    return net_entries.filter(col("weight") != 0)


def _roll_back_states(states: DataFrame, retracted: DataFrame) -> DataFrame:
    """Restore each alert to its state before the retracted transitions."""
    first_change = F.min(struct("changed_at", "previous_state", "active_since")).alias(
        "first"
    )
    rollbacks = retracted.groupBy(*ALERT_KEYS).agg(
        first_change, count_if(col("state") == "firing").alias("fired")
    )
    return join_lookup(states, rollbacks, ALERT_KEYS, "left").select(
        *ALERT_KEYS,
        coalesce("first.previous_state", "state").alias("state"),
        coalesce("first.active_since", "active_since").alias("active_since"),
        (col("times_fired") - zeroifnull("fired")).alias("times_fired"),
    )


def _apply_state_changes(
    states: DataFrame, changes: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Apply transitions and return the changed or affected alerts. New alerts start inactive."""
    updates = changes.withColumn("times_fired", (col("state") == "firing").cast("long"))
    incoming = updates.unionByName(affected_keys, allowMissingColumns=True).withColumn(
        "is_news", lit(True)
    )
    latest = F.max(struct("changed_at", "state", "active_since"))
    return (
        states.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ALERT_KEYS)
        .agg(
            coalesce(latest["state"], lit("inactive")).alias("state"),
            when(latest["state"] != "inactive", latest["active_since"]).alias(
                "active_since"
            ),
            zeroifnull(F.sum("times_fired")).alias("times_fired"),
            bool_or("is_news").alias("is_news"),
        )
        .filter("is_news")
        .drop("is_news")
    )


def _timestamp_literal(epoch_us: int) -> Column:
    return timestamp_micros(lit(epoch_us))
