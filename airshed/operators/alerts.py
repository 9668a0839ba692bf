"""Alert rule definitions and their evaluation into alert episodes.

An episode is pending from the first tick that breaches the threshold, fires once it has lasted
for the rule's hold time, and resolves at the first tick that no longer breaches it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from airshed.functions.numbers import ceil_to
from airshed.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    floor_time,
    add_seconds,
    seconds_between,
)
from airshed.operators import series
from airshed.operators.series import SPAN_COLS, STEP_S
from airshed.operators.timelines import Timeline, collapse_consecutive_rows

ALERT_KEYS = ("rule", "deployment_id", "labels")


@dataclass(frozen=True, kw_only=True)
class AlertRule:
    """A threshold rule on a `signal` derived from a metric.

    The signal is the metric's current 'value', its 'age' (seconds since the Unix timestamp it
    stores) or its 'rate' over `range_s`. It must exceed the threshold, or with `or_equal` reach
    it, for `hold_s` seconds. A notifier sends `summary` as the title and `description` as the body.
    """

    name: str
    metric: str
    signal: Literal["value", "age", "rate"]
    threshold: float
    hold_s: int
    summary: str
    description: str = ""
    range_s: int = 0
    or_equal: bool = False
    severity: str = "warning"
    service: str = "ingestion"

    def __post_init__(self) -> None:
        if self.signal not in ("value", "age", "rate"):
            raise ValueError(f"rule {self.name}: unknown signal {self.signal!r}")
        if (self.signal == "rate") != (self.range_s > 0):
            raise ValueError(
                f"rule {self.name}: rates, and only rates, need a positive range_s"
            )


NO_SUCCESSFUL_RUN = AlertRule(
    name="no_successful_run",
    metric="ingestion_last_success_timestamp_seconds",
    signal="age",
    threshold=5400,
    hold_s=600,
    severity="critical",
    summary="The poller last succeeded more than 90 minutes ago",
    description="For 10 minutes, the newest successful run has been over 90 minutes old.",
)
INGESTION_RULES = (
    NO_SUCCESSFUL_RUN,
    AlertRule(
        name="consecutive_failures",
        metric="ingestion_consecutive_failures",
        signal="value",
        threshold=3,
        or_equal=True,
        hold_s=300,
        summary="The poller's last three or more runs all failed",
        description="For 5 minutes, the streak of failed runs has stood at 3 or above.",
    ),
    AlertRule(
        name="publish_error_rate",
        metric="ingestion_publish_errors_total",
        signal="rate",
        range_s=900,
        threshold=0.05,
        hold_s=900,
        summary="Publishing to the topic keeps failing",
        description="For 15 minutes, the 15-minute rate of failed publishes has topped 3 a minute.",
    ),
    AlertRule(
        name="run_error_rate",
        metric="ingestion_run_errors_total",
        signal="rate",
        range_s=1800,
        threshold=0.01,
        hold_s=900,
        summary="The poller's runs fail too often",
        description="For 15 minutes, the 30-minute rate of failed runs has topped 36 an hour.",
    ),
)


def evaluate(
    samples: DataFrame, now: Column, rules: Sequence[AlertRule] = INGESTION_RULES
) -> DataFrame:
    """Return all alert episodes up to `now`, with each rule's severity, service and summary."""
    episodes = merge_into_episodes(find_breach_spans(samples, now, rules), now, rules)
    return episodes.withColumns(
        {
            field: get_rule_field(rules, field)
            for field in ("severity", "service", "summary")
        }
    )


def find_breach_spans(
    samples: DataFrame, now: Column, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return the disjoint spans (`first_tick` to `last_tick`) in which an alert's condition holds.

    Each condition is evaluated once for all ticks that share a sample or a rate. Gauge rules
    share one pass over the samples, and rate rules share another.
    """
    gauges = {rule.metric for rule in rules if not rule.range_s}
    ranges = [(rule.metric, rule.range_s) for rule in rules if rule.range_s]
    signals = []
    if gauges:
        value_spans = series.compute_value_spans(series.select(samples, gauges), now)
        signals.append(value_spans.withColumn("range_s", lit(0)))
    if ranges:
        rate_spans = series.compute_rate_spans(samples, ranges, now)
        signals.append(rate_spans.withColumnRenamed("rate", "value"))
    columns = [*series.SERIES_KEYS, "range_s", *SPAN_COLS, "value"]
    return (
        reduce(DataFrame.union, [signal.select(*columns) for signal in signals])
        .select(
            *series.SERIES_KEYS, inline(array(*map(_first_breach, rules))), "last_tick"
        )
        .filter(col("rule").isNotNull())
        .select(*ALERT_KEYS, *SPAN_COLS)
    )


def _first_breach(rule: AlertRule) -> Column:
    """Return a (`rule`, `first_tick`) struct for a span's first breach, or null if there is none.

    Only age signals change within a span, and they only increase, so checking the last tick is
    enough to detect a breach.
    """
    first_tick = col("first_tick")
    if rule.signal == "age":
        reached_s = greatest(col("value") + rule.threshold, unix_seconds(first_tick))
        floor_tick = floor_time(timestamp_seconds(floor(reached_s)), STEP_S)
        first_tick = when(_is_breached(rule, floor_tick), floor_tick).otherwise(
            add_seconds(floor_tick, STEP_S)
        )
    breach = struct(lit(rule.name).alias("rule"), first_tick.alias("first_tick"))
    return when(_is_breached(rule, col("last_tick")), breach)


def _is_breached(rule: AlertRule, tick: Column) -> Column:
    signal_value = (
        unix_seconds(tick) - col("value") if rule.signal == "age" else col("value")
    )
    breached = (
        signal_value >= rule.threshold
        if rule.or_equal
        else signal_value > rule.threshold
    )
    rule_applies = (col("range_s") == rule.range_s) & (col("metric") == rule.metric)
    return rule_applies & breached & ~isnan("value")


def merge_into_episodes(
    spans: DataFrame, now: Column, rules: Sequence[AlertRule]
) -> DataFrame:
    """Merge contiguous breach spans into alert episodes."""

    def is_adjacent(earlier: Column, later: Column) -> Column:
        return seconds_between(earlier["last_tick"], later["first_tick"]) == STEP_S

    timeline = Timeline(ALERT_KEYS, SPAN_COLS, floor_time("first_tick", DAY))
    first_tick = col("first.first_tick")
    last_tick = col("last.last_tick")
    transition_cols = _transition_times(
        first_tick, last_tick, get_rule_field(rules, "hold_s"), now
    )
    return collapse_consecutive_rows(spans, timeline, adjacent=is_adjacent).select(
        *ALERT_KEYS, *transition_cols
    )


def _transition_times(
    first_tick: Column, last_tick: Column, hold_s: Column, now: Column
) -> list[Column]:
    """Derive pending, firing and resolved times from an episode's first and last breaching ticks."""
    firing_at = add_seconds(first_tick, ceil_to(hold_s, STEP_S))
    resolved_at = add_seconds(last_tick, STEP_S)
    return [
        first_tick.alias("pending_at"),
        when(firing_at <= last_tick, firing_at).alias("firing_at"),
        when(resolved_at <= now, resolved_at).alias("resolved_at"),
    ]


def transitions(
    episodes: DataFrame, rules: Sequence[AlertRule] = INGESTION_RULES
) -> DataFrame:
    """Return one row per state transition, with the rule metadata that a notifier needs."""
    fires_immediately = col("firing_at").eqNullSafe(col("pending_at"))
    state_changes = create_map(
        lit("pending"),
        when(~fires_immediately, col("pending_at")),
        lit("firing"),
        "firing_at",
        lit("inactive"),
        "resolved_at",
    )
    changed_at = col("changed_at")
    previous_state = (
        when(changed_at == col("pending_at"), "inactive")
        .when(changed_at > col("firing_at"), "firing")
        .otherwise("pending")
    )
    metadata_fields = ("severity", "service", "summary", "description")
    return (
        episodes.select("*", explode(state_changes).alias("state", "changed_at"))
        .filter(changed_at.isNotNull())
        .select(
            *ALERT_KEYS,
            "changed_at",
            previous_state.alias("previous_state"),
            "state",
            col("pending_at").alias("active_since"),
            *[get_rule_field(rules, field).alias(field) for field in metadata_fields],
        )
    )


def get_rule_field(rules: Sequence[AlertRule], field: str) -> Column:
    """Look up `field` on the rule named in the `rule` column."""
    return coalesce(*[when(col("rule") == r.name, getattr(r, field)) for r in rules])


def find_stale_run_episodes(
    runs: DataFrame, now: Column, rule: AlertRule = NO_SUCCESSFUL_RUN
) -> DataFrame:
    """Compute episodes of the no-successful-run rule directly from the run log.

    An episode can only occur before the first success, between two successes or after the last, so
    it can be derived from their timestamps without generating ticks. No episode fits between
    successes in the same threshold-sized time bucket, so each bucket is pre-aggregated to its first
    and last success.
    """
    threshold_s = int(rule.threshold)
    initial_gaps = runs.groupBy("deployment_id").agg(
        F.min("finished_at").alias("start"),
        lit(0).alias("last_success_s"),
        F.min(when(col("succeeded"), col("finished_at"))).alias("next_success"),
    )
    deployment_window = Window.partitionBy("deployment_id").orderBy("start")
    bucket_gaps = (
        runs.filter("succeeded")
        .groupBy("deployment_id", floor_time("finished_at", max(threshold_s, 1)))
        .agg(
            F.min("finished_at").alias("first_success"),
            F.max("finished_at").alias("start"),
        )
        .withColumn("last_success_s", unix_seconds("start"))
        .withColumn("next_success", lead("first_success").over(deployment_window))
    )
    gaps = initial_gaps.union(bucket_gaps.select(*initial_gaps.columns))

    overdue_us = (col("last_success_s") + threshold_s + 1) * MICROS_PER_SECOND
    first_us = ceil_to(
        greatest(unix_micros("start"), overdue_us), STEP_S * MICROS_PER_SECOND
    )
    end = least(timestamp_micros(unix_micros("next_success") - 1), now)
    first_tick = col("first")
    last_tick = col("last")
    return (
        gaps.withColumns(
            {"first": timestamp_micros(first_us), "last": floor_time(end, STEP_S)}
        )
        .filter(first_tick <= last_tick)
        .select(
            "deployment_id",
            *_transition_times(first_tick, last_tick, lit(rule.hold_s), now),
        )
    )
