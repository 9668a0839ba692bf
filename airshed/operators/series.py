"""Evaluate stored metric series at regular ticks: current values and counter rates.

A value depends only on the samples in a short window before its tick. Series are therefore
partitioned by time and each partition is evaluated independently, regardless of series length
or sample rate.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnan,
    lead,
    least,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from airshed.functions.numbers import ceil_to, floor_to, is_finite
from airshed.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    seconds_between,
)
from airshed.operators.trailing import TrailingRange

SERIES_KEYS = ("deployment_id", "metric", "labels")
SPAN_COLS = ("first_tick", "last_tick")

# Evaluation interval and lookback window (time until a sample goes stale), in seconds.
STEP_S = 15
LOOKBACK_S = 300


def last_sample_time(samples: DataFrame) -> Column:
    """Return the latest sample time as a scalar subquery, used as 'now' for a stored table."""
    return samples.agg(F.max("sampled_at")).scalar()


def select(
    samples: DataFrame, metrics: Iterable[str], since: Column | None = None
) -> DataFrame:
    """Filter samples to the given metrics and, optionally, to times at or after `since`."""
    filtered = samples.filter(col("metric").isin(*metrics))
    return filtered if since is None else filtered.filter(col("sampled_at") >= since)


def resample_values(
    samples: DataFrame, now: Column, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return each series' current sample at every `tick` up to `now`. A null marks it stale."""
    spans = compute_value_spans(samples, now, step_s, lookback_s)
    return _explode_ticks(spans, step_s).select(
        *SERIES_KEYS, "tick", "sampled_at", "value"
    )


def compute_value_spans(
    samples: DataFrame, now: Column, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return each sample with its validity interval, from `first_tick` to `last_tick`."""
    block_us = max(HOUR, lookback_s) * MICROS_PER_SECOND
    sampled_us = unix_micros("sampled_at")
    block = col("block")
    expiry_us = sampled_us + lookback_s * MICROS_PER_SECOND

    # Only the last sample before a tick can be current, which bounds the row count per block.
    latest = samples.groupBy(
        *SERIES_KEYS, ceil_to(sampled_us, step_s * MICROS_PER_SECOND).alias("slot")
    ).agg(
        F.max("sampled_at").alias("sampled_at"),
        max_by("value", "sampled_at").alias("value"),
    )

    # A sample near the end of a block is still current in the next one, so replicate it to both.
    blocks = sequence(floor_to(sampled_us, block_us), expiry_us - 1, lit(block_us))
    next_sampled_at = lead("sampled_at").over(
        Window.partitionBy(block, *SERIES_KEYS).orderBy("sampled_at")
    )
    intervals = (
        latest.withColumn("block", explode(blocks))
        .withColumn(
            "until_us", least(unix_micros(next_sampled_at), expiry_us, block + block_us)
        )
        .filter(col("value").isNotNull())
    )
    spans = _align_to_ticks(intervals, greatest(sampled_us, block), now, step_s)
    return spans.select(*SERIES_KEYS, *SPAN_COLS, "sampled_at", "value")


def compute_rates_at_ticks(
    samples: DataFrame,
    ranges: Sequence[tuple[str, int]],
    now: Column,
    step_s: int = STEP_S,
) -> DataFrame:
    """Compute counter `growth` and `rate` at every tick up to `now`, per (metric, `range_s`) pair.

    The range is inclusive at both ends and requires at least two finite samples. A decrease is
    treated as a counter reset, so the new value counts as the increase. The rate is per second
    between the first and last samples in the range, without extrapolation.
    """
    spans = compute_rate_spans(samples, ranges, now, step_s)
    return _explode_ticks(spans, step_s).select(
        *SERIES_KEYS, "range_s", "tick", "growth", "rate"
    )


def compute_rate_spans(
    samples: DataFrame,
    ranges: Sequence[tuple[str, int]],
    now: Column,
    step_s: int = STEP_S,
) -> DataFrame:
    """Like `compute_rates_at_ticks`, but ticks whose ranges hold the same samples share one row."""
    range_exprs = [
        when(col("metric") == metric, range_s)
        for metric, range_s in sorted(set(ranges))
    ]
    counters = (
        select(samples, {metric for metric, _ in ranges})
        .filter(is_finite("value"))
        .distinct()
        .withColumn("range_s", explode(array(*range_exprs)))
        .filter(col("range_s").isNotNull())
    )
    spans = _align_to_ticks(
        _compute_growth_spans(counters), col("event_us"), now, step_s
    )
    rate = (col("growth") / col("elapsed_s")).alias("rate")
    return spans.select(*SERIES_KEYS, "range_s", *SPAN_COLS, "growth", rate)


def _compute_growth_spans(counters: DataFrame) -> DataFrame:
    """Compute the trailing range's `growth` and `elapsed_s`, valid from `event_us` to `until_us`."""
    lifetime_us = col("range_s").cast("long") * MICROS_PER_SECOND + 1
    window = TrailingRange([*SERIES_KEYS, "range_s"], "sampled_at", lifetime_us)
    first = partial(F.first, ignorenulls=True)
    last = partial(F.last, ignorenulls=True)
    value = col("value")
    with_newer_pane = (
        window.with_pane_starts(window.events(counters))
        .withColumns(
            {
                "step": _counter_increase(window.previous_arrival("value"), value),
                "newer_start": window.newer(first, "sampled_at"),
                "newer_end": window.newer(last, "sampled_at"),
                "after_seam": window.newer(first, "value"),
                "until_us": window.holds_until(),
            }
        )
        .withColumn("newer_growth", window.newer(F.sum, "step"))
    )
    with_both_panes = with_newer_pane.withColumns(
        {
            "step": _counter_increase(value, window.next_expiry("value")),
            "older_start": window.older(last, "sampled_at"),
            "older_end": window.older(first, "sampled_at"),
            "before_seam": window.older(first, "value"),
        }
    ).withColumn("older_growth", window.older(F.sum, "step"))
    increases = [
        "older_growth",
        _counter_increase(col("before_seam"), col("after_seam")),
        "newer_growth",
    ]
    start = coalesce("older_start", "newer_start")
    end = coalesce("newer_end", "older_end")
    return with_both_panes.withColumns(
        {
            "growth": sum(map(zeroifnull, increases)),
            "elapsed_s": seconds_between(start, end),
        }
    ).filter(col("elapsed_s") > 0)


def _counter_increase(previous: Column, current: Column) -> Column:
    return when(current < previous, current).otherwise(current - previous)


def _align_to_ticks(
    intervals: DataFrame, from_us: Column, now: Column, step_s: int
) -> DataFrame:
    """Align [`from_us`, `until_us`) intervals to ticks up to `now`, dropping those with no tick."""
    first_tick = timestamp_micros(ceil_to(from_us, step_s * MICROS_PER_SECOND))
    last_us = least(col("until_us") - 1, unix_micros(now))
    last_tick = timestamp_micros(floor_to(last_us, step_s * MICROS_PER_SECOND))
    spans = intervals.withColumns({"first_tick": first_tick, "last_tick": last_tick})
    return spans.filter("first_tick <= last_tick")


def _explode_ticks(spans: DataFrame, step_s: int) -> DataFrame:
    ticks_us = sequence(*map(unix_micros, SPAN_COLS), lit(step_s * MICROS_PER_SECOND))
    ticks = spans.withColumn("tick", explode(ticks_us))
    return ticks.withColumn("tick", timestamp_micros("tick"))


def compute_max_across_series(
    samples: DataFrame, now: Column, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return the maximum current value across series for each deployment and metric."""
    is_recent = (col("sampled_at") > add_seconds(now, -lookback_s)) & (
        col("sampled_at") <= now
    )
    valid_value = when(~isnan("value"), col("value"))
    return (
        samples.withColumn("recent_at", when(is_recent, col("sampled_at")))
        .groupBy(*SERIES_KEYS)
        .agg(max_by("value", "recent_at").alias("value"))
        .groupBy("deployment_id", "metric")
        .agg(
            count(valid_value).alias("live_series"),
            F.max(valid_value).alias("max_value"),
        )
        .withColumn("status", when(col("live_series") > 0, "ok").otherwise("no_data"))
    )


def get_last_values(samples: DataFrame) -> DataFrame:
    """Return each series' sample count and latest value that is neither null nor NaN."""
    valid_sample_time = when(
        col("value").isNotNull() & ~isnan("value"), col("sampled_at")
    )
    return (
        samples.distinct()
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("samples"),
            max_by("value", valid_sample_time).alias("last_value"),
            F.max(valid_sample_time).alias("last_sampled_at"),
        )
    )
