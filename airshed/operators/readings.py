"""Deduplicate archived measurements into readings and build data-quality reports on them.

An hourly value is polled several times before the next appears, so the archive holds many
duplicates. A channel is one station's time series for one pollutant in one unit.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    median,
    row_number,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from airshed.functions.numbers import is_finite
from airshed.functions.text import or_empty
from airshed.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    seconds_between,
    utc_date,
    utc_hour,
)
from airshed.operators.date_layout import TASK_COL, DateLayout
from airshed.operators.medians import (
    MAX_GROUP_ROWS,
    distributed_median,
    split_by_group_size,
)
from airshed.operators.relational import join_lookup
from airshed.operators.timelines import Timeline, collapse_consecutive_rows
from airshed.operators.trailing import Aggregate, TrailingRange
from airshed.pollutants import MICROGRAMS_PER_M3
from airshed.sources.workspace import materialize

STATION_KEYS = ("city", "location")
CHANNEL_KEYS = (*STATION_KEYS, "parameter", "unit")

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826

# Sorting this many archived rows takes a few hundred megabytes.
ROWS_PER_SORT = 1_000_000
_SAMPLES_PER_TASK = 100


def deduplicate_events(
    archive_df: DataFrame,
    rows_per_task: int = ROWS_PER_SORT,
    dates: DateLayout | None = None,
) -> DataFrame:
    """Keep each event's earliest ingested row. The same reading in another message is a new event.

    By default, the window sorts each file split before the shuffle, using about 20 times the
    split's size to drop very few rows. To avoid this, rows are first repartitioned based on the
    row count. Only hot keys, whose duplicates would skew a partition, are deduplicated map-side.
    The archive is also counted and sampled, so materialize expensive inputs first.

    If the archive's `dates` layout is given, the same shuffle also partitions rows by event date
    for writing. Only rows that may have a duplicate under another date are then shuffled twice.
    """
    key_cols = [
        "kafka_offset",
        "kafka_partition",
        "measurement_time",
        "value",
        "parameter",
    ]
    event_keys = [*key_cols, *map(or_empty, STATION_KEYS)]
    event_hash = xxhash64(*event_keys)

    def keep_earliest(df: DataFrame, *keys: Column | str) -> DataFrame:
        # Including the repartition key lets the window reuse that shuffle instead of adding one.
        window = Window.partitionBy(*keys).orderBy("ingested_at", "event_date")
        ranked_df = df.withColumn("copy", row_number().over(window))
        return ranked_df.filter(col("copy") == 1).drop("copy")

    def deduplicate_across_dates(df: DataFrame) -> DataFrame:
        return keep_earliest(
            df.repartition(num_partitions, "_digest"), *event_keys, "_digest"
        )

    total_rows = archive_df.count() if dates is None else dates.total
    num_partitions = max(
        archive_df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / rows_per_task),
    )
    hashed_df = archive_df.withColumn("_digest", event_hash)
    if hot_keys := _find_hot_keys(hashed_df, "_digest", total_rows / num_partitions):
        is_hot_key = col("_digest").isin(hot_keys)
        hashed_df = hashed_df.filter(~is_hot_key).unionByName(
            keep_earliest(hashed_df.filter(is_hot_key), *event_keys, "_digest")
        )
    if dates is None:
        return deduplicate_across_dates(hashed_df).drop("_digest")
    if (may_span_dates := dates.spanning_dates()) is not None:
        hashed_df = hashed_df.filter(~may_span_dates).unionByName(
            deduplicate_across_dates(hashed_df.filter(may_span_dates))
        )
    repartitioned_df = dates.deal(
        hashed_df.drop("_digest"), event_hash, total_rows / num_partitions
    )
    # Putting the date first saves a date-partitioned writer from sorting again.
    return keep_earliest(repartitioned_df, "event_date", *event_keys, TASK_COL).drop(
        TASK_COL
    )


def _find_hot_keys(df: DataFrame, key_col: str, rows_per_task: float) -> list:
    """Sample for keys that fill about a quarter of a task or more (at most a few per task)."""
    fraction = _SAMPLES_PER_TASK / max(rows_per_task, _SAMPLES_PER_TASK)
    counts_df = df.sample(fraction, seed=0).groupBy(key_col).count()
    return [
        row[key_col]
        for row in counts_df.filter(col("count") >= _SAMPLES_PER_TASK / 4).collect()
    ]


def distinct(archive_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per channel and time, with the latest revision's value and any `extra_aggs`."""
    revision = struct("kafka_timestamp", "kafka_partition", "kafka_offset", "value")
    # This aggregate sorts by its keys. Putting the channel first keeps identical names adjacent,
    # so they compress well in this shuffle and the next.
    return (
        archive_df.filter(is_finite("value"))
        .dropna(subset=[*CHANNEL_KEYS, "measurement_time"])
        .groupBy(*CHANNEL_KEYS, "measurement_time")
        .agg(
            F.max(revision)["value"].alias("value"),
            F.count("*").alias("copies"),
            (F.min("value") != F.max("value")).alias("revised"),
            F.min("kafka_timestamp").alias("first_seen"),
            *extra_aggs,
        )
    )


def filter_particulates(readings_df: DataFrame, *parameters: str) -> DataFrame:
    """Filter to readings of the given parameters measured in micrograms per cubic metre."""
    return readings_df.filter(
        col("parameter").isin(*parameters) & (col("unit") == MICROGRAMS_PER_M3)
    )


def compute_repoll_bias(archive_df: DataFrame) -> DataFrame:
    """Compute daily city means before and after deduplicating repeated polls."""
    group_keys = ["reading_date", "city", "parameter", "unit"]
    return (
        distinct(archive_df, F.sum("value").alias("polled_sum"))
        .withColumn("reading_date", utc_date("measurement_time"))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("polled_count"),
            (F.sum("polled_sum") / F.sum("copies")).alias("polled_mean"),
            F.count("*").alias("reading_count"),
            avg("value").alias("reading_mean"),
            count_distinct("location").alias("stations"),
        )
    )


def compute_rolling_means(readings_df: DataFrame, window_s: int = DAY) -> DataFrame:
    """Compute the trailing-window count, mean and max of each channel's non-negative readings."""
    window = TrailingRange(
        CHANNEL_KEYS, "measurement_time", lit(window_s * MICROS_PER_SECOND)
    )

    def get_partial_aggs(agg_func: Aggregate) -> list[Column]:
        return [window.newer(agg_func, "value"), window.older(agg_func, "value")]

    count, total = (
        sum(map(zeroifnull, get_partial_aggs(agg_func)))
        for agg_func in (F.count, F.sum)
    )
    statistics = {
        "readings": count,
        "mean_value": try_divide(total, count),
        "max_value": greatest(*get_partial_aggs(F.max)),
    }
    events_df = window.events(readings_df.filter(col("value") >= 0)).withColumns(
        statistics
    )
    return events_df.filter("arrives").select(
        *CHANNEL_KEYS, "measurement_time", *statistics
    )


def detect_gaps(readings_df: DataFrame, expected_interval_s: int = HOUR) -> DataFrame:
    """Find pairs of consecutive readings separated by more than the expected interval."""

    def is_within_interval(earlier: Column, later: Column) -> Column:
        interval_s = seconds_between(
            earlier["measurement_time"], later["measurement_time"]
        )
        return interval_s <= expected_interval_s

    runs_df = collapse_consecutive_rows(
        *_build_timeline(readings_df),
        adjacent=is_within_interval,
        keep=isnotnull("following"),
    )
    gap_start = col("last.measurement_time")
    gap_end = col("following.measurement_time")
    return runs_df.select(
        *CHANNEL_KEYS,
        gap_start.alias("last_before"),
        gap_end.alias("first_after"),
        (seconds_between(gap_start, gap_end) / HOUR).alias("gap_hours"),
    )


def detect_stuck_sensors(readings_df: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive identical values in each channel. Time gaps do not end a run."""
    runs_df = collapse_consecutive_rows(
        *_build_timeline(readings_df, "value"),
        same=["value"],
        keep=col("length") >= min_readings,
    )
    return runs_df.select(
        *CHANNEL_KEYS,
        col("first.measurement_time").alias("first_time"),
        col("last.measurement_time").alias("last_time"),
        "value",
        col("length").alias("readings"),
    )


def detect_outliers(
    readings_df: DataFrame,
    max_score: float = 5.0,
    min_readings: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find outliers by robust z-score, using each channel's exact median and MAD."""
    deviation = col("value") - col("median_value")
    channel_window = Window.partitionBy(*CHANNEL_KEYS)
    values_df = readings_df.select(*CHANNEL_KEYS, "measurement_time", "value")
    small_groups_df, large_groups_df = split_by_group_size(
        values_df, CHANNEL_KEYS, max(max_group_rows, min_readings)
    )
    stats_df = (
        small_groups_df.withColumns(
            {
                "median_value": median("value").over(channel_window),
                "size": F.count("*").over(channel_window),
            }
        )
        .filter(col("size") >= min_readings)
        .withColumn("mad", median(F.abs(deviation)).over(channel_window))
        .drop("size")
    )
    if large_groups_df is not None:
        medians_df = distributed_median(
            large_groups_df, CHANNEL_KEYS, "value", "median_value"
        )
        with_median_df = join_lookup(
            large_groups_df, materialize(medians_df, "medians"), CHANNEL_KEYS
        )
        deviations_df = with_median_df.withColumn("distance", F.abs(deviation))
        mad_df = distributed_median(deviations_df, CHANNEL_KEYS, "distance", "mad")
        stats_df = stats_df.unionByName(
            join_lookup(with_median_df, mad_df, CHANNEL_KEYS)
        )
    scored_df = stats_df.withColumn(
        "score", try_divide(deviation, MAD_TO_SIGMA * col("mad"))
    )
    return scored_df.filter(F.abs("score") > max_score)


def diurnal_profiles(
    readings_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each station's median PM2.5 by hour of day and its ratio to those medians' mean."""
    group_keys = [*STATION_KEYS, "hour_of_day"]
    values_df = (
        filter_particulates(readings_df, "pm25")
        .filter(col("value") > 0)
        .select(
            *STATION_KEYS, utc_hour("measurement_time").alias("hour_of_day"), "value"
        )
    )
    reading_count = F.count("*").alias("readings")
    small_groups_df, large_groups_df = split_by_group_size(
        values_df, group_keys, max_group_rows
    )
    hourly_df = small_groups_df.groupBy(*group_keys).agg(
        reading_count, median("value").alias("median_value")
    )
    if large_groups_df is not None:
        medians_df = distributed_median(
            large_groups_df, group_keys, "value", "median_value"
        )
        hourly_df = hourly_df.unionByName(
            large_groups_df.groupBy(*group_keys)
            .agg(reading_count)
            .join(medians_df, group_keys)
        )
    station_baseline = avg("median_value").over(Window.partitionBy(*STATION_KEYS))
    return hourly_df.withColumn(
        "relative_level", try_divide("median_value", station_baseline)
    )


def _build_timeline(
    readings_df: DataFrame, *extra_cols: str
) -> tuple[DataFrame, Timeline]:
    materialized_df = materialize(
        readings_df.select(*CHANNEL_KEYS, "measurement_time", *extra_cols), "readings"
    )
    return materialized_df, Timeline.by_rows(
        materialized_df, CHANNEL_KEYS, ["measurement_time"]
    )
