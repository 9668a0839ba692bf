"""Ordered per-key operations that handle data skew by splitting each key across tasks.

A window partitioned by key sorts all rows of a hot key on one core. These operators instead split
each key into consecutive blocks and process the blocks in parallel. Only one or two rows per block
are brought together to merge results across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    first,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

Accumulator = Callable[[DataFrame, WindowSpec], DataFrame]
AdjacencyPredicate = Callable[[Column, Column], Column]

_BLOCK_COL = "_block"

_BLOCKS_PER_PARTITION = 8
_MIN_MEAN_BLOCK_ROWS = 256
_MIN_ROWS_PER_TASK = 100_000
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Timeline:
    """Row ordering and block assignment per key. `block` must be non-decreasing in `order`.

    `tasks` is the number of tasks to distribute the blocks across, if the row count is known.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    tasks: int | None = None

    @classmethod
    def by_rows(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline of similarly sized blocks, sampling boundaries from `keys` and `order`.

        This splits a burst of rows at one timestamp, but not a long sparse key. There are at most a
        few blocks per shuffle partition, which bounds the sample size and the boundaries per key.
        These columns are scanned two extra times, so materialize `df` first if it is expensive.
        """
        sort_key = struct(
            *[col(name).alias(f"c{i}") for i, name in enumerate([*keys, *order])]
        )
        sort_keys_df = df.select(sort_key.alias("place"))
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        row_count = df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_partitions, max(num_cores, ceil(row_count / _MIN_ROWS_PER_TASK))
        )
        stride = max(
            _MIN_MEAN_BLOCK_ROWS, row_count // (_BLOCKS_PER_PARTITION * num_partitions)
        )
        sample_df = sort_keys_df.filter(xxhash64("place") % stride == 0)
        sampled_keys = collect_set("place")
        num_bounds, bounds_json = sample_df.agg(
            size(sampled_keys), to_json(sampled_keys, _MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()
        bounds = from_json(
            lit(bounds_json),
            ArrayType(sort_keys_df.schema[0].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )

        def bisect(index: Column, step: Column) -> Column:
            bound_reached = get(sort_array(bounds), index + step - 1) <= sort_key
            return when(bound_reached, index + step).otherwise(index)

        steps = [2**power for power in reversed(range(max(num_bounds, 1).bit_length()))]
        return cls(keys, order, aggregate(lit(steps), lit(0), bisect), num_tasks)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prefix_scan(
    df: DataFrame, timeline: Timeline, accumulate: Accumulator
) -> DataFrame:
    """Replace columns with their cumulative values over each key's full history.

    `accumulate` overwrites those columns using a cumulative window. It must be associative:
    replacing a prefix of rows with its accumulated row must not change later results.
    """
    block_window = Window.partitionBy(_BLOCK_COL, *timeline.keys).orderBy(
        *timeline.order
    )
    cross_block_window = Window.partitionBy(*timeline.keys).orderBy(_BLOCK_COL)
    blocks_df = df.withColumn(_BLOCK_COL, timeline.block)
    block_ends_df = (
        accumulate(blocks_df, cumulative_frame(block_window))
        .withColumn("_is_last", lead(lit(False), default=True).over(block_window))
        .filter("_is_last")
        .drop("_is_last")
    )
    carry_in_df = (
        accumulate(block_ends_df, cumulative_frame(cross_block_window))
        .withColumn(_BLOCK_COL, lead(_BLOCK_COL).over(cross_block_window))
        .filter(col(_BLOCK_COL).isNotNull())
    )
    seeded_df = blocks_df.withColumn("_is_row", lit(True)).unionByName(
        carry_in_df.withColumn("_is_row", lit(False))
    )
    return (
        accumulate(seeded_df, cumulative_frame(block_window))
        .filter("_is_row")
        .drop(_BLOCK_COL, "_is_row")
    )


def running_sum(df: DataFrame, timeline: Timeline, column: str) -> DataFrame:
    """Replace a column with its cumulative sum per key, including the current row."""
    return prefix_scan(
        df,
        timeline,
        lambda input_df, frame: input_df.withColumn(column, F.sum(column).over(frame)),
    )


def fill_forward(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in `columns` with the last non-null value per key."""

    def fill(input_df: DataFrame, frame: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: last(name, True).over(frame) for name in columns}
        )

    return prefix_scan(df, timeline, fill)


def collapse_consecutive_rows(
    df: DataFrame,
    timeline: Timeline,
    same: Sequence[str] = (),
    adjacent: AdjacencyPredicate | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows into maximal contiguous segments (gaps and islands).

    A segment continues while the `same` columns are equal and `adjacent(earlier, later)` is true.
    The result has the keys, the `same` columns, `length`, and three structs of the order columns:
    `first`, `last` and `following` (the row after the segment, or null). Only segments matching
    `keep` are returned; most others are filtered out before the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    sort_key = struct(*timeline.order)
    blocks_df = df.withColumn(_BLOCK_COL, timeline.block)
    if timeline.tasks:
        # Repartition first, since the window's shuffle would include the columns derived below.
        blocks_df = blocks_df.repartition(timeline.tasks, _BLOCK_COL, *timeline.keys)
    segments_df = blocks_df.select(
        *timeline.keys,
        *same,
        _BLOCK_COL,
        sort_key.alias("first"),
        sort_key.alias("last"),
        lit(None).alias("following"),
        lit(1).alias("length"),
    )

    def can_merge_with_next(window: WindowSpec) -> Column:
        condition = lead("first").over(window).isNotNull()
        for name in same:
            condition &= col(name).eqNullSafe(lead(name).over(window))
        if adjacent is not None:
            condition &= adjacent(col("last"), lead("first").over(window))
        return condition

    block_window = Window.partitionBy(_BLOCK_COL, *timeline.keys).orderBy("first")
    block_segments_df = _merge_segments(
        segments_df, block_window, can_merge_with_next(block_window)
    ).filter(col("_at_edge") | keep)

    # Each block's first and last segments go to one partition per key; the rest stay split by block.
    shard = when(~col("_at_edge"), col(_BLOCK_COL))
    boundary_window = Window.partitionBy("_shard", *timeline.keys).orderBy("first")
    crosses_boundary = col("following").isNull() & can_merge_with_next(boundary_window)
    merged_df = _merge_segments(
        block_segments_df.withColumn("_shard", shard), boundary_window, crosses_boundary
    )
    return merged_df.filter(keep).select(
        *timeline.keys, *same, "first", "last", "following", "length"
    )


def _merge_segments(
    segments_df: DataFrame, window: WindowSpec, merge_condition: Column
) -> DataFrame:
    """Merge each group of contiguous segments by extending the last one to span the group."""
    segment_ends_df = segments_df.withColumns(
        {
            "_continues": merge_condition,
            "_opening": first("first").over(cumulative_frame(window)),
            "_next": lead("first").over(window),
            "_through": F.sum("length").over(cumulative_frame(window)),
        }
    ).filter(~col("_continues"))
    segment_start = lag("_next").over(window)
    return segment_ends_df.withColumns(
        {
            "first": coalesce(segment_start, "_opening"),
            "following": coalesce("following", "_next"),
            "length": col("_through") - lag("_through", default=0).over(window),
            "_at_edge": segment_start.isNull() | col("_next").isNull(),
        }
    )
