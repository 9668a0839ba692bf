"""Assign global row numbers without shuffling all rows into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from airshed.sources.tables import create_small_table
from airshed.sources.workspace import materialize

# monotonically_increasing_id() uses this many low bits for the row number within a partition and
# the upper bits for the partition id.
_ROW_BITS = 33


def with_global_rank(df: DataFrame, *order_by: Column) -> DataFrame:
    """Return each row as a `row` struct with its zero-based `rank` in ascending `order_by` order.

    Tied rows get consecutive ranks and may span partitions. Only the sort keys are sorted. Both the
    row ids and the sorted positions are materialized so that task retries cannot renumber rows.
    """
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    indexed_df = df.select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("row_id"),
        *(key.alias(name) for key, name in zip(order_by, sort_keys)),
    )
    materialized_df = materialize(indexed_df, "rows")
    sort_keys.append("row_id")
    sorted_df = (
        materialized_df.select(sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    positions_df = sorted_df.select(
        "row_id", monotonically_increasing_id().alias("place")
    )
    positions_df = materialize(positions_df, "places").withColumn(
        "part", shiftright("place", _ROW_BITS)
    )

    # This collects at most one row per shuffle partition.
    partition_sizes = sorted(positions_df.groupBy("part").count().collect())
    start_ranks = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (pid, start - (pid << _ROW_BITS))
        for (pid, _), start in zip(partition_sizes, start_ranks)
    ]
    offsets = broadcast(
        create_small_table(df.sparkSession, "part long, shift long", offsets)
    )
    ranks_df = positions_df.join(offsets, "part").selectExpr(
        "row_id", "place + shift AS rank"
    )
    return materialized_df.join(ranks_df.hint("shuffle_hash"), "row_id").select(
        "row", "rank"
    )
