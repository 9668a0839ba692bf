"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from airshed.operators.relational import join_lookup
from airshed.operators.timelines import Timeline, running_sum
from airshed.sources.workspace import materialize

# Largest safe group size for Spark's `median`, which buffers a group's values in one task's memory.
MAX_GROUP_ROWS = 200_000


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize `df` and return the rows of its small groups and its large groups (or None)."""
    df = materialize(df, "grouped-values")
    large_keys_df = (
        df.groupBy(*keys).count().filter(col("count") > max_group_rows).select(*keys)
    )
    if large_keys_df.isEmpty():
        return df, None
    large_keys_df = materialize(large_keys_df, "large-groups")
    return join_lookup(df, large_keys_df, keys, "left_anti"), join_lookup(
        df, large_keys_df, keys, "left_semi"
    )


def distributed_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median using parallel cumulative counts over value ranges."""
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    counts_df = materialize(counts_df, "value-counts")
    timeline = Timeline.by_rows(counts_df, keys, [value_col])
    cumulative_df = running_sum(
        counts_df.withColumn("_through", col("_copies")), timeline, "_through"
    )
    midpoints_df = counts_df.groupBy(*keys).agg((F.sum("_copies") / 2).alias("_half"))
    is_middle = col("_half").between(col("_through") - col("_copies"), col("_through"))
    middle_values_df = join_lookup(cumulative_df, midpoints_df, keys).filter(is_middle)
    return middle_values_df.groupBy(*keys).agg(avg(value_col).alias(output_col))
