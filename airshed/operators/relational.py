"""Join and projection helpers for skewed keys and expensive expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, struct


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with null-safe keys, allowing AQE to split skewed partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. That fails in the common case where the lookup table was
    grouped by the same keys. Joining on a struct of the keys forces dedicated shuffles.

    Spark broadcasts a table that it estimates to be small. Estimates from compressed files are far
    too low, so use the "merge" hint on a lookup table that grows with `df`.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    keyed_lookup_df = lookup_df.select(struct(*join_keys).alias("_key"), *value_cols)
    return (
        df.withColumn("_key", struct(*join_keys))
        .join(keyed_lookup_df, "_key", how)
        .drop("_key")
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that filtering on it does not recompute it.

    The optimizer inlines a regular column's expression into every filter that references it and
    pushes the filter down to the scan. It cannot do this with the output of a generator.
    """
    return explode_outer(array(expr))
