"""Detect and remove documents that contain benchmark items."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    log,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airshed.llm import tasks, words
from airshed.llm.benchmark_index import BenchmarkIndex, BenchmarkItem
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, first_word: long, distance: int, similarity: double>>"
)

# Estimated index memory per shingle, per item (at default settings) and per distinct item size.
_SHINGLE_BYTES = 23
_ITEM_BYTES = 7000
_SIZE_BYTES = 2**16


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 5,
    min_similarity: float = 0.8,
    radius: int = 11,
    index_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add a `matches` column listing the items of `benchmark` (`item_id`, `text`) found in each row.

    A SimHash is computed for every text window with the same word count as an item. Items of that
    size within `radius` bits are candidates, and a candidate matches if the weighted Jaccard
    similarity of the shingles is at least `min_similarity`. A shingle that occurs in n distinct
    items has weight 1 / (1 + ln n), which downweights shared templates. Case, punctuation and
    layout are ignored. Windows outside the radius are found through the item's rarest shingles, so
    no window that meets the threshold is missed.

    Each match holds the `item_id` and the best window's `first_word` (zero-based), `distance` and
    `similarity`. Texts and items that are null or have no words never match. An item shorter than
    a shingle matches only a text that has no other words. Duplicate items are counted once.

    The benchmark is broadcast in blocks of about `index_bytes`, with one pass over the texts per
    block. Only matches are materialized between passes, and each block is released after its pass.
    """
    sc = documents.sparkSession.sparkContext
    index = None
    matches = array().cast(_MATCHES_SCHEMA)
    previous_hits = []
    for items in _iter_item_blocks(benchmark, shingle_size, index_bytes):
        if index:
            hits = documents.select(_text_digest(), explode(matches).alias("match"))
            previous_hits.append(materialize(hits, "matches"))
            index.destroy()
        index = sc.broadcast(BenchmarkIndex(items, radius, min_similarity))
        matches = _find_matches(index, shingle_size)
    if previous_hits:
        documents = _with_stored_matches(
            documents, reduce(DataFrame.union, previous_hits)
        )
        matches = concat("matches", matches)
    return documents.withColumn("matches", sort_array(array_distinct(matches)))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return rows with no benchmark matches, unchanged. `options` are passed to `find_benchmark_items`."""
    wrapped_df = documents.select(struct("*").alias("row"), "text")
    annotated_df = find_benchmark_items(wrapped_df, benchmark, **options)
    return annotated_df.where(F.size("matches") == 0).select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(tasks.sanitised_text(), 256)).alias("digest")


def _with_stored_matches(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a `matches` column with the results of earlier passes, joined on the text digest."""
    matches_by_digest = hits.groupBy("digest").agg(
        collect_set("match").alias("earlier")
    )
    wrapped_df = documents.select(struct("*").alias("row"), _text_digest())
    annotated_row = (
        col("row").withField("matches", coalesce("earlier", array())).alias("row")
    )
    return (
        join_lookup(wrapped_df, matches_by_digest, ["digest"], "left")
        .select(annotated_row)
        .select("row.*")
    )


def _find_matches(index: Broadcast, shingle_size: int) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def search(texts: pa.Array) -> pa.Array:
        shingles, bounds = words.hash_shingles(
            words.tokenise_words(texts), shingle_size
        )
        return pa.array(index.value.matches(shingles, bounds), arrow_type)

    return tasks.map_texts(search, _MATCHES_SCHEMA)


def _iter_item_blocks(
    benchmark: DataFrame, shingle_size: int, index_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield blocks of items sorted by size, so that each block needs only a few window sizes."""
    items, estimated_bytes = [], 0
    for row in _build_weighted_items(benchmark, shingle_size).toLocalIterator():
        size = len(row.shingles)
        is_new_size = not items or len(items[-1].shingles) != size
        shingles = np.array(row.shingles, np.int64).view(np.uint64)
        items.append(BenchmarkItem(row.item_id, shingles, np.array(row.weights)))
        estimated_bytes += (
            _SHINGLE_BYTES * size + _ITEM_BYTES + _SIZE_BYTES * is_new_size
        )
        if estimated_bytes >= index_bytes:
            yield items
            items, estimated_bytes = [], 0
    if items:
        yield items


def _build_weighted_items(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, bounds = words.hash_shingles(
            words.tokenise_words(texts), shingle_size
        )
        return pa.ListArray.from_arrays(bounds, shingles.view(np.int64))

    shingles_col = tasks.map_texts(compute_shingles, "array<long>").alias("shingles")
    items = benchmark.select(col("item_id").cast("long"), shingles_col).distinct()
    occurrences = items.withColumn("content", xxhash64("shingles")).select(
        "item_id", "content", posexplode("shingles").alias("place", "shingle")
    )
    weight = 1 / (1 + log(count_distinct("content")))
    weighted = join_lookup(
        occurrences,
        occurrences.groupBy("shingle").agg(weight.alias("weight")),
        ["shingle"],
    )
    ordered_shingles = sort_array(
        collect_list(struct("place", "shingle", "weight"))
    ).alias("parts")
    weighted_items = weighted.groupBy("item_id", "content").agg(ordered_shingles)
    weighted_items = weighted_items.selectExpr(
        "item_id", "parts.shingle AS shingles", "parts.weight AS weights"
    )
    return weighted_items.orderBy(F.size("shingles"), "item_id")
