"""Detect near-duplicate documents using SimHash (Charikar, STOC 2002) and ball hashing."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lower, lpad, struct
from xxhash import xxh64_intdigest

from airshed.llm import ball_hashing, tasks
from airshed.operators.components import connected_components
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Fingerprints within Hamming distance `max_distance` share an edge, and each connected component
    is identified by its smallest `doc_id`. Null text and text with no words have a zero
    fingerprint. `component_id` is null only if every id in the component is null.
    """
    components_df = _assign_components(documents, shingle_words, max_distance)
    component_ids = components_df.groupBy("component").agg(
        F.min("document.doc_id").alias("component_id")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    joined_df = join_lookup(components_df, component_ids.hint("merge"), ["component"])
    return joined_df.select("document.doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by text hash, and exact duplicates are reduced to a single
    row.
    """
    components_df = _assign_components(documents, shingle_words, max_distance)
    sort_key = struct(col("document.doc_id").isNull(), "document")
    canonical_df = components_df.groupBy("component").agg(
        F.min(sort_key)["document"].alias("document")
    )
    df = documents.select(
        struct("*").alias("row"), tasks.document_key().alias("document")
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(isnull("row.text"))
    )
    deduped_df = df.withColumn("copy", row_number).filter("copy = 1")
    return deduped_df.join(canonical_df.hint("merge"), "document", "left_semi").select(
        "row.*"
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.uint64:
    """Compute the SimHash of UTF-8 text from its XXH64 shingle hashes, including duplicates.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer
    than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    return bitwise_majority(
        np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    )


def bitwise_majority(hashes: np.ndarray) -> np.uint64:
    """Return the bits that are set in more than half of the hashes."""
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.uint64)[0]


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `component` (a representative fingerprint)."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    key = tasks.document_key()
    fingerprint = tasks.map_texts(fingerprint_batch, "long")
    df = documents.select(key.alias("document"), fingerprint.alias("fingerprint"))
    df = materialize(df, "fingerprints")
    edges = ball_hashing.find_hamming_edges(
        df.select("fingerprint").distinct(), max_distance
    )
    component_labels = connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    components_df = join_lookup(
        df, component_labels.hint("merge"), ["fingerprint"], "left"
    )
    components_df = components_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    return materialize(components_df, "components")
