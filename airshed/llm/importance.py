"""Select documents that match a target distribution using importance resampling.

Based on Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (NeurIPS 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from airshed.llm import labels as labelling
from airshed.llm import tasks, words
from airshed.llm.ranking import with_global_rank

NUM_BUCKETS = 2**16

# Average pseudocount per bucket for smoothing the target model toward the raw distribution.
_PRIOR_PER_BUCKET = 0.25


def select_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_target_rows: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Resample documents, using the positive `labels` (`doc_id`, `quality`) as the target.

    The target model is fitted on at most `max_target_rows` positive examples, and the raw model on
    all documents. The sampling fraction equals the positive label rate. Null labels are ignored,
    and all rows are kept if there are no labels. See `resample` for the output columns.
    """
    valid_labels = labelling.clean_labels(labels, "quality")
    fraction = valid_labels.agg(coalesce(avg("label"), lit(1.0))).first()[0]
    positive_labels = labelling.sample(
        valid_labels.filter("label = 1"), max_target_rows, seed
    )
    target_df = documents.join(positive_labels, "doc_id", "left_semi")
    return resample(documents, compute_log_ratios(target_df, documents), fraction, seed)


def compute_log_ratios(
    target_df: DataFrame, raw_df: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each hash bucket of unigrams and bigrams.

    Both models count every n-gram in their input. An empty target yields all zeros.
    """
    target_counts = _counts(target_df, num_buckets)
    raw_counts = _counts(raw_df, num_buckets) + 0.5
    raw_probs = raw_counts / raw_counts.sum()
    prior = _PRIOR_PER_BUCKET * num_buckets
    target_probs = (target_counts + prior * raw_probs) / (target_counts.sum() + prior)
    return np.log(target_probs / raw_probs)


def resample(
    documents: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the rows without replacement, in proportion to their importance weights.

    Returns every row with `doc_id`, `log_weight`, `sampling_key` (log weight plus Gumbel noise), a
    zero-based `rank`, and `kept`, which is true for exactly the top `round(fraction * rows)` keys.
    Null or empty text has a log weight of 0. The noise is a hash of the seed, id and text, so the
    sample is deterministic. Duplicate rows tie and get consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be from 0 to 1")

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ngrams = _hash_ngrams(texts, len(log_ratios))
        return pa.array(
            sum(
                words.reduce_groups(log_ratios[buckets], bounds)
                for buckets, bounds in ngrams
            )
        )

    random_bits = shiftrightunsigned(xxhash64(lit(seed), tasks.document_key()), 12)
    gumbel_noise = -log(-log((random_bits + 0.5) / 2**52))
    log_weight = tasks.map_texts(compute_log_weights, "double")
    weighted_df = documents.select(
        "doc_id",
        log_weight.alias("log_weight"),
        (log_weight + gumbel_noise).alias("sampling_key"),
    )
    ranked_df = with_global_rank(weighted_df, -col("sampling_key"), col("doc_id"))
    is_sampled = col("rank") < round(fraction * documents.count())
    return ranked_df.select("row.*", "rank", is_sampled.alias("kept"))


def _counts(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in batches:
            for buckets, _ in _hash_ngrams(texts, num_buckets):
                counts += np.bincount(buckets, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield [nonempty_buckets, counts[nonempty_buckets]]

    partial_counts = tasks.map_text_partitions(
        documents, count_partition, "bucket int, count long"
    )
    table = partial_counts.groupBy("bucket").sum("count").toArrow()
    return np.bincount(table[0].to_numpy(), table[1].to_numpy(), num_buckets)


def _hash_ngrams(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket indices and per-text bounds, first for unigrams and then for bigrams."""
    tokenised = words.tokenise_with_punctuation(texts)
    hashes = words.hash_strings(tokenised.strings)
    bigram_counts = np.maximum(np.diff(tokenised.bounds) - 1, 0)
    yield (hashes % num_buckets).view(np.int64), tokenised.bounds
    bigram_hashes = words.hash_windows(hashes, 2)[
        words.concat_ranges(tokenised.bounds[:-1], bigram_counts)
    ]
    yield (bigram_hashes % num_buckets).view(np.int64), words.counts_to_bounds(
        bigram_counts
    )
