"""Score documents by masked pseudo-likelihood, using a network trained on the whole corpus.

A text's score is the sum of each token's log probability given its left and right context (Salazar
et al., "Masked language model scoring", ACL 2020). Tokens are lowercase words and runs of
punctuation.

The network predicts token ids. Common tokens have dedicated ids. Rare tokens are hashed to shared
ids, whose probability is split by token count: P(token) = P(id | context) * P(token | id).
"""

from collections import defaultdict
from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from airshed.llm import tasks, words
from airshed.llm.window_network import NetworkShape, Trainer, WindowNetwork
from airshed.operators.relational import join_lookup
from airshed.sources.tables import create_small_table
from airshed.sources.workspace import materialize

_WEIGHTS_PER_ROW = 512

# Pseudocount reserved in each shared id for tokens not seen in the corpus.
_UNSEEN_COUNT = 0.5


class Vocabulary(NamedTuple):
    """Common token hashes in id order, and the number of shared ids that follow for rare tokens."""

    common: np.ndarray
    shared_ids: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to vocabulary ids."""
        ids = pc.index_in(hashes, pa.array(self.common)).fill_null(-1).to_numpy().copy()
        rare_idx = np.flatnonzero(ids < 0)
        ids[rare_idx] = len(self.common) + hashes[rare_idx] % self.shared_ids
        return ids


class Model(NamedTuple):
    """A trained network with its vocabulary, per-id counts and rare-token counts (`token`, `count`)."""

    vocabulary: Vocabulary
    network: WindowNetwork
    id_counts: np.ndarray
    rare_counts: DataFrame


def fit(
    documents: DataFrame,
    vocabulary_size: int = 4096,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    rounds: int = 2,
    learning_rate: float = 0.05,
    seed: int = 0,
    num_shared_ids: int = 1024,
) -> Model:
    """Count all tokens in the corpus, then train on every token once per epoch.

    The `vocabulary_size - 1` most frequent tokens get dedicated ids. The rest are hashed to at most
    `num_shared_ids` shared ids.

    Each epoch has `rounds` rounds, each on a separate shard of the documents. In a round, every
    task trains a copy of the network on its partition, and the copies are averaged, weighted by
    token count. The weights therefore depend slightly on the input partitioning. A corpus with no
    tokens yields a model that scores every text 0.
    """
    counts_df = materialize(_count_tokens(documents), "token-counts")
    top_tokens = (
        counts_df.orderBy(desc("count"), "token").limit(vocabulary_size - 1).toArrow()
    )
    common_df = create_small_table(
        documents.sparkSession, "token long", zip(top_tokens["token"].to_pylist())
    )
    rare_df = counts_df.join(broadcast(common_df), "token", "left_anti")
    num_shared_ids = max(min(num_shared_ids, counts_df.count() - len(top_tokens)), 1)
    vocabulary = Vocabulary(top_tokens["token"].to_numpy(), num_shared_ids)
    id_counts = np.pad(top_tokens["count"].to_numpy(), (0, num_shared_ids))
    for bucket, count in (
        rare_df.groupBy(pmod("token", num_shared_ids)).sum("count").collect()
    ):
        id_counts[len(top_tokens) + bucket] = count
    network = WindowNetwork(id_counts, shape, seed)

    shard_id = pmod(xxhash64(tasks.document_key()), rounds)
    for step in range(epochs * rounds):
        shard_df = documents.filter(shard_id == step % rounds)
        decayed_rate = learning_rate / (1 + step) ** 0.5
        network.weights += _compute_mean_update(
            shard_df, vocabulary, network, decayed_rate, seed + step
        )
    return Model(vocabulary, network, id_counts, rare_df)


def score(
    documents: DataFrame, model: Model, max_broadcast_tokens: int = 2**22
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` (natural log) and `pseudo_perplexity` per row.

    Null text or text with no tokens gets a log likelihood of 0 and a null perplexity.

    Counts for the most frequent rare tokens, up to `max_broadcast_tokens`, are broadcast. The rest
    are looked up with a join, so the limit affects performance but not the scores.
    """
    rare_total = int(model.id_counts[len(model.vocabulary.common) :].sum())
    is_frequent = col("count") > rare_total // (max_broadcast_tokens + 1)
    partial_scores = _partial_scores(
        model, model.rare_counts.filter(is_frequent)
    ).alias("sums")
    df = documents.select("doc_id", partial_scores).select("doc_id", "sums.*")
    df = materialize(df.withColumn("row", monotonically_increasing_id()), "scores")

    correction = log(col("count") / _UNSEEN_COUNT).alias("gain")
    token_corrections = (
        model.rare_counts.filter(~is_frequent).select("token", correction).hint("merge")
    )
    matched_df = join_lookup(
        df.select("row", explode("pending").alias("token")),
        token_corrections,
        ["token"],
    )
    # Decimal sums are order-independent, so identical texts get identical scores.
    row_corrections = matched_df.groupBy("row").agg(
        F.sum(col("gain").cast("decimal(18, 12)")).alias("gain")
    )
    log_likelihood = col("log_likelihood") + coalesce(
        col("gain").cast("double"), lit(0.0)
    )
    scored_df = df.join(row_corrections.hint("merge"), "row", "left").withColumn(
        "log_likelihood", log_likelihood
    )
    perplexity = exp(-try_divide("log_likelihood", "n_tokens")).alias(
        "pseudo_perplexity"
    )
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", perplexity)


def _partial_scores(model: Model, counts_df: DataFrame) -> Column:
    """Score each text, treating rare tokens missing from `counts_df` as unseen.

    Those tokens are returned in `pending` so that the caller can correct the score.
    """
    vocabulary = model.vocabulary
    network = model.network
    id_totals = model.id_counts + _UNSEEN_COUNT
    table = counts_df.toArrow().sort_by("token")
    sc = counts_df.sparkSession.sparkContext
    broadcast_counts = sc.broadcast(
        (table["token"].to_numpy(), table["count"].to_numpy())
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        hashes, bounds = token_hashes(texts)
        ids = vocabulary.ids(hashes)
        log_probs = network.log_probabilities(network.windows(ids, bounds), ids)
        rare_idx = np.flatnonzero(ids >= len(vocabulary.common))
        unique_hashes, inverse_idx = np.unique(hashes[rare_idx], return_inverse=True)
        counts = words.look_up(*broadcast_counts.value, unique_hashes)[inverse_idx]
        log_probs[rare_idx] += np.log(
            np.maximum(counts, _UNSEEN_COUNT) / id_totals[ids[rare_idx]]
        )
        missing_idx = rare_idx[counts == 0]
        pending = pa.ListArray.from_arrays(
            np.searchsorted(missing_idx, bounds), hashes[missing_idx]
        )
        columns = [np.diff(bounds), words.reduce_groups(log_probs, bounds), pending]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "log_likelihood", "pending"]
        )

    return tasks.map_texts(
        score_batch, "n_tokens long, log_likelihood double, pending array<long>"
    )


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the per-text bounds."""
    tokenised = words.tokenise_with_punctuation(texts)
    return words.hash_strings(tokenised.strings).view(np.int64), tokenised.bounds


def _count_tokens(documents: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield np.unique(token_hashes(texts)[0], return_counts=True)

    partial_counts = tasks.map_text_partitions(
        documents, count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _compute_mean_update(
    documents: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each partition and average the weight deltas, reducing each block in one task."""
    initial_weights = network.weights
    offsets = np.arange(0, len(initial_weights), _WEIGHTS_PER_ROW)

    def train_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        local_network, num_tokens = deepcopy(network), 0
        trainer = Trainer(local_network, learning_rate, seed)
        for hashes, bounds in map(token_hashes, batches):
            trainer.learn(vocabulary.ids(hashes), bounds)
            num_tokens += len(hashes)
        if num_tokens:
            blocks = np.split(local_network.weights - initial_weights, offsets[1:])
            yield [
                offsets,
                np.full(len(offsets), num_tokens),
                [block.tobytes() for block in blocks],
            ]

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = defaultdict(float)
        token_counts = defaultdict(int)
        for batch in batches:
            for offset, num_tokens, delta in zip(*batch.to_pydict().values()):
                sums[offset] += num_tokens * np.frombuffer(
                    delta, initial_weights.dtype
                ).astype(np.float64)
                token_counts[offset] += num_tokens
        yield [
            list(sums),
            [(sums[offset] / token_counts[offset]).tobytes() for offset in sums],
        ]

    deltas_df = tasks.map_text_partitions(
        documents, train_partition, "first long, tokens long, change binary"
    )
    means_df = tasks.map_partitions(
        deltas_df.repartition("first"), average_deltas, "first long, change binary"
    )
    mean_update = np.zeros_like(initial_weights)
    for offset, delta in means_df.collect():
        mean_update[offset : offset + _WEIGHTS_PER_ROW] = np.frombuffer(delta)
    return mean_update
