import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import pseudo_likelihood
from airshed.llm.window_network import NetworkShape, WindowNetwork
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)


@pytest.fixture
def network():
    model = WindowNetwork(
        np.arange(11, 0, -1), NetworkShape(reach=2, embedding=3, hidden=4)
    )
    model.weights = np.random.default_rng(0).normal(0, 0.5, len(model.weights))
    return model


def test_context_window_is_bidirectional_and_excludes_target_and_other_documents(
    network,
):
    windows = network.windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    assert windows.tolist() == [
        [11, 11, 2, 3],
        [11, 1, 3, 11],
        [1, 2, 11, 11],
        [11, 11, 11, 11],
    ]


def test_token_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([3, 1, 11, 0], (11, 1)), np.arange(11)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-6)


def test_gradient_matches_finite_differences(network):
    token_ids = np.random.default_rng(1).integers(0, 11, 60)
    windows = network.windows(token_ids, np.array([0, 25, 60]))
    gradient = network.gradient(windows, token_ids)
    initial_weights = network.weights

    def compute_loss(delta):
        network.weights = initial_weights + delta
        return -network.log_probabilities(windows, token_ids).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(initial_weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def generate_counting_text(seed, num_words=400):
    """Generate words numbered in steps of 1 or 2 (mod 20), so both neighbours are predictive."""
    rng = random.Random(seed)
    return [
        f"w{number % 20}"
        for number in seed + np.cumsum(rng.choices([1, 2], k=num_words))
    ]


def test_distributed_training_learns_bidirectional_context(spark):
    corpus_df = create_documents_df(
        spark, [(n, " ".join(generate_counting_text(n))) for n in range(2000)]
    ).repartition(4)
    model = pseudo_likelihood.fit(corpus_df, epochs=2)
    held_out_words = generate_counting_text(-1)
    texts = [
        held_out_words,
        random.Random(0).sample(held_out_words, len(held_out_words)),
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    original, shuffled = sorted(pseudo_likelihood.score(docs_df, model).collect())
    # With left context alone, no model can achieve a perplexity below 2.
    assert original.pseudo_perplexity < 1.9
    assert shuffled.pseudo_perplexity > 20


@pytest.mark.parametrize("broadcast_tokens", [0, 3000, 2**22])
def test_edge_case_scores_equal_sum_of_token_log_probabilities(spark, broadcast_tokens):
    docs_df = add_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    model = pseudo_likelihood.fit(docs_df, vocabulary_size=100)
    tokenized_docs = [
        pseudo_likelihood.token_hashes(pa.array([text or ""]))
        for _, text in EDGE_CASE_ROWS
    ]
    corpus_tokens = np.concatenate([tokens for tokens, _ in tokenized_docs])
    token_counts = Counter(corpus_tokens)
    id_counts = Counter(model.vocabulary.ids(corpus_tokens))
    expected = []
    for tokens, offsets in tokenized_docs:
        token_ids = model.vocabulary.ids(tokens)
        log_probs = model.network.log_probabilities(
            model.network.windows(token_ids, offsets), token_ids
        )
        rare_token_probs = [
            token_counts[t] / (id_counts[i] + 0.5)
            for t, i in zip(tokens, token_ids)
            if i >= 99
        ]
        expected.append(log_probs.sum() + sum(map(math.log, rare_token_probs)))
    scored_rows = records(pseudo_likelihood.score(docs_df, model, broadcast_tokens))
    assert sorted(row["log_likelihood"] for row in scored_rows) == pytest.approx(
        sorted(expected)
    )
    assert max(row["n_tokens"] for row in scored_rows) == 40_000
    assert all(
        (row["pseudo_perplexity"] is None) == (row["n_tokens"] == 0)
        for row in scored_rows
    )


def test_scores_rare_words_by_corpus_frequency(spark):
    # Synthetic word counts, including a gibberish word that is absent from the corpus.
    counts = {"the": 300, "often": 95, "seldom": 10, "once": 1, "xqzzkv": 0}
    corpus_df = create_documents_df(spark, enumerate(Counter(counts).elements()))
    model = pseudo_likelihood.fit(corpus_df, vocabulary_size=2, epochs=0)
    scored_rows = sorted(
        pseudo_likelihood.score(
            create_documents_df(spark, enumerate(counts)), model
        ).collect()
    )
    expected = [math.log(max(count, 0.5) / 406) for count in counts.values()]
    assert [row.log_likelihood for row in scored_rows] == pytest.approx(
        expected, abs=0.1
    )


def test_rare_words_provide_predictive_context(spark):
    corpus_df = create_documents_df(
        spark, [(n, " ".join(generate_counting_text(n))) for n in range(2000)]
    ).repartition(4)
    model = pseudo_likelihood.fit(corpus_df, vocabulary_size=1)
    held_out_words = generate_counting_text(-1)
    texts = [
        held_out_words,
        random.Random(0).sample(held_out_words, len(held_out_words)),
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    original, shuffled = sorted(pseudo_likelihood.score(docs_df, model).collect())
    assert 3 * original.pseudo_perplexity < shuffled.pseudo_perplexity


def test_empty_corpus_produces_uninformative_model(spark):
    model = pseudo_likelihood.fit(create_documents_df(spark, []))
    assert (
        pseudo_likelihood.score(create_documents_df(spark, []), model).collect() == []
    )
    scored_df = pseudo_likelihood.score(
        create_documents_df(spark, [(1, "two words")]), model
    )
    assert tuple(scored_df.first()) == (1, 2, 0, 1)
