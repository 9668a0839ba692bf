"""The insults in these tests are made-up words."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import queries, tables, toxicity, trees
from airshed.llm.toxicity_features import FEATURES, Lexicon, extract_features, terms
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    insulting,
    create_labels_df,
    prose,
    add_conflicting_columns,
)


def test_features_match_worked_example():
    lexicon = Lexicon(terms(pa.array(["gronkish"])).values.to_numpy(), np.full(4, 0.5))
    features = extract_features(
        pa.array(["YOU are GR0NK1SH!! gronky", "", "gronkish", "you"]), lexicon
    )
    assert dict(zip(FEATURES, features[0])) == {
        "word_density": 0.125,
        "word_hits": 1,
        "strongest_word": 0.5,
        "stem_density": 0.25,
        "strongest_stem": 0.5,
        "second_person_rate": 0.25,
        "second_person_proximity": 0.25,
        "capitals_rate": 0.5,
        "punctuation_rate": 0.5,
        "exclamation_rate": 0.5,
        "obfuscation_rate": 0.25,
        "log_words": pytest.approx(math.log(5)),
    }
    assert not features[1].any()
    assert not features[2:, FEATURES.index("second_person_proximity")].any()


def test_isotonic_regression_pools_violators():
    scores = np.array([1, 2, 3, 4, 5, 5, 6.0])
    labels = np.array([0, 1, 0, 0, 1, 0, 1])
    fitted = np.interp(scores, *trees.fit_isotonic(scores, labels))
    assert fitted == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 0.5, 0.5, 1])


def test_boosted_trees_learn_an_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 4))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(8000) < true_probs).astype(int)
    model = trees.fit_classifier(
        features[:6000], labels[:6000], np.arange(6000) % 4, seed=0
    )
    assert np.abs(model.probability(features[6000:]) - true_probs[6000:]).mean() < 0.04


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 5 else insulting)(n, 40 + n % 90)) for n in range(400)]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (None, 1, 1),
        (1001, 1, 0),
        (1004, 1, None),
        (1007, 1, 0),
        (0, 1, 0),
        (999, 1, 1),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    )
    return toxicity.fit(
        docs_df, add_conflicting_columns(create_labels_df(spark, labels))
    )


def test_drops_toxic_documents_and_keeps_edge_case_rows(spark, model):
    text_with_toxic_suffix = f"{prose(2, 5000)} {'skarnel ' * 300}"
    toxic_rows = [
        (1, insulting(777, 60)),
        (2, text_with_toxic_suffix),
        (None, f"{prose(3, 30)} Gr0nk!sh, SK4RN3L."),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*toxic_rows, *EDGE_CASE_ROWS])
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in records(filtered_df)
    ) == Counter(EDGE_CASE_ROWS)
    assert all(
        0 <= row["score"] <= 1 for row in records(toxicity.score(docs_df, model))
    )
    assert toxicity.score(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("known, expected", [([], 0), ([(1004, 1, 1)], 1)])
def test_score_is_constant_without_both_classes(spark, known, expected):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.score(
        docs_df, toxicity.fit(docs_df, create_labels_df(spark, known))
    )
    assert {row.score for row in scored_df.collect()} == {expected}


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_dir):
    labels = {
        row.doc_id: row.toxic
        for row in tables.read(spark, large_dir, "labels").collect()
    }
    confusion_matrix = Counter()
    for row in queries.toxicity_scores(spark, large_dir).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
        confusion_matrix[labels.get(row.doc_id), row.predicted] += row.held_out
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )
