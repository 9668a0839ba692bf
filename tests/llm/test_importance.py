import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from airshed.llm import importance, tables
from tests.helpers import records, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    add_conflicting_columns,
)


def test_weights_are_unigram_and_bigram_likelihood_ratios(spark):
    texts = ["a b , a", "b , c", "c c c", ""]
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    target_counts = Counter(ngrams[0])
    raw_counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    prior = importance.NUM_BUCKETS / 4

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 0.5) / (
            raw_counts.total() + importance.NUM_BUCKETS / 2
        )
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    docs_df = create_documents_df(
        spark, enumerate(text.upper().replace(" ,", ",") for text in texts)
    )
    resampled_df = importance.resample(
        docs_df, importance.compute_log_ratios(docs_df.filter("doc_id = 0"), docs_df), 1
    )
    expected = [sum(map(compute_log_ratio, doc_ngrams)) for doc_ngrams in ngrams]
    assert [row.log_weight for row in sorted(resampled_df.collect())] == pytest.approx(
        expected
    )


def test_samples_rows_in_proportion_to_weights(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    log_ratios = np.full(8, math.log(3))
    sampled_rows = to_sorted_tuples(
        importance.resample(docs_df, log_ratios, 0.025).filter("kept")
    )
    assert sorted(rank for *_, rank, _ in sampled_rows) == list(range(1000))
    assert 700 < sum(doc_id % 2 == 0 for doc_id, *_ in sampled_rows) < 790
    assert sampled_rows == to_sorted_tuples(
        importance.resample(docs_df.repartition(3), log_ratios, 0.025).filter("kept")
    )


@pytest.mark.parametrize(
    "rows, known, kept",
    [
        (
            EDGE_CASE_ROWS,
            [(1007, 1, 0), (1007, 1, 0), (1004, 0, 0), (None, 1, 0), (1005, None, 0)],
            7,
        ),
        (EDGE_CASE_ROWS, [], len(EDGE_CASE_ROWS)),
        ([], [(1, 1, 0)], 0),
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, rows, known, kept):
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    known = add_conflicting_columns(create_labels_df(spark, known))
    result = records(importance.select_by_quality(docs_df, known))
    assert sorted(row["rank"] for row in result) == list(range(len(rows)))
    assert sum(row["kept"] for row in result) == kept
    assert all(
        row["log_weight"] == 0 for row in result if row["doc_id"] in (1001, 1002, 1003)
    )


def test_filters_held_out_documents_by_quality(spark, large_dir):
    labels_df = tables.read(spark, large_dir, "labels")
    docs_df = tables.read_documents(spark, large_dir)
    resampled_df = importance.select_by_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.1
