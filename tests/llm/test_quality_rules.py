import random
from importlib.resources import files

import duckdb
import numpy as np
import pytest

from airshed.llm import quality_rules, tables, trees
from tests.helpers import assert_results_equal, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    prose,
    add_conflicting_columns,
)


def test_base_statistics_and_rules_match_reference_sql(spark):
    rng, repeated_text = random.Random(0), prose(1, 9)
    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [
        "".join(rng.choices(["a ", "é| ", "a\n", " \n"], k=size)) for size in range(150)
    ]
    texts += [
        prose(2, 19),
        prose(2, 20),
        *(f"{repeated_text} {prose(3, n)} {repeated_text}" for n in (41, 42)),
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        sql = (files("airshed.llm") / "sql/base_rule_statistics.sql").read_text()
        expected = connection.sql(sql).to_arrow_table()
    result = (
        quality_rules.evaluate_quality(docs_df, create_labels_df(spark, []))
        .toArrow()
        .sort_by("doc_id")
    )
    assert_results_equal(result.select(expected.column_names), expected)
    assert result["base_failed"].to_pylist()[-4:] == [True, False, True, False]


def test_outliers_have_short_paths():
    features = np.random.default_rng(0).normal(size=(2000, 3))
    forest = trees.fit_isolation_forest(features, 100, 128, seed=0)
    centre, edge, outlier = forest.total(
        np.array([[0, 0, 0], [2.5, 0, 0], [6, -6, 6.0]])
    )
    assert centre > 1 > edge > outlier


@pytest.mark.parametrize("count", [0, 1, 50])
def test_unsplittable_rows_have_average_path_length(count):
    forest = trees.fit_isolation_forest(np.ones((count, 2)), 10, 16, seed=0)
    assert forest.total(np.zeros((1, 2))) == pytest.approx([1])


@pytest.mark.parametrize("shouting_is_good", [False, True])
def test_labels_determine_anomaly_threshold(spark, shouting_is_good):
    rows = [(n, prose(n, 300)) for n in range(300)]
    rows += [(n, prose(n, 300).upper()) for n in range(300, 312)]
    rows += [(n, prose(n, 300).upper().replace(" ", "### ")) for n in range(312, 320)]
    good_count = 312 if shouting_is_good else 300
    labels = [(n, int(n < good_count), 0) for n in range(320)] + [
        (None, 0, 0),
        (5, None, 0),
        (5, 0, 0),
    ]
    result_df = quality_rules.evaluate_quality(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )
    assert (
        sum(row.kept != (row.doc_id < good_count) for row in result_df.collect()) <= 4
    )


def test_evaluates_every_edge_case_row(spark):
    labels_df = add_conflicting_columns(
        create_labels_df(spark, [(1007, 1, 0), (1007, 1, 0)])
    )
    results = records(
        quality_rules.evaluate_quality(
            add_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
            labels_df,
        )
    )
    assert len(results) == len(EDGE_CASE_ROWS)
    assert all(
        r["kept"] == (not r["base_failed"] and r["anomaly_score"] <= 0.6)
        for r in results
    )
    assert (
        quality_rules.evaluate_quality(
            create_documents_df(spark, []), labels_df
        ).collect()
        == []
    )


def test_filters_held_out_documents_by_quality(spark, large_dir):
    labels_df = tables.read(spark, large_dir, "labels")
    result_df = quality_rules.evaluate_quality(
        tables.read_documents(spark, large_dir), labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = result_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.96 and retention_rates[0] < 0.15
