"""Corpus pipeline tests. All data, including insults, duplicates and leaked items, is synthetic."""

import numpy as np

import corpus_pipeline
from airshed.sources.tables import create_small_table, table_path
from airshed.sources.workspace import write_table
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    insulting,
    create_labels_df,
    prose,
    get_reference_token_ids,
    add_conflicting_columns,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    write_table(create_labels_df(spark, labels), table_path(data_dir, "labels"))
    write_table(
        create_small_table(spark, "item_id long, text string", benchmark_items),
        table_path(data_dir, "benchmark"),
    )
    return write_table(docs_df, table_path(data_dir, "documents"))


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    item = prose(900, 30)
    passage = prose(901, 60)
    long_text = prose(902, 3000)
    rows = [(n, (prose if n % 5 else insulting)(n, 40 + n % 90)) for n in range(200)]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(150)]
    rows += [(500, f"first\n{passage}"), (501, f"{passage}\nsecond"), (502, long_text)]
    rows += [
        (503, f"{long_text} more"),
        (504, f"{prose(903, 20)} {item} {prose(904, 20)}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = write_tables(spark, str(tmp_path), rows, labels, [(1, item), (2, None)])
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}

    *filters, (_, pack) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [set(range(0, 200, 5)), {2**62}, {503, 1002, 1003}, {504}]
    for (name, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        docs_df = write_table(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        remaining_ids -= dropped_ids
        assert docs_df.dtypes == expected_dtypes
        assert {row["doc_id"] for row in records(docs_df)} == remaining_ids

    remaining_rows = records(docs_df)
    assert [
        (r["text"], r["n_chars"]) for r in remaining_rows if r["doc_id"] == 501
    ] == [("second", 6)]
    assert [row["doc_id"] for row in remaining_rows].count(1007) == 1
    chunks = records(pack(spark, docs_df, str(tmp_path)))
    packed_token_ids = np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), "<u4")
    assert sorted(packed_token_ids) == sorted(
        n for row in remaining_rows for n in [*get_reference_token_ids(row["text"]), 0]
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_reports_output_table_for_each_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    write_tables(spark, str(tmp_path), [(1, "one"), (2, None)], [], [])
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    name, row_count, path = capsys.readouterr().out.strip().split("\t")
    assert (name, row_count) == ("best_fit_packing", "2")
    assert {row["doc_id"] for row in records(spark.read.parquet(path))} == {1, 2}
