"""Tests for the stage runner, using synthetic documents and a simulated stage failure."""

import pytest
from pyspark.errors import PySparkException

from airshed.llm.stages import run_stages
from airshed.sources.tables import table_path
from airshed.sources.workspace import write_table
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import create_documents_df


def drop_first(spark, docs, data_dir):
    return docs.filter("doc_id > 1")


def shout(spark, docs, data_dir):
    return docs.selectExpr("doc_id", "upper(text) AS text")


def fail_while_writing(spark, docs, data_dir):
    return docs.selectExpr(
        "doc_id", "if(doc_id = 3, raise_error('lost'), text) AS text"
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b"), (3, None)])
    write_table(docs_df, table_path(f"{tmp_path}/data", "documents"))
    return f"{tmp_path}/data"


def test_restart_reruns_only_failed_stage(spark, data_dir, tmp_path):
    def run_pipeline(first_stage, second_stage):
        stages = [("first", first_stage), ("second", second_stage)]
        return list(run_stages(spark, stages, data_dir, f"{tmp_path}/out"))

    with pytest.raises(PySparkException, match="lost"):
        run_pipeline(drop_first, fail_while_writing)
    resumed = run_pipeline(fail_while_writing, shout)
    assert to_sorted_tuples(resumed[-1].rows) == [(2, "B"), (3, None)]
    rerun = run_pipeline(fail_while_writing, fail_while_writing)
    assert [stage.path for stage in rerun] == [stage.path for stage in resumed]


def test_rejects_stage_output_built_from_different_input(spark, data_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    other_dir = f"{tmp_path}/other"
    write_table(create_documents_df(spark, []), table_path(other_dir, "documents"))
    list(run_stages(spark, [("shout", shout)], data_dir, output_dir))
    with pytest.raises(ValueError, match="was run on"):
        list(run_stages(spark, [("shout", shout)], other_dir, output_dir))
    with pytest.raises(ValueError, match="was run on"):
        list(
            run_stages(
                spark, [("drop", drop_first), ("shout", shout)], data_dir, output_dir
            )
        )
