"""Run pipeline stages over a corpus, checkpointing each so that an interrupted run can resume."""

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import tables
from airshed.sources.files import Folder
from airshed.sources.workspace import write_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StoredStage(NamedTuple):
    """A completed stage, with the path and DataFrame of its Parquet output."""

    name: str
    path: str
    rows: DataFrame


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, path: str
) -> Iterator[StoredStage]:
    """Run each stage on the previous stage's output, write the result under `path`, and yield it.

    Each attempt writes to its own directory, then records it in the commit marker `NAME.json`.
    Committed stages are skipped, and partial output is never read. A marker for a different input
    raises ValueError. Tables modified in place are not detected and require a new `path`.
    """
    folder = Folder(spark, path)
    source = Folder(spark, data_dir).path
    df = tables.read_documents(spark, data_dir)
    for name, stage in stages:
        if table := _get_committed_table(folder, name, source):
            df = spark.read.parquet(f"{folder.path}/{table}")
        else:
            table = f"{name}-{uuid4().hex}"
            df = write_table(stage(spark, df, data_dir), f"{folder.path}/{table}")
            folder.write_text(
                f"{name}.json", json.dumps({"input": source, "table": table})
            )
        yield StoredStage(name, f"{folder.path}/{table}", df)
        source = table


def _get_committed_table(folder: Folder, name: str, source: str) -> str | None:
    """Return the table recorded in a stage's commit marker, or None if there is no marker."""
    if not folder.exists(f"{name}.json"):
        return None
    marker = json.loads(folder.read_text(f"{name}.json"))
    if marker["input"] != source:
        raise ValueError(f"stage {name} in {folder.path} was run on {marker['input']}")
    return marker["table"]
