"""Tests for the physical plan properties that let queries scale to much larger inputs."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from airshed.operators.measurements import extract_measurements, to_raw_messages
from airshed.operators.timelines import Timeline
from airshed.plans import cities, history, live, monitoring
from airshed.plans.common import CLOCK
from airshed.plans.registry import all_queries
from airshed.sources.tables import read_table
from airshed.sources.workspace import materialize, get_shared_folder
from tests.helpers import settings

BATCH_QUERIES = [
    query for query in all_queries().values() if query.__module__ != live.__name__
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, tiny_dir, monkeypatch
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with ThreadPoolExecutor(4) as pool:
        result_plans = list(
            pool.map(
                lambda query: get_physical_plan(query(spark, tiny_dir)), BATCH_QUERIES
            )
        )
    for plan in write_plans + result_plans:
        assert not re.search(
            "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan
        )
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_messages_are_parsed_once_and_not_shuffled_even_when_filtered(spark, tiny_dir):
    measurements_df = extract_measurements(
        to_raw_messages(read_table(spark, tiny_dir, "topic_messages"), CLOCK)
    )
    plan = get_physical_plan(
        measurements_df.where(
            "city = 'Qelmora' AND fetched_at IS NOT NULL AND value > 0"
        )
    )
    assert "Exchange" not in plan
    assert plan.count("from_json(StructField(found") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    assert "In(metric, [air_quality" in get_physical_plan(
        monitoring.overview_dashboard(spark, tiny_dir)
    )
    assert "In(parameter, [pm10,pm25])" in get_physical_plan(
        cities.particulate_ratio(spark, tiny_dir)
    )
    assert "latitude" not in get_physical_plan(history.stuck_sensors(spark, tiny_dir))


def test_worst_city_days_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(cities.worst_city_days(spark, tiny_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "seconds", ["id * 86400", "0"], ids=["sparse key", "one instant"]
)
def test_hot_key_block_size_and_count_stay_bounded_with_many_partitions(spark, seconds):
    df = spark.range(60_000).selectExpr(
        "1 AS key", f"timestamp_seconds({seconds}) AS at", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        timeline = Timeline.by_rows(df, ["key"], ["at", "id"])
    block_ids = df.select(timeline.block).toArrow()[0].to_pylist()
    assert block_ids == sorted(block_ids)
    block_sizes = Counter(block_ids)
    assert len(block_sizes) < 300 and max(block_sizes.values()) < 3_000


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
