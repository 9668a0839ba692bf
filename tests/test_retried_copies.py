"""Tests that deduplicating retried events keeps the earliest row and bounds the rows per task."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, unix_date

from airshed.functions.times import utc_date
from airshed.jobs.compaction import compact
from airshed.operators.date_layout import DateLayout
from airshed.operators.readings import deduplicate_events
from airshed.sources.tables import create_small_table
from tests.helpers import assert_results_equal, at, to_sorted_tuples

SCHEMA = """
    kafka_offset bigint, kafka_partition bigint, measurement_time timestamp, parameter string,
    city string, location string, value double, ingested_at timestamp, event_date date"""


def create_archive_df(spark, num_rows, offset_expr="id"):
    """Create synthetic rows in four partitions, ingested in `id` order. Equal offsets are duplicates."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        f"{offset_expr} AS kafka_offset",
        f"{offset_expr} % 3 AS kafka_partition",
        f"timestamp_seconds({offset_expr}) AS measurement_time",
        f"concat('pm', {offset_expr} % 2) AS parameter",
        f"concat('City ', {offset_expr} % 5) AS city",
        f"concat('Pier ', {offset_expr} % 7) AS location",
        f"double({offset_expr} % 11) AS value",
        "timestamp_seconds(id) AS ingested_at",
        "date_from_unix_date(id % 2) AS event_date",
    )


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_deduplication_sorts_once_after_shuffle(spark):
    plan = get_final_plan(
        deduplicate_events(create_archive_df(spark, 2_000, "(id div 2)"))
    )
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("rows_per_core", [1_000, 4_000])
def test_partition_size_stays_bounded_as_archive_grows(spark, rows_per_core):
    num_rows = rows_per_core * spark.sparkContext.defaultParallelism
    deduped_df = deduplicate_events(
        create_archive_df(spark, num_rows), rows_per_task=500
    )
    partition_sizes = [
        row["count"]
        for row in deduped_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 650


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    archive_df = create_archive_df(spark, 6_000, "if(id % 3 = 2, 2, id)")
    deduped_df = deduplicate_events(archive_df)
    assert re.search("WindowGroupLimit .* Partial", get_final_plan(deduped_df))
    assert_results_equal(deduped_df, archive_df.filter("id % 3 != 2 OR id = 2"))


@pytest.mark.parametrize("repeats", [1, 100], ids=["few copies", "crowds"])
def test_keeps_earliest_row_unchanged_with_nulls_nans_and_signed_zeros(spark, repeats):
    def make_row(city, location, value, ingested_hour, partition_day):
        metadata = at(f"2025-06-03T0{ingested_hour}:00"), date(2025, 6, partition_day)
        return 1, 0, None, "pm25", city, location, value, *metadata

    nan = float("nan")
    originals = [
        make_row(None, "", nan, 1, 2),
        make_row("", "Pier", -0.0, 1, 1),
        make_row(" ", "", nan, 3, 1),
    ]
    duplicates = [make_row("", None, nan, 2, 1), make_row(None, "Pier", 0.0, 1, 2)]
    deduped_df = deduplicate_events(
        create_small_table(spark, SCHEMA, duplicates * repeats + originals)
    )
    assert_results_equal(deduped_df, create_small_table(spark, SCHEMA, originals))
    assert str(deduped_df.filter("location = 'Pier'").first().value) == "-0.0"


def test_compaction_shuffles_once_when_event_date_matches_measurement_time(
    spark, tmp_path, monkeypatch
):
    archive_df = create_archive_df(spark, 2_000, "(id div 2 * 600)")
    archive_df = archive_df.withColumn("event_date", utc_date("measurement_time"))
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def record_df_and_write(writer, path):
        written_dfs[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_df_and_write)
    compact(archive_df, f"{tmp_path}/zone")
    plan = get_final_plan(written_dfs[f"{tmp_path}/zone"])
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/zone"), archive_df.filter("id % 2 = 0")
    )


@pytest.mark.parametrize("repeats", [1, 100], ids=["few copies", "crowds"])
def test_compaction_deduplicates_across_date_partitions_and_handles_nulls(
    spark, tmp_path, repeats
):
    def make_row(measurement_day, city, value, ingested_hour, partition_day):
        measurement_time = measurement_day and at(f"2025-06-0{measurement_day}T23:30")
        metadata = at(f"2025-06-09T0{ingested_hour}:00"), partition_day and date(
            2025, 6, partition_day
        )
        return 1, 0, measurement_time, "pm25", city, "Pier", value, *metadata

    nan = float("nan")
    originals, duplicates = zip(
        (make_row(1, None, nan, 1, 1), make_row(1, "", nan, 2, 1)),
        (make_row(1, "Q", -0.0, 1, 1), make_row(1, "Q", 0.0, 2, 1)),
        (make_row(None, "Q", 1.0, 1, 2), make_row(None, "Q", 1.0, 2, 1)),
        (make_row(3, "Q", 1.0, 1, 2), make_row(3, "Q", 1.0, 1, 3)),
        (make_row(4, "Q", 1.0, 1, None), make_row(4, "Q", 1.0, 2, 4)),
    )
    report_df = compact(
        create_small_table(spark, SCHEMA, duplicates * repeats + originals),
        f"{tmp_path}/zone",
    )
    compacted_df = spark.read.schema(SCHEMA).parquet(f"{tmp_path}/zone")
    assert_results_equal(compacted_df, create_small_table(spark, SCHEMA, originals))
    counts_df = report_df.select(
        F.day("event_date"), "rows_before", "rows_after"
    ).dropna()
    assert to_sorted_tuples(counts_df) == [
        (1, 2 + 3 * repeats, 2),
        (2, 2, 2),
        (3, repeats, 0),
        (4, repeats, 0),
    ]


def test_only_skewed_dates_are_split_across_partitions(spark):
    day_expr = "if(id < 240000, 0, 1 + id div 2 % 5)"
    archive_df = create_archive_df(spark, 250_000, "(id div 2)").withColumns(
        {
            "measurement_time": expr(f"timestamp_seconds({day_expr} * 86400)"),
            "event_date": expr(f"date_from_unix_date({day_expr})"),
        }
    )
    deduped_df = deduplicate_events(archive_df, dates=DateLayout(archive_df))
    partition_counts = to_sorted_tuples(
        deduped_df.groupBy(unix_date("event_date"), spark_partition_id()).count()
    )
    assert sum(row_count for _, _, row_count in partition_counts) == 125_000
    assert [day for day, _, _ in partition_counts if day] == [1, 2, 3, 4, 5]
    assert 2 <= sum(day == 0 for day, _, _ in partition_counts) <= 3
