"""Tests for stuck sensor detection: qualifying runs of identical values and minimal shuffled data."""

from datetime import timedelta

from pyspark.sql.functions import spark_partition_id

from airshed.operators import readings
from airshed.plans.common import load_deduplicated_readings
from airshed.sources.tables import create_small_table
from tests.helpers import settings, to_sorted_tuples
from tests.hostile_tables import START_TIME

SCHEMA = """
    city string, location string, parameter string, unit string, measurement_time timestamp,
    value double, kafka_timestamp timestamp, kafka_partition bigint, kafka_offset bigint"""


def test_readings_are_sorted_by_channel_within_partitions(spark, tiny_dir):
    deduplicated_df = load_deduplicated_readings(spark, tiny_dir)
    rows = deduplicated_df.select(
        spark_partition_id(), *readings.CHANNEL_KEYS, "value"
    ).collect()
    sort_keys = [row[:-1] for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_block_shuffle_includes_only_required_columns(spark, tiny_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        stuck_df = readings.detect_stuck_sensors(
            load_deduplicated_readings(spark, tiny_dir)
        )
        node, exchange_columns = stuck_df._jdf.queryExecution().executedPlan(), []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            exchange_columns.append(set(node.schema().fieldNames()))
        node = node.children().head()
    _, block_shuffle_columns = exchange_columns
    assert block_shuffle_columns == {
        *readings.CHANNEL_KEYS,
        "measurement_time",
        "value",
        "_block",
    }


def test_stuck_runs_span_blocks_and_ignore_duplicates_nulls_and_nans(spark):
    def to_timestamp(hour):
        return START_TIME + timedelta(hours=hour)

    def make_rows(city, hours, value, offset=0):
        return [
            (
                city,
                "Pier",
                "co",
                "ppm",
                to_timestamp(hour),
                value,
                START_TIME,
                0,
                offset,
            )
            for hour in hours
        ]

    archive_rows = [
        *make_rows("Long", range(3_000), 1.0) * 2,
        *make_rows("Long", [5], 2.0, offset=1),
        *make_rows("Long", [100], float("nan"), offset=1),
        *make_rows("Long", [200], None, offset=1),
        ("Long", "Pier", "co", "ppm", None, 3.0, START_TIME, 0, 2),
        *make_rows("", [0, 2, 4], 0.0),
        *make_rows("", [1, 3, 50], -0.0),
        *make_rows("Polled", [0] * 6, 1.0),
        *make_rows(None, range(6), 1.0),
    ]
    stuck_df = readings.detect_stuck_sensors(
        readings.distinct(create_small_table(spark, SCHEMA, archive_rows))
    )
    assert to_sorted_tuples(stuck_df.drop("location", "parameter", "unit")) == [
        ("", to_timestamp(0), to_timestamp(50), 0.0, 6),
        ("Long", to_timestamp(6), to_timestamp(2_999), 1.0, 2_994),
    ]
