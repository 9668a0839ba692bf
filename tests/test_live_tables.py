"""Tests that live tables match batch results despite restarts, replays and out-of-order data."""

import shutil
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    struct,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import HOUR, floor_time
from airshed.operators.measurements import extract_measurements, to_raw_messages
from airshed.plans.common import CLOCK
from airshed.sources.feeds import FolderFeed, create_table_feed
from airshed.sources.tables import SCHEMAS, read_table, create_small_table, table_path
from airshed.sources.versions import KeyedTable
from airshed.streaming.alerts import AlertStates
from airshed.streaming.readings import HourlyCityMeans, LatestReadings, PollutantGauges
from airshed.streaming.runs import RunRates, RunState
from tests.helpers import (
    assert_results_equal,
    at,
    settings,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.hostile_tables import START_TIME

READING_SCHEMA = """
    city string, location string, parameter string, unit string, measurement_time timestamp,
    value double"""


def update_with_crash_and_restart(table, stream_df, monkeypatch):
    """Simulate a crash after a batch is written but before it is committed, then restart."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("the application was killed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        table.update(stream_df)
    table.update(stream_df)


@pytest.mark.parametrize(
    ("kind", "source", "result"),
    [
        (RunState, "poll_runs", "stream_run_state"),
        (RunRates, "poll_runs", "stream_run_rates"),
        (PollutantGauges, "topic_messages", "stream_pollutant_gauges"),
        (HourlyCityMeans, "topic_messages", "stream_hourly_city_means"),
        (LatestReadings, "topic_messages", "stream_latest_readings"),
    ],
)
def test_updates_are_idempotent_across_restarts_and_replays(
    spark, tmp_path, hostile_dir, monkeypatch, kind, source, result
):
    source_df = read_table(spark, hostile_dir, source)
    feed = FolderFeed(f"{tmp_path}/feed", SCHEMAS[source])
    stream_df = feed.stream(spark)
    if source == "topic_messages":
        stream_df = extract_measurements(to_raw_messages(stream_df, CLOCK))
    for batch_id in range(3):
        feed.append(
            source_df.filter(pmod(xxhash64(source_df.columns[0]), 3) == batch_id)
        )
        table = kind(spark, f"{tmp_path}/live")
        if batch_id == 1:
            update_with_crash_and_restart(table, stream_df, monkeypatch)
        else:
            table.update(stream_df)
        assert table.read().count() > 0
    assert_results_equal(table.read(), run_reference_sql(hostile_dir, result))


def test_late_success_shortens_failure_streak_without_affecting_other_pollers(
    spark, tmp_path
):
    feed = FolderFeed(f"{tmp_path}/feed", SCHEMAS["poll_runs"])
    table = RunState(spark, f"{tmp_path}/live")

    def ingest_and_get_streaks(*runs):
        rows = [
            (run_id, deployment_id, START_TIME + timedelta(minutes=run_id), 1.0, ok)
            for run_id, deployment_id, ok in runs
        ]
        feed.append(create_small_table(spark, feed.schema, rows))
        table.update(feed.stream(spark))
        return dict(
            to_sorted_tuples(
                table.read().select("deployment_id", "consecutive_failures")
            )
        )

    assert ingest_and_get_streaks(
        (1, 1, False), (3, 1, False), (4, 1, False), (5, 2, False)
    ) == {1: 3, 2: 1}
    assert ingest_and_get_streaks((2, 1, True)) == {1: 2, 2: 1}
    assert ingest_and_get_streaks((0, 1, False), (6, 2, False)) == {1: 2, 2: 2}


def test_each_batch_writes_only_new_failures(spark, tmp_path):
    table = RunState(spark, str(tmp_path))
    for run_id in range(3):
        table.apply(
            create_small_table(
                spark, SCHEMAS["poll_runs"], [(run_id, 1, START_TIME, 1.0, False)]
            ),
            run_id,
        )
    assert table.read().first().consecutive_failures == 3
    assert spark.read.parquet(f"{tmp_path}/failures").count() == 3


def test_hourly_means_accept_late_data_and_use_rocksdb_state_store(spark, tmp_path):
    schema = """city string, location string, parameter string, unit string,
        measurement_time timestamp, value double"""
    feed = FolderFeed(f"{tmp_path}/feed", schema)
    table = HourlyCityMeans(spark, f"{tmp_path}/live")
    for days in (["2025-06-10"], ["2025-06-10", "2020-06-01"]):
        feed.append(
            create_small_table(
                spark, schema, [("Q", "P", "co", "ppm", at(d), 1.0) for d in days]
            )
        )
        table.update(feed.stream(spark))
    hourly_counts = to_sorted_tuples(table.read().select("hour_start", "readings"))
    assert hourly_counts == [(at("2020-06-01"), 1), (at("2025-06-10"), 1)]
    assert "RocksDB" in (tmp_path / "live/progress/offsets/0").read_text()


class MeansWithSourceColumnOrder(HourlyCityMeans):
    """Variant of HourlyCityMeans that keeps the source column order when deduplicating."""

    def prepare(self, stream_df):
        readings_df = stream_df.select(
            floor_time("measurement_time", HOUR).alias("hour_start"), "*"
        )
        hourly_groups = readings_df.dropDuplicates().groupBy(*self.keys)
        means_df = hourly_groups.agg(count("*"), avg("value"), F.max("value"))
        return means_df.toDF(*self.keys, "readings", "avg_value", "max_value")


def test_hourly_means_shuffle_fewer_bytes_than_with_source_column_order(
    spark, tmp_path, sample_dir, monkeypatch
):
    shuffle_bytes = []
    original_stop = StreamingQuery.stop

    def record_shuffle_and_stop(query):
        node = query._jsq.streamingQuery().lastExecution().executedPlan()
        total_bytes = 0
        while node.children().nonEmpty():
            if node.nodeName() == "Exchange":
                total_bytes += node.longMetric("shuffleBytesWritten").value()
            node = node.children().head()
        shuffle_bytes.append(total_bytes)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_shuffle_and_stop)
    measurements_df = extract_measurements(
        to_raw_messages(read_table(spark, sample_dir, "topic_messages"), CLOCK)
    )
    feed = FolderFeed(f"{tmp_path}/feed", READING_SCHEMA)
    feed.append(measurements_df.dropna(subset="measurement_time"))
    tables = HourlyCityMeans(spark, f"{tmp_path}/a"), MeansWithSourceColumnOrder(
        spark, f"{tmp_path}/b"
    )
    for table in tables:
        table.update(feed.stream(spark))
    assert 0 < shuffle_bytes[0] < 0.95 * shuffle_bytes[1]
    assert_results_equal(tables[0].read(), tables[1].read())


def test_hourly_means_resume_from_checkpoint_with_different_column_order(
    spark, tmp_path
):
    feed = FolderFeed(f"{tmp_path}/feed", READING_SCHEMA)
    for table_cls, values in (
        (MeansWithSourceColumnOrder, [1.0]),
        (HourlyCityMeans, [1.0, 3.0]),
    ):
        rows = [
            ("Q", "P", "co", "ppm", at("2025-06-10T08:30"), value) for value in values
        ]
        feed.append(create_small_table(spark, READING_SCHEMA, rows))
        table = table_cls(spark, f"{tmp_path}/live")
        table.update(feed.stream(spark))
    assert to_sorted_tuples(table.read()) == [
        (at("2025-06-10T08:00"), "Q", "co", "ppm", 2, 2.0, 3.0)
    ]


def test_hourly_means_deduplicate_readings_with_nulls_and_signed_zeros(spark, tmp_path):
    hour_start = at("2025-06-10T08:00")
    mid_hour = at("2025-06-10T08:30")
    first_batch = [
        (None, None, hour_start, -0.0),
        (None, "", hour_start, 0.0),
        ("Q", "P", None, 9.0),
    ]
    second_batch = [
        (None, None, hour_start, 0.0),
        (None, None, hour_start, 2.0),
        (None, None, mid_hour, 2.0),
    ]
    feed = FolderFeed(f"{tmp_path}/feed", READING_SCHEMA)
    for batch in (
        first_batch * 2,
        [],
        second_batch + first_batch,
        [("", None, mid_hour, 5.0)],
    ):
        rows = [
            (city, location, "co", None, time, value)
            for city, location, time, value in batch
        ]
        feed.append(create_small_table(spark, READING_SCHEMA, rows))
        table = HourlyCityMeans(spark, f"{tmp_path}/live")
        table.update(feed.stream(spark))
    expected = [
        (hour_start, None, "co", None, 4, 1.0, 2.0),
        (hour_start, "", "co", None, 1, 5.0, 5.0),
    ]
    assert to_sorted_tuples(table.read()) == expected


def test_alert_fires_for_late_arriving_series(spark, tmp_path):
    table = AlertStates(spark, str(tmp_path))
    metric = "ingestion_consecutive_failures"
    for deployment_id in (0, 1):
        samples = [
            (deployment_id, metric, "", START_TIME + timedelta(minutes=n), 5.0)
            for n in range(61)
        ]
        table.apply(
            create_small_table(spark, SCHEMAS["metric_samples"], samples), deployment_id
        )
    expected = [
        ("consecutive_failures", deployment_id, "", "firing", START_TIME, 1)
        for deployment_id in (0, 1)
    ]
    assert to_sorted_tuples(table.read()) == expected
    firing_df = table.transitions().filter("state = 'firing'").select("changed_at")
    assert to_sorted_tuples(firing_df) == [(START_TIME + timedelta(minutes=5),)] * 2


def test_alerts_match_batch_evaluation_with_out_of_order_samples(
    spark, tmp_path, hostile_dir
):
    samples_df = read_table(spark, hostile_dir, "metric_samples")
    table = AlertStates(spark, str(tmp_path))
    for batch_id in range(3):
        table.apply(
            samples_df.filter(pmod(xxhash64("metric", "sampled_at"), 3) == batch_id),
            batch_id,
        )
    assert_results_equal(
        table.read(), run_reference_sql(hostile_dir, "stream_alert_states")
    )
    assert_results_equal(
        table.transitions(), run_reference_sql(hostile_dir, "alert_transitions")
    )


def test_alert_transitions_are_logged_once_when_batch_ends_mid_tick(
    spark, tmp_path, hostile_dir, monkeypatch
):
    samples_df = read_table(spark, hostile_dir, "metric_samples")
    feed = FolderFeed(f"{tmp_path}/feed", SCHEMAS["metric_samples"])
    elapsed_seconds = unix_seconds("sampled_at") - int(START_TIME.timestamp())
    sort_key = struct(elapsed_seconds.alias("at"), col("metric").alias("name"))
    batch_boundaries = [
        struct(lit(second).cast("long").alias("at"), lit("ingestion_d").alias("name"))
        for second in (-(10**6), 8_000, 88_200, 91_807, 93_600, 10**6)
    ]
    for batch_id, (start, end) in enumerate(pairwise(batch_boundaries)):
        feed.append(samples_df.filter((sort_key >= start) & (sort_key < end)))
        table = AlertStates(spark, f"{tmp_path}/live")
        if batch_id == 3:
            update_with_crash_and_restart(table, feed.stream(spark), monkeypatch)
        else:
            table.update(feed.stream(spark))

    assert_results_equal(
        table.read(), run_reference_sql(hostile_dir, "stream_alert_states")
    )
    assert_results_equal(
        table.transitions(), run_reference_sql(hostile_dir, "alert_transitions")
    )


def test_local_state_uses_one_partition_per_core_unless_configured(
    spark, tmp_path, tiny_dir
):
    feed = create_table_feed(spark, tiny_dir, "poll_runs")[0]
    partitions_conf = "spark.sql.shuffle.partitions"

    def count_state_partitions(name: str) -> int:
        RunRates(spark, f"{tmp_path}/{name}").update(feed.stream(spark))
        return len(list(tmp_path.glob(f"{name}/progress/state/0/[0-9]*")))

    with settings(spark, {partitions_conf: "3"}):
        assert count_state_partitions("chosen") == 3
        spark.conf.unset(partitions_conf)
        assert (
            count_state_partitions("default") == spark.sparkContext.defaultParallelism
        )
        assert spark.conf.get(partitions_conf, None) is None


def test_keyed_table_compacts_old_versions_and_ignores_uncommitted_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for version, row in enumerate(
        [(None, 1), ("a", 2), (None, None), ("b", 4), ("a", 5)]
    ):
        table.upsert(create_small_table(spark, schema, [row]), version)
    assert to_sorted_tuples(table.read()) == [(None, None), ("a", 5), ("b", 4)]
    assert all("version=4" in file for file in table.read().inputFiles())
    assert to_sorted_tuples(table.read(before=2)) == [(None, 1), ("a", 2)]

    (tmp_path / "version=5" / "attempt=0").mkdir(parents=True)
    assert table.next_version() == 5
    for version in range(4):
        shutil.rmtree(tmp_path / f"version={version}")
    keys_df = create_small_table(spark, "key string", [(None,), ("b",), ("absent",)])
    assert to_sorted_tuples(table.read(keys=keys_df)) == [(None, None), ("b", 4)]


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, tiny_dir):
    runs_df = read_table(spark, tiny_dir, "poll_runs")
    path = table_path(str(tmp_path), "poll_runs")
    runs_df.write.option("maxRecordsPerFile", 2).parquet(path)
    feed, batch_limit = create_table_feed(spark, str(tmp_path), "poll_runs")
    assert feed.path == path
    assert batch_limit < runs_df.count()
