"""Tests for data lake job output and idempotency across failures and retries."""

import hashlib
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from airshed.jobs.city_day_table import CityDayTable
from airshed.jobs.compaction import compact
from airshed.operators import topic_audit
from airshed.operators.measurements import (
    extract_measurements,
    to_raw_messages,
    get_rejected_messages,
)
from airshed.plans.common import CLOCK
from airshed.sources.files import Folder
from airshed.sources.tables import SCHEMAS, read_table, create_small_table
from airshed.sources.topics import KafkaTopic, from_kafka
from tests.helpers import (
    assert_results_equal,
    at,
    records,
    run_reference_sql,
    to_sorted_tuples,
)


def create_messages_df(spark, *payloads, first_offset=0):
    rows = [
        (first_offset + i, 0, CLOCK, None, payload)
        for i, payload in enumerate(payloads)
    ]
    return create_small_table(spark, SCHEMAS["topic_messages"], rows)


def build_message_payload(*readings, city="Qelmora") -> bytes:
    measurements = [
        {"parameter": "pm25", "value": value, "unit": unit, "lastUpdated": time}
        for value, unit, time in readings
    ]
    station = {"city": city, "location": "Pier", "measurements": measurements}
    return json.dumps({"result": station}).encode()


def inject_move_failure(monkeypatch, fail_on_call):
    move_calls, original_move = [], Folder.move

    def flaky_move(folder, source, target):
        move_calls.append(source)
        if len(move_calls) == fail_on_call:
            raise OSError("the storage went away")
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", flaky_move)


def test_deduplicates_within_but_not_across_messages(spark):
    utc_time = "2025-06-01T08:00:00.25Z"
    offset_time = "2025-06-01T09:00:00.25+01"
    payload = build_message_payload((12, "a", utc_time), (12.0, "b", offset_time))
    measurements_df = extract_measurements(
        to_raw_messages(create_messages_df(spark, payload, payload), CLOCK)
    )
    hash_inputs = [
        f"Qelmora||Pier||pm25||12.0||2025-06-01 08:00:00.25||0||{offset}"
        for offset in (0, 1)
    ]
    expected = [
        (i, "a", hashlib.sha256(text.encode()).hexdigest())
        for i, text in enumerate(hash_inputs)
    ]
    assert (
        to_sorted_tuples(measurements_df.select("kafka_offset", "unit", "event_id"))
        == expected
    )


def test_invalid_utf8_is_archived_and_quarantined(spark):
    # The corrupted bytes are synthetic test data.
    rejected_df = get_rejected_messages(
        to_raw_messages(create_messages_df(spark, b"\xff{"), CLOCK)
    )
    assert to_sorted_tuples(rejected_df.select("reason", "payload")) == [
        ("malformed", "\ufffd{")
    ]


def test_from_kafka_matches_topic_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    converted_df = from_kafka(
        create_small_table(spark, schema, [(None, b"{}", 0, 0, CLOCK)])
    )
    assert converted_df.dtypes == create_messages_df(spark).dtypes
    assert_results_equal(converted_df, create_messages_df(spark, b"{}"))


def test_kafka_topic_sets_batch_limit_and_publishes_unkeyed_messages(
    spark, monkeypatch
):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    calls = []
    topic = KafkaTopic("broker.example:9092", "air")

    def fake_load(_, **options):
        calls.append(options)
        return create_small_table(spark, schema)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.extend([options, writer._df]),
    )
    assert topic.stream(spark, 50).dtypes == create_messages_df(spark).dtypes
    topic.publish(
        create_small_table(spark, "poll_id int, payload string", [(1, "{}")]), "first"
    )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
    }
    read_options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 50,
        "failOnDataLoss": False,
    }
    assert calls[0] == common_options | read_options | {"subscribe": "air"}
    assert calls[1] == common_options | {"mode": "append", "topic": "air"}
    assert records(calls[2]) == [{"value": "{}"}]


def test_extraction_quarantine_and_profiling_agree_on_json_validity(spark):
    # The edge-case and malformed payloads are synthetic test data.
    valid_payload = build_message_payload((1, "u", ""))
    duplicate_key_payloads = [
        b'{"a":1,"a":2,' + body[1:]
        for body in (valid_payload, build_message_payload((1, "u", ""), "xyz"))
    ]
    trailing_data_payloads = [
        valid_payload + suffix
        for suffix in (b'],"x":[1', b',"end of document"', b",{}]}")
    ]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    raw_df = to_raw_messages(
        create_messages_df(spark, *duplicate_key_payloads, *trailing_data_payloads),
        CLOCK,
    )
    assert to_sorted_tuples(extract_measurements(raw_df).select("kafka_offset")) == [
        (0,),
        (1,),
    ]
    rejected_df = get_rejected_messages(raw_df).select("kafka_offset", "reason")
    assert to_sorted_tuples(rejected_df) == [
        (offset, "malformed") for offset in (2, 3, 4)
    ]
    assert (
        topic_audit.profile_envelope_fields(raw_df)
        .filter("path = 'result'")
        .first()
        .occurrences
        == 2
    )


def test_overlapping_and_interrupted_merges_count_each_message_once(
    spark, tmp_path, hostile_dir, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("the storage went away")

    messages_df = read_table(spark, hostile_dir, "topic_messages")
    table = CityDayTable(spark, str(tmp_path))
    table.initialize(read_table(spark, hostile_dir, "curated_partials"))
    table.merge(messages_df.filter("msg_offset % 3 = 0"), CLOCK)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CityDayTable, "_changed_rows", raise_storage_error)
        table.merge(messages_df.filter("msg_offset % 2 = 0"), CLOCK)
    table.merge(messages_df, CLOCK)

    merged = table.read().toArrow()
    expected = run_reference_sql(hostile_dir, "upsert_city_days")
    assert_results_equal(merged.drop_columns("change"), expected.drop_columns("change"))
    table.merge(messages_df, CLOCK)
    assert_results_equal(table.read(), merged)


def test_compaction_writes_one_file_per_small_partition_and_is_idempotent(
    spark, tmp_path, hostile_dir
):
    archive_df = read_table(spark, hostile_dir, "archived_measurements")
    compact(archive_df.repartition(8), f"{tmp_path}/once")
    partition_dirs = list((tmp_path / "once").glob("event_date=*"))
    assert partition_dirs and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )

    compacted_df = spark.read.parquet(f"{tmp_path}/once")
    assert compacted_df.dtypes == archive_df.dtypes
    assert (
        compact(compacted_df, f"{tmp_path}/twice")
        .filter("rows_before != rows_after")
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        compact(archive_df, f"{tmp_path}/once")
