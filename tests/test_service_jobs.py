"""Tests for the data stored and logged by the poller, monitor and tool service."""

import json
from datetime import timedelta

import pytest

from airshed.jobs.poller import Poller
from airshed.jobs.scraper import SeriesStore, store_scrapes_and_update_alerts
from airshed.operators import responses, runs
from airshed.plans import monitoring, plain_sql
from airshed.plans.common import CLOCK, read_poll_inputs
from airshed.sources.tables import SCHEMAS, create_small_table
from airshed.sources.topics import FolderTopic
from airshed.streaming.alerts import AlertStates
from tests.helpers import assert_results_equal, run_duckdb, records, to_sorted_tuples


def test_sensor_page_parsing_handles_valid_empty_and_failed_responses(spark):
    # The invalid responses are synthetic test data.
    cases = [
        ("/sensors/1/hours", 200, '{"results":[{"value":38.1}]}'),
        ("/sensors/1/hours", 200, '{"results":[]}'),
        ("/sensors/1/hours", 200, '{"results":[{"value":1},{"value":"38.1"}]}'),
        ("/sensors/x/hours", 200, '{"results":[{"value":38.1}]}'),
        ("/sensors/1/hours", 500, '{"results":[{"value":38.1}]}'),
    ]
    rows = [
        (request_id, 1, path, CLOCK, *response)
        for request_id, (path, *response) in enumerate(cases)
    ]
    pages_df = create_small_table(spark, SCHEMAS["sensor_pages"], rows)
    assert to_sorted_tuples(
        responses.parse_sensor_hours(pages_df).select("request_id")
    ) == [(0,)]
    failed_df = responses.get_failed_sensor_pages(pages_df).select(
        "request_id", "error"
    )
    assert to_sorted_tuples(failed_df) == [
        (2, "undecodable"),
        (3, "bad_request_path"),
        (4, "http_error"),
    ]


def test_oversized_record_fails_its_run_without_blocking_other_records(
    spark, tmp_path, tiny_dir
):
    topic = FolderTopic(f"{tmp_path}/topic", max_message_bytes=400)
    poller = Poller(spark, topic, f"{tmp_path}/progress")
    assert (
        poller.publish_new(*read_poll_inputs(spark, tiny_dir))
        == topic.read(spark).count()
    )
    outcomes_df = runs.compute_outcomes(poller.attempts(), poller.runs())
    rows = records(outcomes_df.join(poller.runs(), "run_id"))
    assert all(row["log_agrees"] for row in rows)
    assert all(
        (row["error"] == "publish_failed") == (row["failed_records"] > 0)
        for row in rows
    )
    assert any(0 < row["failed_records"] < row["records"] for row in rows)
    assert (
        sum(row["records"] - row["failed_records"] for row in rows)
        == topic.read(spark).count()
    )


def test_alert_fires_then_resolves_on_malformed_scrape(spark, tmp_path):
    bodies = ["ingestion_consecutive_failures 4"] * 7 + ["made up, not a sample"]
    rows = [
        (n, 1, "j", "t", CLOCK + timedelta(minutes=n), body)
        for n, body in enumerate(bodies)
    ]
    store = SeriesStore(spark, f"{tmp_path}/series", f"{tmp_path}/progress")
    alerts = AlertStates(spark, f"{tmp_path}/alerts")
    for scrape_count in (7, 8, 8):
        store_scrapes_and_update_alerts(
            create_small_table(spark, SCHEMAS["metric_scrapes"], rows[:scrape_count]),
            store,
            alerts,
        )
    assert to_sorted_tuples(store.read(1).select("metric", "labels", "value")) == [
        ("ingestion_consecutive_failures", 'instance="t",job="j"', None),
        ("up", 'instance="t",job="j"', 0),
    ]
    assert store.read().count() == 16
    assert to_sorted_tuples(store.rejected_lines().select("scrape_id")) == [(7,)]
    assert to_sorted_tuples(
        alerts.transitions().select("changed_at", "previous_state", "state")
    ) == [
        (CLOCK, "inactive", "pending"),
        (CLOCK + timedelta(minutes=5), "pending", "firing"),
        (CLOCK + timedelta(minutes=7), "firing", "inactive"),
    ]


def test_incremental_alert_log_matches_full_recompute(spark, sample_dir):
    samples_sql, transitions_sql = map(
        plain_sql.statement, ("scrapes_to_series", "alert_transitions")
    )
    expected = run_duckdb(
        sample_dir,
        f"WITH metric_samples AS MATERIALIZED ({samples_sql}) FROM ({transitions_sql})",
    )
    assert expected.num_rows > 0
    assert_results_equal(monitoring.scrapes_to_alerts(spark, sample_dir), expected)
