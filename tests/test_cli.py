"""End-to-end CLI tests, from raw API responses to SQL query results."""

import json
import os

import pytest

from airshed.cli import main
from airshed.plans.registry import all_queries
from airshed.sources.tables import read_table
from tests.helpers import (
    assert_results_equal,
    run_duckdb,
    run_reference_sql,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_poll_to_sql_pipeline_with_relative_lake_path(spark, run, tiny_dir, tmp_path):
    topic_args = ("--topic", tmp_path / "topic")
    lake_args = ("--lake", os.path.relpath(tmp_path / "lake"), "--table", "cli.curated")
    run("poll", "--data", tiny_dir, *topic_args)
    assert run("poll", "--data", tiny_dir, *topic_args) == "published 0 messages\n"
    run("ingest", *topic_args, *lake_args, "--clock", "2025-07-01")
    log_args = ("--call-log", f"{tmp_path}/calls")
    run("backfill", *lake_args, *log_args, "2025-06-20")
    tools_dir = tmp_path / "tools"
    job_args = ("--job", "transform", "--date", "2025-06-20")
    run("ask", "trigger_job", "--data", tiny_dir, "--folder", tools_dir, *job_args)
    assert (
        run("run-backfills", *lake_args, "--tools", tools_dir) == "rebuilt 2025-06-20\n"
    )
    response = json.loads(
        run("sql", *lake_args, "select sum(sample_count) n from city_days")
    )
    assert response["rows"] == [
        {"n": run_reference_sql(tiny_dir, "poll_and_publish").num_rows}
    ]
    assert main(["sql", "--table", "cli.curated", *log_args, "drop table curated"]) == 1
    call_log_df = spark.read.parquet(log_args[1]).select("tool", "outcome")
    assert to_sorted_tuples(call_log_df) == [
        ("run_sql", "rejected"),
        ("trigger_job", "ok"),
    ]

    coverage_args = ("coverage", "--folder", tmp_path / "sketches")
    run(*coverage_args, *lake_args[:2])
    assert "2025-06-20" in run(*coverage_args, "--first", "2025-06-20")
    assert "2025-06-20" not in run(*coverage_args, "--last", "2025-06-19")

    assert "2025-06-20" in run(
        "compact", *lake_args[:2], "--target", tmp_path / "compact"
    )
    assert "inserted" in run(
        "upsert", "--messages", topic_args[1], "--folder", tmp_path / "days"
    )
    assert "pm25" in run(
        "live", "latest-readings", *topic_args, "--folder", tmp_path / "live"
    )


def test_lists_queries_and_writes_query_output(spark, run, tiny_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())
    run("query", "tool_call_stats", "--data", tiny_dir, "--output", tmp_path / "stats")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/stats"),
        run_reference_sql(tiny_dir, "tool_call_stats"),
    )
    assert main(["query", "absent", "--data", tiny_dir]) == 1


def test_monitoring_commands(spark, run, tiny_dir, tmp_path):
    run("export-metrics", "tools", "--data", tiny_dir, "--folder", tmp_path / "pages")
    assert "tool_calls_total" in next(tmp_path.glob("pages/*.txt")).read_text()
    run("store-scrapes", "--data", tiny_dir, "--folder", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/series/samples").count() > 0

    rule = {"name": "dusty", "metric": "air_quality_pm25_avg", "signal": "value"}
    rule |= {"threshold": 1, "hold_s": 60, "summary": "made up"}
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    assert "dusty" in run(
        "alerts", "--data", tiny_dir, "--rules", tmp_path / "rules.json"
    )

    read_table(spark, tiny_dir, "poll_runs").write.parquet(f"{tmp_path}/runs")
    live_args = ("--topic", tmp_path / "runs", "--folder", tmp_path / "live")
    assert "runs_total" in run("live", "run-state", *live_args)


def test_ask_returns_latest_readings_for_city(run, tiny_dir, tmp_path):
    reference_rows = run_reference_sql(tiny_dir, "latest_by_city").to_pylist()
    expected = next(row for row in reference_rows if row["status"] == "ok")
    call = run_duckdb(
        tiny_dir, f"FROM tool_calls WHERE call_id = {expected['call_id']}"
    ).to_pylist()[0]
    deployment_args = (
        "--data",
        tiny_dir,
        "--folder",
        tmp_path,
        "--deployment",
        call["deployment_id"],
    )
    request_args = ("--city", call["arg_city"], "--clock", call["called_at"])
    response = json.loads(
        run("ask", "latest_readings", *deployment_args, *request_args)
    )
    for field in ("location", "pm25", "pm10", "co", "updated_at"):
        assert response.get(field) == expected[field]
