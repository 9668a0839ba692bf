"""Tests for results with no exact SQL equivalent: metric pages, JSON, custom rules and estimates."""

import json
import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from airshed.jobs.scraper import store_scrapes
from airshed.operators import alerts, metric_pages, scrapes, series, sketches
from airshed.operators.alerts import AlertRule
from airshed.plans import cities, history, stations
from airshed.plans.common import CLOCK, read_archive, build_ingestion_pages
from airshed.sources.tables import SCHEMAS, read_table, create_small_table
from airshed.sources.text_pages import read_pages, write_pages
from tests.helpers import (
    assert_results_equal,
    run_duckdb,
    records,
    run_reference_sql,
    to_sorted_tuples,
)


def add_scrape_columns(pages_df):
    literal_cols = {
        "job": lit("job"),
        "target": lit("target"),
        "scraped_at": lit(CLOCK),
    }
    return pages_df.withColumns({"scrape_id": col("deployment_id"), **literal_cols})


def test_writes_one_parseable_metric_page_per_poller(spark, hostile_dir, tmp_path):
    pages_df = build_ingestion_pages(spark, hostile_dir)
    write_pages(pages_df, f"{tmp_path}/pages", file_per_page=True)
    files = list(tmp_path.glob("pages/deployment_id=*/*.txt"))
    assert len(files) == read_table(spark, hostile_dir, "deployments").count()

    lines = files[0].read_text().splitlines()
    help_indices = [
        index for index, line in enumerate(lines) if line.startswith("# HELP ")
    ]
    assert len(help_indices) == 12
    for index in help_indices:
        family = lines[index].split()[2]
        assert lines[index + 1].startswith(f"# TYPE {family} ")
        assert lines[index + 2].startswith(family)

    bodies = enumerate(file.read_text() for file in files)
    scrapes_df = add_scrape_columns(
        create_small_table(spark, "deployment_id bigint, body string", bodies)
    )
    assert scrapes.rejected_lines(scrapes_df).count() == 0
    assert scrapes.parse_samples(scrapes_df).count() == 22 * len(files)


@pytest.mark.parametrize("file_per_page", [False, True])
def test_tool_pages_round_trip_with_edge_case_tool_names(
    spark, hostile_dir, tmp_path, file_per_page
):
    pages_df = metric_pages.render_tool_pages(
        read_table(spark, hostile_dir, "tool_calls")
    )
    write_pages(pages_df, f"{tmp_path}/pages", file_per_page)
    assert_results_equal(read_pages(spark, f"{tmp_path}/pages"), pages_df)
    assert scrapes.rejected_lines(add_scrape_columns(pages_df)).count() == 0


def test_rejected_lines_are_quarantined(spark, hostile_dir, tmp_path):
    scrapes_df = read_table(spark, hostile_dir, "metric_scrapes")
    store_scrapes(scrapes_df, f"{tmp_path}/samples", f"{tmp_path}/rejected")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert_results_equal(
        rejected_df, run_reference_sql(hostile_dir, "rejected_scrape_lines")
    )


def test_envelopes_list_measurements_in_sensor_order(spark, hostile_dir):
    measurements = [
        (
            row["poll_id"],
            row["location_pos"],
            position,
            measurement["parameter"],
            measurement["lastUpdated"],
        )
        for row in records(stations.station_envelopes(spark, hostile_dir))
        for position, measurement in enumerate(
            json.loads(row["payload"])["result"]["measurements"]
        )
    ]
    columns = [
        "poll_id",
        "location_pos",
        "measurement_pos",
        "parameter",
        "last_updated",
    ]
    assert sorted(measurements) == to_sorted_tuples(
        run_reference_sql(hostile_dir, "poll_and_publish").select(columns)
    )


def test_age_breach_can_start_partway_through_sample_span(spark):
    start = int(CLOCK.timestamp())
    values = [
        start,
        start - 0.5,
        start + 0.5,
        start + 226,
        -math.inf,
        math.inf,
        math.nan,
        -1e300,
    ]
    rows = [(n, "done_at", "", CLOCK, float(value)) for n, value in enumerate(values)]
    rule_kwargs = {
        "metric": "done_at",
        "signal": "age",
        "threshold": 60,
        "hold_s": 0,
        "summary": "",
    }
    rules = [
        AlertRule(name="over", **rule_kwargs),
        AlertRule(name="reached", or_equal=True, **rule_kwargs),
    ]
    samples_df = create_small_table(spark, SCHEMAS["metric_samples"], rows)
    spans_df = alerts.find_breach_spans(
        samples_df, lit(CLOCK + timedelta(hours=1)), rules
    )
    offset_cols = [
        (unix_seconds(col_name) - start).alias(col_name)
        for col_name in series.SPAN_COLS
    ]
    first_ticks = {
        "over": {0: 75, 1: 60, 2: 75, 4: 0, 7: 0},
        "reached": {0: 60, 1: 60, 2: 75, 4: 0, 7: 0},
    }
    assert to_sorted_tuples(spans_df.select("rule", "deployment_id", *offset_cols)) == [
        (rule, *deployment_tick, 285)
        for rule, ticks in first_ticks.items()
        for deployment_tick in ticks.items()
    ]


def test_alert_rules_are_configurable(spark):
    values = {0: 10.0, 60: 16.0, 120: 3.0, 180: 3.0}
    rows = [
        (1, "queue", "", CLOCK + timedelta(seconds=s), value)
        for s, value in values.items()
    ]
    samples_df = create_small_table(spark, SCHEMAS["metric_samples"], rows)
    rule_kwargs = {"metric": "queue", "summary": "made up", "service": "broker"}
    rules = [
        AlertRule(name="long", signal="value", threshold=9, hold_s=20, **rule_kwargs),
        AlertRule(
            name="longest",
            signal="value",
            threshold=16,
            or_equal=True,
            hold_s=0,
            **rule_kwargs,
        ),
        AlertRule(
            name="growing",
            signal="rate",
            range_s=120,
            threshold=0.07,
            hold_s=90,
            **rule_kwargs,
        ),
    ]
    episodes_df = alerts.evaluate(
        samples_df, series.last_sample_time(samples_df), rules
    )
    elapsed_seconds = unix_seconds("changed_at") - int(CLOCK.timestamp())
    transitions_df = alerts.transitions(episodes_df, rules).filter("service = 'broker'")
    assert to_sorted_tuples(
        transitions_df.select("rule", elapsed_seconds, "state")
    ) == [
        ("growing", 60, "pending"),
        ("growing", 135, "inactive"),
        ("long", 0, "pending"),
        ("long", 30, "firing"),
        ("long", 120, "inactive"),
        ("longest", 60, "firing"),
        ("longest", 120, "inactive"),
    ]
    with pytest.raises(ValueError):
        AlertRule(name="no_range", signal="rate", threshold=1, hold_s=0, **rule_kwargs)


def test_monthly_summaries_list_each_parameter_and_unit_in_order(spark, hostile_dir):
    summaries_df = cities.monthly_city_summary(spark, hostile_dir)
    assert_results_equal(
        summaries_df.drop("summary_json"),
        run_reference_sql(hostile_dir, "monthly_city_totals"),
    )
    expected = {}
    fields = ["parameter", "unit", "mean", "max", "samples"]
    subtotals = to_sorted_tuples(run_reference_sql(hostile_dir, "city_month_subtotals"))
    for grain, parameter, unit, city, month, *statistics in subtotals:
        if grain == "city_month":
            entry = dict(zip(fields, [parameter, unit, *statistics]))
            expected.setdefault((city, f"{month:%Y-%m}"), []).append(
                pytest.approx(entry)
            )
    for row in records(summaries_df):
        assert (
            json.loads(row["summary_json"]) == expected[row["city"], row["month_text"]]
        )


def assert_quantile(estimate, sorted_values, quantile):
    min_rank = max(1, math.floor((quantile - 0.005) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + 0.005) * len(sorted_values))
    )
    assert estimate in sorted_values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("tables", ["large_dir", "hostile_dir"])
def test_value_percentile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT city, parameter, unit, list(value ORDER BY value) FROM archived_measurements
             WHERE isfinite(value) GROUP BY ALL"""
    estimates = to_sorted_tuples(history.approx_value_percentiles(spark, data_dir))
    for row, (*keys, values) in zip(
        estimates, to_sorted_tuples(run_duckdb(data_dir, sql)), strict=True
    ):
        assert row[:4] == (*keys, len(values))
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.98)):
            assert_quantile(estimate, values, quantile)


@pytest.mark.parametrize("tables", ["large_dir", "hostile_dir"])
def test_arrival_delay_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT ingested_at::DATE, source_country,
                    list_sort(list((epoch_us(ingested_at) - epoch_us(measurement_time)) / 1e6))
             FROM archived_measurements WHERE measurement_time IS NOT NULL GROUP BY ALL"""
    estimates = to_sorted_tuples(history.approx_arrival_delay(spark, data_dir))
    for row, (*keys, delays) in zip(
        estimates, to_sorted_tuples(run_duckdb(data_dir, sql)), strict=True
    ):
        assert row[:5] == (
            *keys,
            len(delays),
            sum(d > 86_400 for d in delays),
            delays[-1],
        )
        for estimate, quantile in zip(row[5:], (0.5, 0.99)):
            assert_quantile(estimate, delays, quantile)


def assert_coverage(estimates_df, data_dir, condition="true"):
    sql = f"""SELECT source_country, event_date, count(*), count(DISTINCT (city, location)),
                     count(DISTINCT (city, location, parameter, measurement_time))
              FROM archived_measurements
              WHERE COLUMNS(['source_country', 'city', 'location', 'measurement_time']) IS NOT NULL
                AND {condition}
              GROUP BY source_country, ROLLUP (event_date)"""
    for row, exact_row in zip(
        to_sorted_tuples(estimates_df),
        to_sorted_tuples(run_duckdb(data_dir, sql)),
        strict=True,
    ):
        assert row[:3] == exact_row[:3]
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_distinct_counts_are_within_five_percent(spark, large_dir):
    assert_coverage(history.approx_distinct_coverage(spark, large_dir), large_dir)


def test_daily_sketches_merge_over_date_range(spark, hostile_dir):
    sketches_df = sketches.build_daily_coverage_sketches(
        read_archive(spark, hostile_dir)
    )
    condition = "event_date BETWEEN DATE '2025-06-02' AND DATE '2025-06-03'"
    assert_coverage(
        sketches.estimate_coverage(sketches_df.filter(condition)),
        hostile_dir,
        condition,
    )
