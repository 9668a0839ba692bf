"""Tests that the models beat their baselines on held-out data without target leakage."""

import math
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from statistics import fmean, median, median_low

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airshed.functions.times import utc_hour
from airshed.models import (
    city_forecast,
    pm10_estimates,
    profile_clusters,
    sensor_faults,
)
from airshed.plans import predictions
from airshed.plans.common import (
    CLOCK,
    load_deduplicated_readings,
    load_curated_city_days,
)
from airshed.pollutants import MICROGRAMS_PER_M3
from airshed.sources.tables import create_small_table
from tests.helpers import (
    assert_results_equal,
    records,
    run_reference_sql,
    to_sorted_tuples,
)

DAILY_STATS_SCHEMA = """event_date date, city string, parameter string, unit string, avg_value double,
    min_value double"""
READING_SCHEMA = """city string, location string, parameter string, unit string,
    measurement_time timestamp, value double"""
NEIGHBOUR_SCHEMA = (
    "city string, location string, neighbour_city string, neighbour_location string"
)
HOURLY_PROFILE_SCHEMA = """city string, location string, hour_of_day int, median_value double,
    relative_level double"""


def is_sane(prediction: float) -> bool:
    return math.isfinite(prediction) and prediction >= 0


def assert_error_metrics(report_df, cases, slack=1e-9):
    """Check reported per-city error metrics against (city, actual, predicted, baseline) cases."""
    errors_by_city = defaultdict(list)
    for city, actual, *estimates in cases:
        errors_by_city[city].append([abs(estimate - actual) for estimate in estimates])
    for city, *reported in to_sorted_tuples(report_df):
        model_errors, baseline_errors = zip(*errors_by_city.pop(city))
        expected_metrics = [
            agg_fn(errors)
            for errors in (model_errors, baseline_errors)
            for agg_fn in (fmean, median_low)
        ]
        assert reported == pytest.approx(
            [len(model_errors), *expected_metrics], abs=slack
        )
    assert not errors_by_city


def test_forecast_beats_persistence_baseline(spark, large_dir):
    daily_means = {
        (row["city"], row["event_date"]): row["avg_value"]
        for row in records(run_reference_sql(large_dir, "named_city_days"))
        if (row["parameter"], row["unit"]) == ("pm25", MICROGRAMS_PER_M3)
        and row["min_value"] >= 0
    }
    last_day = max(day for _, day in daily_means)
    one_day = timedelta(days=1)
    expected = sorted(
        (city, day, mean, daily_means[city, day - one_day])
        for (city, day), mean in daily_means.items()
        if (last_day - day).days < 14 and (city, day - one_day) in daily_means
    )
    rows = to_sorted_tuples(predictions.forecast_city_pm25(spark, large_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert np.allclose([row[2:4] for row in rows], [row[2:] for row in expected])
    model_mae = fmean(abs(predicted - actual) for *_, actual, _, predicted in rows)
    assert model_mae < 0.9 * fmean(
        abs(previous - actual) for *_, actual, previous, _ in rows
    )

    cases = [
        (city, actual, predicted, previous)
        for city, _, actual, previous, predicted in rows
    ]
    assert_error_metrics(predictions.forecast_errors(spark, large_dir), cases)


@pytest.mark.parametrize("day", [date(2025, 5, 18), date(2025, 5, 27)])
def test_backtest_does_not_leak_same_day_or_future_values(spark, sample_dir, day):
    daily_df = load_curated_city_days(spark, sample_dir)
    factor = when(col("event_date") == day, 9).otherwise(1)
    before_df, after_df = (
        city_forecast.backtest(df).filter(col("event_date") <= day).drop("actual")
        for df in (
            daily_df,
            daily_df.withColumn("avg_value", col("avg_value") * factor),
        )
    )
    assert before_df.count() > 0
    assert_results_equal(after_df, before_df)


@pytest.mark.parametrize("length", [10, 16, 17, 40])
@pytest.mark.parametrize("cycle", [[20.0], [0.0, 1e300, 5.0]])
def test_forecasts_are_valid_for_short_constant_and_extreme_series(
    spark, length, cycle
):
    rows = [
        (
            date(2025, 1, 1) + timedelta(days=i),
            "Q",
            "pm25",
            MICROGRAMS_PER_M3,
            cycle[i % len(cycle)],
            0.0,
        )
        for i in range(length)
    ]
    forecasts = records(
        city_forecast.backtest(create_small_table(spark, DAILY_STATS_SCHEMA, rows))
    )
    assert len(forecasts) == min(14, length - 1)
    assert all(is_sane(row["predicted"]) for row in forecasts)
    if length == 10:
        assert all(row["predicted"] == row["previous_value"] for row in forecasts)


def test_pm10_estimates_beat_the_training_median(spark, sample_dir):
    values = {
        (parameter, city, location, time): value
        for city, location, parameter, unit, time, value, *_ in to_sorted_tuples(
            run_reference_sql(sample_dir, "distinct_readings")
        )
        if unit == MICROGRAMS_PER_M3 and value > 0
    }
    targets = {
        key[1:]: values.get(("pm10", *key[1:])) for key in values if key[0] == "pm25"
    }
    train_targets = {
        key: pm10 for key, pm10 in targets.items() if pm10 and key[2].hour % 5
    }
    rows = to_sorted_tuples(predictions.estimate_missing_pm10(spark, sample_dir))
    assert [(row[:3], row[3], row[5]) for row in rows] == [
        (key, "test" if targets[key] else "fill", targets[key])
        for key in sorted(targets.keys() - train_targets.keys())
    ]
    test_pairs = [row[5:] for row in rows if row[3] == "test"]
    train_median = median(train_targets.values())
    model_error = median(abs(predicted - pm10) for pm10, predicted in test_pairs)
    assert model_error < 0.9 * median(
        abs(train_median - pm10) for pm10, _ in test_pairs
    )
    # The baseline is an approximate median, so it may be a value adjacent to the exact median.
    cases = [(row[0], *row[5:], train_median) for row in rows if row[3] == "test"]
    assert_error_metrics(
        predictions.pm10_estimate_errors(spark, sample_dir), cases, slack=0.2
    )


def test_held_out_pm10_does_not_affect_the_estimates(spark, hostile_dir):
    readings_df = load_deduplicated_readings(spark, hostile_dir)
    is_held_out = (col("parameter") == "pm10") & (utc_hour("measurement_time") % 5 == 0)
    perturbed_df = readings_df.withColumn(
        "value", col("value") * when(is_held_out, 50).otherwise(1)
    )
    before, after = (
        pm10_estimates.estimate(pm10_estimates.build_pm_pairs(df))
        .drop("pm10")
        .toArrow()
        for df in (readings_df, perturbed_df)
    )
    assert all(map(is_sane, before["predicted"].to_pylist()))
    assert_results_equal(after, before)


def test_pm10_estimate_falls_back_to_pm25_without_training_data(spark):
    readings_df = create_small_table(
        spark, READING_SCHEMA, [("Q", "Pier", "pm25", MICROGRAMS_PER_M3, CLOCK, 12.3)]
    )
    assert (
        pm10_estimates.estimate(pm10_estimates.build_pm_pairs(readings_df))
        .first()
        .predicted
        == 12.3
    )


def test_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    profiles = {}
    for city, location, _, _, *levels in to_sorted_tuples(
        run_reference_sql(sample_dir, "diurnal_profiles")
    ):
        profiles.setdefault((city, location), []).append(levels)
    complete_profiles = {
        station: np.array(profile)
        for station, profile in profiles.items()
        if len(profile) == 24
    }
    rows = to_sorted_tuples(predictions.station_profile_clusters(spark, sample_dir))
    assert [row[:3] for row in rows] == [
        (*station, profile[:, 0].round(6).argmax())
        for station, profile in complete_profiles.items()
    ]

    features = np.array([profile[:, 1] for profile in complete_profiles.values()])
    labels = np.array([row[3] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(distances.min(axis=1), [row[4] for row in rows])
    assert (distances.argmin(axis=1) == labels).all()


@pytest.mark.parametrize("shapes", [1, 3, 4, 5])
def test_few_distinct_profiles_produce_no_empty_clusters(spark, shapes):
    peaks = [9.0] * 60 + [1 + 1e-4 * step for step in range(1, shapes)]
    rows = [
        ("Q", f"Site {site_index:02}", hour, 1.0, peak if hour == 8 else 1.0)
        for site_index, peak in enumerate(peaks)
        for hour in range(24)
    ]
    clustered_df = profile_clusters.cluster_stations(
        create_small_table(spark, HOURLY_PROFILE_SCHEMA, rows)
    )
    assert {row["cluster_id"] for row in records(clustered_df)} == set(
        range(min(shapes, 4))
    )


def test_flags_isolated_outliers_but_not_citywide_spikes(spark):
    rng = Random(9)
    site_gains = {"A": 1.0, "B": 3.0, "C": 0.5, "D": 1.2}
    faults = {("A", 30): 900.0, ("C", 40): -999.0}
    rows = []
    for hour in range(72):
        ambient_pm25 = 600 if hour == 20 else rng.uniform(10, 60)
        for site, gain in site_gains.items():
            value = faults.get(
                (site, hour), ambient_pm25 * gain * rng.uniform(0.9, 1.1)
            )
            rows.append(
                (
                    "Q",
                    site,
                    "pm25",
                    MICROGRAMS_PER_M3,
                    CLOCK + timedelta(hours=hour),
                    value,
                )
            )
    neighbours_df = create_small_table(
        spark,
        NEIGHBOUR_SCHEMA,
        [
            ("Q", site, "Q", neighbour)
            for site in site_gains
            for neighbour in site_gains
            if neighbour != site
        ],
    )
    scores_df = sensor_faults.compute_fault_scores(
        create_small_table(spark, READING_SCHEMA, rows), neighbours_df
    )
    assert scores_df.count() == len(rows)
    assert to_sorted_tuples(
        scores_df.filter("suspect").select("location", "value")
    ) == [("A", 900), ("C", -999)]


def test_scores_readings_without_neighbours_or_history(spark):
    site_values = [("Old", 20.0)] * 30 + [
        ("Old", 900.0),
        ("New", 25.0),
        ("Dead", -999.0),
    ]
    rows = [
        ("Q", site, "pm25", MICROGRAMS_PER_M3, CLOCK + timedelta(hours=hour), value)
        for hour, (site, value) in enumerate(site_values)
    ]
    readings_df = create_small_table(spark, READING_SCHEMA, rows)
    scores_df = sensor_faults.compute_fault_scores(
        readings_df, create_small_table(spark, NEIGHBOUR_SCHEMA)
    )
    assert to_sorted_tuples(
        scores_df.groupBy("location", "value", "basis", "suspect").count()
    ) == [
        ("Dead", -999, "all_stations", True, 1),
        ("New", 25, "own_history", False, 1),
        ("Old", 20, "own_history", False, 30),
        ("Old", 900, "own_history", True, 1),
    ]


def test_flags_all_sentinel_values_and_few_readings_overall(spark, large_dir):
    scores = records(
        predictions.sensor_fault_scores(spark, large_dir).select("value", "suspect")
    )
    values = run_reference_sql(large_dir, "distinct_readings")["value"].to_pylist()
    assert len(scores) == len(values)
    assert (
        sum(row["suspect"] for row in scores if row["value"] == -999)
        == values.count(-999)
        > 0
    )
    assert fmean(row["suspect"] for row in scores) < 0.03
