"""Queries that fit models and return their predictions and evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airshed.models import (
    city_forecast,
    pm10_estimates,
    profile_clusters,
    sensor_faults,
    storage_growth,
)
from airshed.operators import places, readings
from airshed.plans.common import (
    read_archive,
    load_deduplicated_readings,
    load_curated_city_days,
)
from airshed.sources.tables import read_documents
from airshed.sources.workspace import materialize

log = logging.getLogger(__name__)


def forecast_city_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day PM2.5 forecasts for the last two weeks and log their error metrics."""
    forecasts_df = city_forecast.backtest(load_curated_city_days(spark, data_dir))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "forecast errors: %s",
            city_forecast.test_errors(forecasts_df).first().asDict(),
        )
    return forecasts_df


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast's test error with a previous-day persistence baseline, per city."""
    forecasts_df = city_forecast.backtest(load_curated_city_days(spark, data_dir))
    return city_forecast.test_errors(forecasts_df, "city")


def estimate_missing_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing and held-out PM10 values from PM2.5 and log the error metrics."""
    pairs_df = _load_particulate_pairs(spark, data_dir)
    estimates_df = pm10_estimates.estimate(pairs_df)
    if log.isEnabledFor(logging.INFO):
        estimates_df = materialize(estimates_df, "pm10-estimates")
        log.info(
            "PM10 errors: %s",
            pm10_estimates.test_errors(pairs_df, estimates_df).first().asDict(),
        )
    return estimates_df


def pm10_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the PM10 estimates' holdout error with a training-median baseline, per city."""
    pairs_df = _load_particulate_pairs(spark, data_dir)
    return pm10_estimates.test_errors(
        pairs_df, pm10_estimates.estimate(pairs_df), "city"
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their diurnal PM2.5 profile."""
    profiles_df = readings.diurnal_profiles(load_deduplicated_readings(spark, data_dir))
    return profile_clusters.cluster_stations(profiles_df)


def storage_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployment's storage trend and the days until usage reaches 90%."""
    return storage_growth.forecast(read_documents(spark, data_dir, "status_probes"))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading's deviation from its station's usual relationship to its neighbours."""
    neighbours_df = places.find_nearest_stations(
        places.get_latest_positions(read_archive(spark, data_dir))
    )
    return sensor_faults.compute_fault_scores(
        load_deduplicated_readings(spark, data_dir), neighbours_df
    )


def _load_particulate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        pm10_estimates.build_pm_pairs(load_deduplicated_readings(spark, data_dir)),
        "dust-pairs",
    )
