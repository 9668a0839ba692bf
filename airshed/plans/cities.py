"""Reports on daily city statistics from the curated table."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import city_reports
from airshed.plans.common import load_curated_city_days


def particulate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5, PM10 and the fine particulate ratio for each city and day."""
    return city_reports.particulate_ratio(load_curated_city_days(spark, data_dir))


def days_lacking_co(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days with PM but no CO, separating outages from cities that never measure CO."""
    return city_reports.find_days_without_co(load_curated_city_days(spark, data_dir))


def pollutant_day_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per city with either, both or only one of PM2.5 and PM10."""
    return city_reports.count_pollutant_day_overlap(
        load_curated_city_days(spark, data_dir)
    )


def missing_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfill candidates: days missing a pollutant that the city usually reports."""
    return city_reports.find_missing_days(load_curated_city_days(spark, data_dir))


def city_month_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted means by city and month, with subtotals for each and a grand total."""
    return city_reports.compute_monthly_subtotals(
        load_curated_city_days(spark, data_dir)
    )


def city_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by pollution level for each day."""
    return city_reports.rank_cities_by_day(load_curated_city_days(spark, data_dir))


def city_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change and seven-day rolling mean per city and pollutant."""
    return city_reports.compute_daily_trend(load_curated_city_days(spark, data_dir))


def worst_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted city-days for each pollutant and unit."""
    return city_reports.get_most_polluted_days(load_curated_city_days(spark, data_dir))


def days_above_city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city's pollution level exceeded its own mean."""
    return city_reports.filter_days_above_mean(load_curated_city_days(spark, data_dir))


def monthly_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON summary per city and month."""
    return city_reports.build_monthly_summary(load_curated_city_days(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multi-day episodes of high PM2.5 and report the peak PM10 during each."""
    return city_reports.detect_pollution_episodes(
        load_curated_city_days(spark, data_dir)
    )
