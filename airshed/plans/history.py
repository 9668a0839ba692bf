"""Data quality, coverage and geospatial queries over the measurement archive."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.coverage import CoverageTable
from airshed.operators import places, readings, sketches
from airshed.plans.common import read_archive, load_deduplicated_readings
from airshed.sources.workspace import create_working_folder


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station, pollutant, unit and time, keeping the latest revision."""
    return load_deduplicated_readings(spark, data_dir)


def repoll_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias that repeated polling introduces into daily city means."""
    return readings.compute_repoll_bias(read_archive(spark, data_dir))


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour mean and maximum per station and pollutant."""
    return readings.compute_rolling_means(load_deduplicated_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each station's hourly readings."""
    return readings.detect_gaps(load_deduplicated_readings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that report the same value over consecutive hours."""
    return readings.detect_stuck_sensors(load_deduplicated_readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and sentinel values based on the spread of each station's readings."""
    return readings.detect_outliers(load_deduplicated_readings(spark, data_dir))


def diurnal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PM2.5 profile by hour of day."""
    return readings.diurnal_profiles(load_deduplicated_readings(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles per city and pollutant."""
    return sketches.estimate_value_percentiles(read_archive(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct stations and readings per country."""
    table = CoverageTable(spark, create_working_folder(spark, "coverage"))
    table.refresh(read_archive(spark, data_dir))
    return table.estimate()


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate measurement ingestion latency to determine when a day's data is complete."""
    return sketches.estimate_arrival_delays(read_archive(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 10 km, for use as fallbacks."""
    return places.find_nearest_stations(
        places.get_latest_positions(read_archive(spark, data_dir))
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names by physical station, resolving renames and relocations transitively."""
    return places.resolve_station_identities(read_archive(spark, data_dir))


def pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily hotspots: connected components of nearby stations with high PM2.5."""
    positions_df = places.get_latest_positions(read_archive(spark, data_dir))
    return places.detect_hotspots(
        load_deduplicated_readings(spark, data_dir), positions_df
    )
