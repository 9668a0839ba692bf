"""Station, sensor and reading queries for the pollers and the city lookup."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from airshed.jobs.poller import Poller, publish_snapshots
from airshed.operators import (
    city_lookup,
    responses,
    runs,
    snapshots,
    stations,
    tool_calls,
)
from airshed.operators.stations import LISTING_KEYS
from airshed.plans.common import read_poll_inputs, load_snapshots
from airshed.sources.tables import read_documents, read_table
from airshed.sources.topics import FolderTopic
from airshed.sources.workspace import materialize, write_table, create_working_folder

log = logging.getLogger(__name__)


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed station, in list order, and log counts of unreadable pages."""
    parsed_df = responses.parse_stations_with_errors(
        read_documents(spark, data_dir, "location_pages")
    )
    parsed_df = materialize(parsed_df.drop("sensors"), "stations")
    for error, count in (
        parsed_df.filter(col("error").isNotNull()).groupBy("error").count().collect()
    ):
        log.warning("skipped %d station lists: %s", count, error)
    return parsed_df.filter(col("location_pos").isNotNull()).drop("error")


def scan_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5, PM10 and CO sensors, with IDs parsed strictly and leniently."""
    sensors_df = responses.parse_sensors(_read_stations(spark, data_dir))
    return sensors_df.select(
        *LISTING_KEYS, "sensor_pos", "pollutant", "unit", "strict_id", "lenient_id"
    )


def scan_sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hourly readings from all valid sensor responses."""
    return responses.parse_sensor_hours(read_documents(spark, data_dir, "sensor_pages"))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location and sensor API responses with timeouts, HTTP errors or decoding errors."""
    _, location_pages_df, sensor_pages_df = read_poll_inputs(spark, data_dir)
    location_pages_df = responses.get_failed_location_pages(
        location_pages_df
    ).withColumn("kind", lit("location"))
    sensor_pages_df = responses.get_failed_sensor_pages(sensor_pages_df).withColumn(
        "kind", lit("sensor")
    )
    return location_pages_df.unionByName(
        sensor_pages_df, allowMissingColumns=True
    ).select("kind", "poll_id", "request_id", "requested_at", "http_status", "error")


def search_stations(
    spark: SparkSession, data_dir: str, country_id: int = 111, city: str = " QELMORA "
) -> DataFrame:
    """Return the stations in a country that match a city search."""
    return stations.search(_read_stations(spark, data_dir), country_id, city)


def latest_sensor_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hourly reading for each sensor."""
    return stations.latest_readings(scan_sensor_hours(spark, data_dir))


def station_reading_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each listed station's PM2.5, PM10 and CO into columns, using the city lookup's rules."""
    return stations.pivot_readings(
        _read_stations(spark, data_dir), scan_sensor_hours(spark, data_dir)
    )


def sensor_policy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the poller and city lookup select different sensors, so readings may differ."""
    sensor_hours_df = scan_sensor_hours(spark, data_dir)
    return stations.find_policy_differences(
        _read_stations(spark, data_dir), sensor_hours_df
    )


def stations_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations dropped for having no readings, and the polls left empty."""
    return stations.find_stations_without_readings(
        _read_stations(spark, data_dir), scan_sensor_hours(spark, data_dir)
    )


def sensor_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a versioned sensor catalog that tracks name and unit changes."""
    catalog_path = f"{create_working_folder(spark, 'sensors')}/catalog"
    return write_table(
        stations.build_sensor_versions(_read_stations(spark, data_dir)), catalog_path
    )


def poll_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON snapshot per station and poll, and return the published measurements."""
    topic = FolderTopic(create_working_folder(spark, "topic"))
    return snapshots.explode_measurements(
        publish_snapshots(*read_poll_inputs(spark, data_dir), topic)
    )


def record_poll_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all polls, and summarize each run from the poller's run and attempt logs."""
    root = create_working_folder(spark, "poller")
    poller = Poller(spark, FolderTopic(f"{root}/topic"), f"{root}/progress")
    poller.publish_new(*read_poll_inputs(spark, data_dir))
    published_count = count_if((col("stage") == "publish") & col("succeeded")).alias(
        "published"
    )
    runs_df = poller.runs()
    published_df = poller.attempts().groupBy("run_id").agg(published_count)
    state_df = runs.build_state_history(runs_df).select(
        "run_id", "consecutive_failures", "last_success_s"
    )
    return runs_df.join(published_df, "run_id").join(state_df, "run_id")


def poll_request_budget(
    spark: SparkSession, data_dir: str, budget: int = 10
) -> DataFrame:
    """Compute each poll's API request count and the impact of limiting it to `budget`."""
    deployments_df, location_pages_df, sensor_pages_df = read_poll_inputs(
        spark, data_dir
    )
    polls_df = location_pages_df.join(deployments_df, "deployment_id", "left_semi")
    stations_df = snapshots.get_polled_stations(
        deployments_df, responses.parse_stations(location_pages_df)
    )
    return snapshots.compute_request_costs(
        polls_df, stations_df, responses.parse_sensor_hours(sensor_pages_df), budget
    )


def station_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pollers' JSON messages without publishing them."""
    return snapshots.build_envelopes(load_snapshots(spark, data_dir))


def poll_pollutant_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each pollutant across a poll's stations, forward-filling polls that lack it."""
    return snapshots.build_gauge_history(load_snapshots(spark, data_dir))


def latest_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged request for a city's latest PM2.5, PM10 and CO."""
    calls_df = read_table(spark, data_dir, "tool_calls")
    return city_lookup.answer_requests(
        tool_calls.calls_to(
            calls_df, "latest_readings", "deployment_id", "called_at", "arg_city"
        ),
        read_table(spark, data_dir, "deployments"),
        _read_stations(spark, data_dir),
        scan_sensor_hours(spark, data_dir),
    )


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_stations(read_documents(spark, data_dir, "location_pages"))
