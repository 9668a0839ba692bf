"""Join listed stations to their readings and build reports on the result.

There are two policies for selecting among sensors of the same pollutant. The poller joins first
and takes the first sensor that has a reading. The city lookup takes the last listed sensor and
then joins, so a sensor with no reading yields null. Group size is bounded by a single response.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from airshed.functions.text import normalize, or_empty
from airshed.operators.responses import parse_sensors
from airshed.operators.timelines import Timeline, running_sum, collapse_consecutive_rows
from airshed.pollutants import POLLUTANTS
from airshed.sources.workspace import materialize

LISTING_KEYS = ("poll_id", "location_pos")
SEARCHED_FIELDS = ("name", "locality", "timezone")


def search_text(*fields: str) -> Column:
    """Build the lowercase text used for city matching. The default fields include the time zone."""
    return lower(concat_ws(" ", *fields or SEARCHED_FIELDS))


def matches_city(text: Column, city: Column) -> Column:
    """Check whether a `search_text` contains the city. A null or blank city matches everything."""
    return text.contains(normalize(or_empty(city)))


def search(stations: DataFrame, country_id: int, city: str) -> DataFrame:
    """Return a country's distinct stations that match a city, with first and last seen times."""
    return (
        stations.filter(col("country_id") == country_id)
        .filter(matches_city(search_text(), lit(city)))
        .groupBy(*SEARCHED_FIELDS)
        .agg(
            count("*").alias("listings"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
        .withColumn(
            "timezone_only", ~matches_city(search_text("name", "locality"), lit(city))
        )
    )


def latest_readings(sensor_hours: DataFrame) -> DataFrame:
    """Return each sensor's most recent value across all responses."""
    sort_key = struct("measured_at", "request_id", -col("result_pos"), "value")
    return (
        sensor_hours.filter(col("value").isNotNull() & col("measured_at").isNotNull())
        .groupBy("sensor_id")
        .agg(F.max(sort_key).alias("latest"))
        .select("sensor_id", "latest.value", "latest.measured_at", "latest.request_id")
    )


def with_readings(sensors: DataFrame, sensor_hours: DataFrame) -> DataFrame:
    """Add each sensor's `reading` from the same poll: a struct of value and time text, or null.

    The reading is the first result of the last non-empty response. A missing value defaults to 0.
    """
    reading = struct(zeroifnull("value").alias("value"), "time_text")
    readings = (
        sensor_hours.filter(col("result_pos") == 0)
        .groupBy("poll_id", col("sensor_id").alias("lenient_id"))
        .agg(max_by(reading, "request_id").alias("reading"))
    )
    # Use a sort-merge join, as neither side is small enough to broadcast. The join keys cannot be
    # skewed because a poll lists its sensors in a single response.
    return sensors.join(readings.hint("merge"), ["poll_id", "lenient_id"], "left")


def is_usable_by_poller() -> Column:
    """Check whether a `with_readings` row has the strict ID and reading the poller requires."""
    return col("strict_id").isNotNull() & col("reading").isNotNull()


def pivot_readings(stations: DataFrame, sensor_hours: DataFrame) -> DataFrame:
    """Return the stations that have a reading, with one column per pollutant."""
    return get_last_listed_readings(stations, sensor_hours).filter(
        col("updated_at").isNotNull()
    )


def get_last_listed_readings(
    stations: DataFrame, sensor_hours: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return every station with each pollutant's value from its last listed sensor, or null."""
    last_listed = [
        max_by("reading", when(col("pollutant") == name, col("sensor_pos"))).alias(name)
        for name in POLLUTANTS
    ]
    return (
        with_readings(parse_sensors(stations, keep_bare_stations=True), sensor_hours)
        .groupBy(*LISTING_KEYS, col("name").alias("location"), *passthrough_cols)
        .agg(*last_listed)
        .withColumn(
            "updated_at", greatest(*[f"{name}.time_text" for name in POLLUTANTS])
        )
        .withColumns({name: col(name)["value"] for name in POLLUTANTS})
    )


def find_policy_differences(stations: DataFrame, sensor_hours: DataFrame) -> DataFrame:
    """Find stations and pollutants for which the poller and city lookup use different sensors."""
    sensor_reading = when(
        col("reading").isNotNull(), struct("lenient_id", "reading.value")
    )
    return (
        with_readings(parse_sensors(stations), sensor_hours)
        .groupBy(*LISTING_KEYS, "pollutant")
        .agg(
            min_by(
                sensor_reading, when(is_usable_by_poller(), col("sensor_pos"))
            ).alias("first"),
            max_by(sensor_reading, "sensor_pos").alias("last"),
        )
        .select(
            *LISTING_KEYS,
            "pollutant",
            col("first.lenient_id").alias("first_sensor_id"),
            col("first.value").alias("first_value"),
            col("last.lenient_id").alias("last_sensor_id"),
            col("last.value").alias("last_value"),
        )
        .filter(~col("first_sensor_id").eqNullSafe(col("last_sensor_id")))
    )


def find_stations_without_readings(
    stations: DataFrame, sensor_hours: DataFrame
) -> DataFrame:
    """Return the stations the poller drops and why, flagging polls with no remaining stations."""
    reason = (
        when(col("listed_sensors") == 0, "no_sensors")
        .when(count("strict_id") == 0, "no_wanted_sensor")
        .when(~bool_or(is_usable_by_poller()), "no_reading")
    )
    is_dropped = col("reason").isNotNull()
    return (
        with_readings(parse_sensors(stations, keep_bare_stations=True), sensor_hours)
        .groupBy(*LISTING_KEYS, col("name").alias("location"), "listed_sensors")
        .agg(reason.alias("reason"))
        .withColumn(
            "poll_failed", bool_and(is_dropped).over(Window.partitionBy("poll_id"))
        )
        .filter(is_dropped)
        .drop("listed_sensors")
    )


def build_sensor_versions(stations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 sensor table that tracks changes to pollutant, unit and station."""
    tracked_cols = ["pollutant", "unit", "name", "locality"]
    listings = parse_sensors(stations).withColumnRenamed("lenient_id", "sensor_id")
    keys = ["sensor_id"]
    order_cols = ["requested_at", *LISTING_KEYS, "sensor_pos"]
    listings = materialize(
        listings.select(*keys, *order_cols, *tracked_cols), "listings"
    )
    versions = collapse_consecutive_rows(
        listings, Timeline.by_rows(listings, keys, order_cols), same=tracked_cols
    )
    versions = materialize(versions.withColumn("version", lit(1)), "sensor-versions")
    version_timeline = Timeline.by_rows(versions, keys, ["first"])
    return running_sum(versions, version_timeline, "version").select(
        "sensor_id",
        col("version").cast("int"),
        *tracked_cols,
        col("first.requested_at").alias("valid_from"),
        col("following.requested_at").alias("valid_to"),
        col("length").alias("listings"),
    )
