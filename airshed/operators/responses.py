"""Parse the raw API responses stored by pollers: station lists and hourly sensor values.

Each response is one row. Array order is significant, so element positions are kept as columns.
All transformations are narrow; failed and undecodable responses produce no data rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    forall,
    inline,
    inline_outer,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    when,
    zeroifnull,
)

from airshed.functions.json_values import (
    is_absent,
    json_number,
    json_string,
    parse_object,
)
from airshed.functions.numbers import parse_decimal
from airshed.functions.text import normalize, or_empty
from airshed.functions.times import parse_rfc_3339
from airshed.operators.relational import prevent_inlining
from airshed.pollutants import POLLUTANTS

LOCATION_RESPONSE_SCHEMA = """struct<results: array<struct<
    name: variant, locality: variant, timezone: variant,
    country: struct<id: variant, code: variant>,
    coordinates: struct<latitude: variant, longitude: variant>,
    sensors: array<struct<id: variant, parameter: struct<name: variant, units: variant>>>>>>"""
SENSOR_RESPONSE_SCHEMA = """struct<results: array<struct<
    value: variant, period: struct<datetimeTo: struct<utc: variant>>>>>"""

_SENSOR_PATH_PATTERN = r"\A/sensors/(\d{1,18})/hours\z"
_HTTP_OK = 200

# At or above this value, a double cannot distinguish consecutive integers.
_ID_LIMIT = 2**53


def parse_stations(location_pages: DataFrame) -> DataFrame:
    """Return one row per listed station, keeping the raw `sensors` array for `parse_sensors`."""
    stations = parse_stations_with_errors(
        location_pages.filter(col("http_status") == _HTTP_OK)
    )
    return stations.filter(col("location_pos").isNotNull()).drop("error")


def parse_stations_with_errors(location_pages: DataFrame) -> DataFrame:
    """Parse stations, keeping one row for each page without stations, with its `error` if any."""
    response = parse_object(
        location_pages.sparkSession, "body", LOCATION_RESPONSE_SCHEMA
    )
    parsed = location_pages.withColumn("response", prevent_inlining(response)).select(
        "poll_id",
        "deployment_id",
        "requested_at",
        "response.results",
        _classify_response_error(col("response").isNotNull()).alias("error"),
    )
    station = posexplode_outer(when(col("error").isNull(), col("results")))
    parsed = parsed.select(
        "poll_id",
        station.alias("location_pos", "station"),
        *parsed.drop("results").columns[1:]
    )
    country_id = col("station.country.id")
    return parsed.withColumns(
        {
            "name": _string_or_empty("station.name"),
            "locality": _string_or_empty("station.locality"),
            "timezone": _string_or_empty("station.timezone"),
            "country_id": when(
                json_number(country_id).isNotNull(), country_id.try_cast("long")
            ),
            "country_code": _string_or_empty("station.country.code"),
            "latitude": json_number(col("station.coordinates.latitude")),
            "longitude": json_number(col("station.coordinates.longitude")),
            "listed_sensors": zeroifnull(array_size("station.sensors")),
            "sensors": col("station.sensors"),
        }
    ).drop("station")


def parse_sensors(
    stations: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    keep_bare_stations: bool = False,
) -> DataFrame:
    """Explode stations into one row per sensor with a valid ID and a requested pollutant.

    The poller accepts only JSON numbers as IDs (`strict_id`); the city lookup also accepts numeric
    strings (`lenient_id`). With `keep_bare_stations`, a station with no matching sensors is kept
    as one row with null sensor columns.
    """

    def parse_sensor(sensor: Column, index: Column) -> Column:
        strict_id = json_number(sensor["id"])
        lenient_id = coalesce(strict_id, parse_decimal(json_string(sensor["id"])))
        return struct(
            index.alias("sensor_pos"),
            normalize(json_string(sensor["parameter"]["name"])).alias("pollutant"),
            or_empty(json_string(sensor["parameter"]["units"])).alias("unit"),
            strict_id.try_cast("long").alias("strict_id"),
            lenient_id.try_cast("long").alias("lenient_id"),
        )

    def is_eligible(sensor: Column) -> Column:
        has_valid_id = sensor["lenient_id"].between(1 - _ID_LIMIT, _ID_LIMIT - 1)
        return has_valid_id & sensor["pollutant"].isin(*pollutants)

    eligible_sensors = F.filter(transform("sensors", parse_sensor), is_eligible)
    unnest = inline_outer if keep_bare_stations else inline
    return stations.select("*", unnest(eligible_sensors)).drop("sensors")


def parse_sensor_hours(sensor_pages: DataFrame) -> DataFrame:
    """Return one row per hourly result. A non-numeric value invalidates the entire response."""
    valid_results = when(_classify_sensor_error().isNull(), col("results"))
    return (
        _with_results(sensor_pages.filter(col("http_status") == _HTTP_OK))
        .select("request_id", "poll_id", "sensor_id", inline(valid_results))
        .select(
            "request_id", "result_pos", "poll_id", "sensor_id", "value", "time_text"
        )
        .withColumn("measured_at", parse_rfc_3339(col("time_text")))
    )


def get_failed_location_pages(location_pages: DataFrame) -> DataFrame:
    """Return the pages that `parse_stations` rejects, adding `error` and dropping `body`."""
    response = parse_object(
        location_pages.sparkSession, "body", "struct<results: variant>"
    )
    return _filter_failed_pages(
        location_pages, _classify_response_error(response.isNotNull())
    )


def get_failed_sensor_pages(sensor_pages: DataFrame) -> DataFrame:
    """Return the pages that `parse_sensor_hours` rejects, adding `error` and dropping `body`."""
    return _filter_failed_pages(
        _with_results(sensor_pages), _classify_sensor_error()
    ).drop("sensor_id", "results")


def _with_results(sensor_pages: DataFrame) -> DataFrame:
    """Add `sensor_id` and `results`, which is null unless the body is a JSON object."""

    def parse_result(result: Column, index: Column) -> Column:
        return struct(
            index.alias("result_pos"),
            json_number(result["value"]).alias("value"),
            is_absent(result["value"]).alias("is_absent"),
            or_empty(json_string(result["period"]["datetimeTo"]["utc"])).alias(
                "time_text"
            ),
        )

    def extract_results(response: Column) -> Column:
        results = coalesce(transform(response["results"], parse_result), array())
        return when(response.isNotNull(), results)

    sensor_id = regexp_extract("request_path", _SENSOR_PATH_PATTERN, 1).try_cast("long")
    response = parse_object(sensor_pages.sparkSession, "body", SENSOR_RESPONSE_SCHEMA)
    results = transform(array(response), extract_results)[0]
    return sensor_pages.withColumns({"sensor_id": sensor_id, "results": results})


def _classify_sensor_error() -> Column:
    all_valid = forall(
        "results", lambda hour: hour["value"].isNotNull() | hour["is_absent"]
    )
    path_error = when(col("sensor_id").isNull(), "bad_request_path")
    return coalesce(_classify_response_error(all_valid.eqNullSafe(True)), path_error)


def _classify_response_error(is_decodable: Column) -> Column:
    status = col("http_status")
    return (
        when(status.isNull(), "no_response")
        .when(status != _HTTP_OK, "http_error")
        .when(~is_decodable, "undecodable")
    )


def _filter_failed_pages(pages: DataFrame, error: Column) -> DataFrame:
    classified = pages.withColumn("error", prevent_inlining(error))
    return classified.filter(col("error").isNotNull()).drop("body")


def _string_or_empty(field: str) -> Column:
    return or_empty(json_string(col(field)))
