"""Build a poller's outputs from its API responses: station snapshots, envelopes and gauges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    last,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from airshed.functions.text import default_if_blank
from airshed.functions.times import format_rfc_3339
from airshed.operators.responses import parse_sensors
from airshed.operators.stations import (
    LISTING_KEYS,
    matches_city,
    is_usable_by_poller,
    search_text,
    with_readings,
)
from airshed.operators.timelines import Timeline, fill_forward
from airshed.pollutants import POLLUTANTS
from airshed.sources.workspace import materialize

SOURCE = "airfeed"
GAUGES = tuple(f"{name}_avg" for name in POLLUTANTS)
STATION_FIELDS = ("location", "city", "country", "latitude", "longitude")


def get_polled_stations(deployments: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations a poller processes. The station limit applies before the city filter."""
    settings = deployments.select(
        "deployment_id",
        "location_limit",
        col("country").alias("source_country"),
        col("city").alias("city_filter"),
    )
    return (
        stations.join(settings, "deployment_id")
        .filter(col("location_pos") < col("location_limit"))
        .filter(matches_city(search_text(), col("city_filter")))
    )


def build_snapshots(
    deployments: DataFrame, stations: DataFrame, sensor_hours: DataFrame
) -> DataFrame:
    """Return one row per polled station that has a reading, with `measurements` in sensor order.

    For each pollutant the first listed sensor that has a reading is used.
    """
    polled_stations = get_polled_stations(deployments, stations).withColumns(
        {
            "location": col("name"),
            "city": default_if_blank(col("locality"), col("name")),
            "country": default_if_blank(col("country_code"), col("source_country")),
        }
    )
    measurement = struct(
        "sensor_pos",
        col("pollutant").alias("parameter"),
        "reading.value",
        "unit",
        col("reading.time_text").alias("lastUpdated"),
    )
    first_measurements = [
        F.min(when(col("pollutant") == name, measurement)) for name in POLLUTANTS
    ]
    sorted_measurements = sort_array(array_compact(array(*first_measurements)))
    return (
        with_readings(parse_sensors(polled_stations), sensor_hours)
        .filter(is_usable_by_poller())
        .groupBy(
            *LISTING_KEYS,
            "deployment_id",
            "requested_at",
            "source_country",
            *STATION_FIELDS,
        )
        .agg(
            transform(sorted_measurements, lambda m: m.dropFields("sensor_pos")).alias(
                "measurements"
            )
        )
        .withColumn("fetched_at", format_rfc_3339("requested_at"))
    )


def build_envelopes(snapshots: DataFrame, source: str = SOURCE) -> DataFrame:
    """Serialize each snapshot to a JSON `payload` and add `sent_at`. Null coordinates are omitted."""
    coordinates = struct("latitude", "longitude").alias("coordinates")
    envelope = struct(
        lit(source).alias("source"),
        col("source_country").alias("country"),
        "fetched_at",
        struct("location", "city", "country", coordinates, "measurements").alias(
            "result"
        ),
    )
    return snapshots.select(
        *LISTING_KEYS,
        col("requested_at").alias("sent_at"),
        to_json(envelope).alias("payload"),
    )


def explode_measurements(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots into one row per measurement."""
    return snapshots.select(
        "*", posexplode("measurements").alias("measurement_pos", "m")
    ).select(
        *LISTING_KEYS,
        "measurement_pos",
        "source_country",
        "fetched_at",
        *STATION_FIELDS,
        "m.parameter",
        "m.value",
        "m.unit",
        col("m.lastUpdated").alias("last_updated"),
    )


def compute_request_costs(
    polls: DataFrame, polled_stations: DataFrame, sensor_hours: DataFrame, budget: int
) -> DataFrame:
    """Count the API requests each poll needs and the data lost if capped at `budget` requests.

    The first request fetches the station list. Each sensor in `polled_stations` then needs one
    request, unless an earlier sensor for the same station and pollutant had a reading.
    """
    poll_window = Window.partitionBy("poll_id")
    group_key = struct("location_pos", "pollutant")
    has_reading = col("reading").isNotNull()
    preceding = poll_window.orderBy(group_key, "sensor_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    request_no = 1 + row_number().over(
        poll_window.orderBy("location_pos", "sensor_pos")
    )
    per_station = (
        with_readings(
            parse_sensors(polled_stations).filter(col("strict_id").isNotNull()),
            sensor_hours,
        )
        .withColumn(
            "served",
            last(when(has_reading, group_key), True)
            .over(preceding)
            .eqNullSafe(group_key),
        )
        .filter(~col("served"))
        .withColumn("is_lost", has_reading & (request_no > budget))
        .groupBy(*LISTING_KEYS)
        .agg(
            count("*").alias("requests"),
            count_if(has_reading).alias("found"),
            count_if("is_lost").alias("lost"),
        )
    )
    return (
        polls.join(per_station, "poll_id", "left")
        .groupBy("poll_id", "deployment_id")
        .agg(
            (1 + zeroifnull(F.sum("requests"))).alias("requests_needed"),
            zeroifnull(F.sum("found")).alias("measurements"),
            zeroifnull(F.sum("lost")).alias("measurements_lost"),
            count_if(col("found") > 0).alias("stations"),
            count_if(expr("lost > 0 AND lost = found")).alias("stations_lost"),
        )
    )


def compute_poll_means(snapshots: DataFrame) -> DataFrame:
    """Compute each pollutant's count and mean (null if no values) per poll, ignoring units."""

    def pollutant_value(pollutant: str) -> Column:
        return when(col("parameter") == pollutant, col("value"))

    poll_keys = ["poll_id", "deployment_id", "requested_at"]
    return (
        snapshots.select(*poll_keys, inline("measurements"))
        .groupBy(*poll_keys)
        .agg(
            *[
                count(pollutant_value(name)).alias(f"{name}_count")
                for name in POLLUTANTS
            ],
            *[avg(pollutant_value(name)).alias(f"{name}_avg") for name in POLLUTANTS],
        )
    )


def build_gauge_history(snapshots: DataFrame) -> DataFrame:
    """Return the gauges after every poll, starting at 0 and forward-filling missing pollutants."""
    means = materialize(compute_poll_means(snapshots), "poll-means")
    timeline = Timeline.by_rows(means, ["deployment_id"], ["requested_at", "poll_id"])
    return (
        fill_forward(means, timeline, GAUGES)
        .withColumns({name: zeroifnull(name) for name in GAUGES})
        .withColumn("updated_at_s", unix_seconds("requested_at"))
        .drop("requested_at")
    )


def compute_current_gauges(snapshots: DataFrame) -> DataFrame:
    """Compute each deployment's final `build_gauge_history` values using only aggregation."""

    def last_non_null(name: str) -> Column:
        sort_key = when(col(name).isNotNull(), struct("requested_at", "poll_id"))
        return zeroifnull(max_by(name, sort_key)).alias(name)

    return (
        compute_poll_means(snapshots)
        .groupBy("deployment_id")
        .agg(
            *map(last_non_null, GAUGES),
            unix_seconds(F.max("requested_at")).alias("updated_at_s"),
        )
    )
