"""Answer all requests for a city's latest readings in a single query plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from airshed.functions.text import normalize, or_empty
from airshed.operators.stations import get_last_listed_readings, search_text
from airshed.operators.timelines import Timeline, fill_forward
from airshed.pollutants import POLLUTANTS
from airshed.sources.workspace import materialize

DEFAULT_LOCATION_LIMIT = 3

_RESPONSE_COLUMNS = ("location", *POLLUTANTS, "updated_at")


def answer_requests(
    requests: DataFrame, deployments: DataFrame, stations: DataFrame, hours: DataFrame
) -> DataFrame:
    """Answer each request (`call_id`, `deployment_id`, `called_at`, `arg_city`) from one station.

    Uses the deployment's latest station list as of the call. Selects the first station that has
    readings and matches the city, falling back to the first station with any readings.
    `status` is 'ok', 'no_data', or 'rejected' for a blank city.
    """
    calls = requests.select(
        "call_id",
        "deployment_id",
        col("called_at").alias("at"),
        normalize(or_empty("arg_city")).alias("city"),
    )

    # As-of join: union polls and calls into one timeline, with polls first on equal timestamps.
    events = calls.unionByName(
        _get_poll_candidates(deployments, stations, hours), allowMissingColumns=True
    )
    events = materialize(events, "polls-and-calls")
    timeline = Timeline.by_rows(events, ["deployment_id"], ["at", "call_id", "poll_id"])
    enriched_calls = fill_forward(events, timeline, ["candidates"]).filter(
        col("call_id").isNotNull()
    )

    city, answer = col("city"), col("answer")
    matches = F.filter("candidates", lambda station: station["text"].contains(city))
    best_candidate = coalesce(get(matches, 0), get("candidates", 0))
    status = (
        when(city == "", "rejected").when(answer.isNull(), "no_data").otherwise("ok")
    )
    return enriched_calls.withColumn("answer", when(city != "", best_candidate)).select(
        "call_id",
        status.alias("status"),
        answer["text"].contains(city).alias("matched"),
        *[answer[name].alias(name) for name in _RESPONSE_COLUMNS],
    )


def _get_poll_candidates(
    deployments: DataFrame, stations: DataFrame, hours: DataFrame
) -> DataFrame:
    """Return one row per poll with its eligible stations as `candidates`, in response order."""
    limits = deployments.select("deployment_id", "location_limit")
    within_limit = (
        stations.join(limits, "deployment_id", "left")
        .filter(
            col("location_pos")
            < coalesce("location_limit", lit(DEFAULT_LOCATION_LIMIT))
        )
        .withColumn("text", search_text())
    )
    candidate = struct("location_pos", "text", *_RESPONSE_COLUMNS)
    valid_candidate = when(col("updated_at") != "", candidate)
    return (
        get_last_listed_readings(
            within_limit, hours, "text", "deployment_id", "requested_at"
        )
        .groupBy("poll_id", "deployment_id", col("requested_at").alias("at"))
        .agg(sort_array(collect_list(valid_candidate)).alias("candidates"))
    )
