"""Tool service: validates requests, dispatches them to four tools, and logs the outcomes.

Requests and the call log both follow the `tool_calls` schema, so monitoring can read the log.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from airshed.functions.text import strip
from airshed.jobs.backfill import get_backfill_feed
from airshed.jobs.sql_replay import replay
from airshed.jobs.sql_service import SqlRefused, SqlService
from airshed.operators import city_lookup, probes, responses, tool_calls
from airshed.operators.relational import join_lookup
from airshed.operators.timelines import Timeline, fill_forward
from airshed.pollutants import POLLUTANTS
from airshed.sources.feeds import FolderFeed
from airshed.sources.tables import (
    SCHEMAS,
    read_documents,
    read_table,
    create_small_table,
)
from airshed.sources.workspace import materialize, create_working_folder

TOOLS = ("latest_readings", "run_sql", "get_status", "trigger_job")
ARGUMENTS = ("city", "sql", "job", "date")

_REQUEST_COLUMNS = [
    "call_id",
    "deployment_id",
    "tool",
    "called_at",
    *(f"arg_{arg}" for arg in ARGUMENTS),
]
_LOG_SCHEMA = f"{SCHEMAS['tool_calls']}, outcome string, answer string"


class ToolService:
    """Serves tool requests using the tables in `data_dir` and a SQL service.

    Two feeds are stored under `path`: the call log (`calls`) and the accepted backfill requests
    (`backfills`), which `run_pending_backfills` consumes.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sql: SqlService, path: str):
        self._spark = spark
        self._data_dir = data_dir
        self._sql = sql
        self.calls = FolderFeed(f"{path}/calls", _LOG_SCHEMA)
        self.backfills = get_backfill_feed(path)

    def ask(
        self,
        tool: str,
        deployment_id: int,
        called_at: datetime | None = None,
        **arguments: str | None,
    ) -> Row:
        """Serve one request, such as `ask("latest_readings", 7, city="Qelmora")`."""
        return self.serve(
            _build_request(self._spark, tool, deployment_id, called_at, arguments)
        ).first()

    def serve(self, requests: DataFrame) -> DataFrame:
        """Serve and log each distinct request as of its `called_at` timestamp.

        `outcome` is either 'ok', with a short `answer` and the full JSON `response`, or
        'rejected' or 'failed', with an `error`. Requests are batched by tool, and each is logged
        with the batch duration divided by the batch size.
        """
        requests = materialize(
            requests.select(*_REQUEST_COLUMNS).distinct(), "requests"
        )
        handlers = (
            self._latest_readings,
            self._run_sql,
            self._get_status,
            self._trigger_job,
        )
        known_tool = when(col("tool").isin(*TOOLS), col("tool"))
        batches = [
            _reject_unknown_tools(requests.limit(0)).withColumn(
                "duration_ms", lit(0).cast("long")
            )
        ]
        for tool, count in requests.groupBy(known_tool).count().collect():
            start_time = time.monotonic()
            handler = dict(zip(TOOLS, handlers)).get(tool, _reject_unknown_tools)
            batch = materialize(
                handler(requests.filter(known_tool.eqNullSafe(tool))), "replies"
            )
            avg_duration_ms = round(1000 * (time.monotonic() - start_time) / count)
            batches.append(batch.withColumn("duration_ms", lit(avg_duration_ms)))
        responses_df = reduce(DataFrame.union, batches)
        log_entries = requests.join(responses_df.drop("response", "error"), "call_id")
        self.calls.append(log_entries.withColumn("is_error", col("outcome") != "ok"))
        return responses_df

    def _latest_readings(self, requests: DataFrame) -> DataFrame:
        location_pages = self._of_callers("location_pages", requests)
        sensor_pages = read_documents(self._spark, self._data_dir, "sensor_pages")
        answers = city_lookup.answer_requests(
            requests,
            read_table(self._spark, self._data_dir, "deployments"),
            responses.parse_stations(location_pages),
            responses.parse_sensor_hours(
                sensor_pages.join(location_pages, "poll_id", "left_semi")
            ),
        )
        status = col("status")
        return _build_responses(
            answers,
            rejected=when(status == "rejected", "the city is blank"),
            failed=when(status == "no_data", "no station has a reading"),
            answer=col("location"),
            response=to_json(struct("location", "matched", *POLLUTANTS, "updated_at")),
        )

    def _run_sql(self, requests: DataFrame) -> DataFrame:
        results = replay(
            requests, self._sql, f"{create_working_folder(self._spark, 'sql')}/results"
        )
        validated = tool_calls.sql_verdicts(requests).withColumn(
            "statement", strip("arg_sql")
        )
        return _build_responses(
            join_lookup(validated, results.hint("merge"), ["statement"], "left"),
            rejected=nullif("verdict", lit("accepted")),
            failed=col("error"),
            answer=col("row_count"),
            response=col("result_json"),
        )

    def _get_status(self, requests: DataFrame) -> DataFrame:
        status_cols = (
            "verdict",
            "kafka_lag",
            "storage_label",
            "job_label",
            "failed_signal",
        )
        probe_events = probes.status(
            self._of_callers("status_probes", requests), "probed_at"
        ).select(
            "deployment_id",
            "probe_id",
            col("probed_at").alias("at"),
            struct(*status_cols).alias("s"),
        )
        # As-of join: on the combined timeline, probes sort before calls with the same timestamp.
        call_events = requests.select(
            "deployment_id", "call_id", col("called_at").alias("at")
        )
        events = materialize(
            call_events.unionByName(probe_events, allowMissingColumns=True), "probes"
        )
        timeline = Timeline.by_rows(
            events, ["deployment_id"], ["at", "call_id", "probe_id"]
        )
        signal_error = concat(lit("unreadable signal: "), "s.failed_signal")
        return _build_responses(
            fill_forward(events, timeline, ["s"]).filter(col("call_id").isNotNull()),
            rejected=lit(None),
            failed=when(col("s").isNull(), "there is no probe yet").otherwise(
                signal_error
            ),
            answer=col("s.verdict"),
            response=to_json("s"),
        )

    def _trigger_job(self, requests: DataFrame) -> DataFrame:
        validated = tool_calls.backfill_requests(requests)
        self.backfills.append(
            validated.filter(col("status") == "accepted").drop("status")
        )
        return _build_responses(
            validated,
            rejected=nullif("status", lit("accepted")),
            failed=lit(None),
            answer=col("business_date"),
            response=to_json(struct("job", "business_date", "status")),
        )

    def _of_callers(self, table: str, requests: DataFrame) -> DataFrame:
        df = read_documents(self._spark, self._data_dir, table)
        return df.join(
            requests.select("deployment_id").distinct(), "deployment_id", "left_semi"
        )


@contextmanager
def logged_call(
    spark: SparkSession, log_path: str, tool: str, deployment_id: int, **arguments: str
) -> Iterator[None]:
    """Log the outcome and duration of a call made outside `ToolService`, using the same log schema."""
    request = _build_request(spark, tool, deployment_id, None, arguments)
    start_time, outcome = time.monotonic(), "failed"
    try:
        yield
        outcome = "ok"
    except (SqlRefused, ValueError):
        outcome = "rejected"
        raise
    finally:
        duration_ms = lit(round(1000 * (time.monotonic() - start_time))).cast("long")
        outcome_cols = {"outcome": lit(outcome), "is_error": lit(outcome != "ok")}
        log_entry = request.withColumns({**outcome_cols, "duration_ms": duration_ms})
        FolderFeed(log_path, _LOG_SCHEMA).append(log_entry)


def _build_request(
    spark: SparkSession,
    tool: str,
    deployment_id: int,
    called_at: datetime | None,
    arguments: dict,
) -> DataFrame:
    if unknown_args := arguments.keys() - ARGUMENTS:
        raise TypeError(f"no tool takes {', '.join(sorted(unknown_args))}")
    call = (
        uuid4().int >> 65,
        deployment_id,
        tool,
        called_at or datetime.now(UTC),
        None,
        None,
    )
    return create_small_table(
        spark, SCHEMAS["tool_calls"], [(*call, *map(arguments.get, ARGUMENTS))]
    )


def _reject_unknown_tools(requests: DataFrame) -> DataFrame:
    null_col = lit(None)
    return _build_responses(
        requests, lit("there is no such tool"), null_col, null_col, null_col
    )


def _build_responses(
    df: DataFrame, rejected: Column, failed: Column, answer: Column, response: Column
) -> DataFrame:
    """Build response rows. `rejected` and `failed` each hold an error message, or null if none."""
    outcome = when(rejected.isNotNull(), "rejected").when(failed.isNotNull(), "failed")
    error = coalesce(rejected, failed)
    return df.select(
        "call_id",
        outcome.otherwise("ok").alias("outcome"),
        when(error.isNull(), answer.cast("string")).alias("answer"),
        when(error.isNull(), response.cast("string")).alias("response"),
        error.alias("error"),
    )
