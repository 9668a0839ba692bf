"""Run the jobs and queries of the air-quality lake."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from airshed.jobs.backfill import (
    backfill,
    business_date,
    get_backfill_feed,
    run_pending_backfills,
)
from airshed.jobs.city_day_table import CityDayTable
from airshed.jobs.compaction import compact
from airshed.jobs.coverage import CoverageTable, between
from airshed.jobs.poller import Poller
from airshed.jobs.scraper import SeriesStore, store_scrapes_and_update_alerts
from airshed.jobs.sql_service import MAX_ROWS, TIMEOUT_S, SqlError, SqlService
from airshed.jobs.tool_service import ARGUMENTS, TOOLS, ToolService, logged_call
from airshed.operators import alerts, metric_pages, series
from airshed.operators.measurements import extract_measurements, to_raw_messages
from airshed.plans.common import build_ingestion_pages, read_poll_inputs
from airshed.plans.registry import all_queries
from airshed.session import get_session
from airshed.sources.catalog import TableName, create_database, publish_curated
from airshed.sources.feeds import MAX_ROWS_PER_FILE, FolderFeed
from airshed.sources.tables import SCHEMAS, read_documents, read_table
from airshed.sources.text_pages import write_pages
from airshed.sources.topics import FolderTopic, KafkaTopic, Topic
from airshed.sources.zones import Lake
from airshed.streaming.alerts import AlertStates
from airshed.streaming.lake import BATCH_LIMIT, ingest
from airshed.streaming.readings import HourlyCityMeans, LatestReadings, PollutantGauges
from airshed.streaming.runs import RunRates, RunState

Options = argparse.Namespace

_LIVE_RUN_TABLES = {"run-state": RunState, "run-rates": RunRates}
_LIVE_READING_TABLES = {
    "pollutant-gauges": PollutantGauges,
    "hourly-city-means": HourlyCityMeans,
    "latest-readings": LatestReadings,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        SqlError,
        AnalysisException,
        ValueError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list_queries(_: Options) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:27} {query.__doc__.splitlines()[0]}")


def _run_query(options: Options) -> None:
    """Run a built-in query on a folder of tables."""
    if options.name not in all_queries():
        raise ValueError(
            f"there is no query {options.name!r}; the command `list` shows them all"
        )
    _deliver(all_queries()[options.name](get_session(), options.data), options)


def _poll(options: Options) -> None:
    """Publish one snapshot per station for each newly landed poll, and log the runs."""
    spark, topic = get_session(), _topic(options)
    if isinstance(topic, KafkaTopic) and not options.progress:
        raise ValueError("polling to Kafka needs --progress")
    poller = Poller(spark, topic, options.progress or f"{options.topic}/_poller")
    print(
        f"published {poller.publish_new(*read_poll_inputs(spark, options.data))} messages"
    )


def _ingest(options: Options) -> None:
    """Ingest all available topic messages into the raw, processed and curated zones."""
    lake = Lake.under(options.lake)
    checkpoint_path = options.progress or f"{options.lake}/progress"
    spark, topic = get_session(), _topic(options)
    ingest(
        spark,
        topic,
        lake,
        options.table,
        checkpoint_path,
        options.batch_limit,
        options.clock,
    )


def _backfill(options: Options) -> None:
    """Rebuild the given event dates from the raw zone."""
    lake = Lake.under(options.lake)
    snapshot_time = options.clock or datetime.now(UTC)
    with _log_tool_call(
        options, "trigger_job", job=options.job, date=" ".join(map(str, options.dates))
    ):
        backfill(
            get_session(),
            lake,
            options.table,
            options.job,
            options.dates,
            snapshot_time,
        )


def _run_backfills(options: Options) -> None:
    """Run the backfills queued by the tool service since the last run."""
    lake = Lake.under(options.lake)
    snapshot_time = options.clock or datetime.now(UTC)
    request_feed = get_backfill_feed(options.tools)
    checkpoint_path = f"{options.tools}/backfill-progress"
    dates = run_pending_backfills(
        get_session(), request_feed, lake, options.table, checkpoint_path, snapshot_time
    )
    print(f"rebuilt {', '.join(map(str, dates)) or 'nothing'}")


def _compact(options: Options) -> None:
    """Deduplicate and compact the processed zone into a new folder."""
    processed_df = Lake.under(options.lake).processed.read_existing(get_session())
    compact(processed_df, options.target).orderBy("event_date").show(truncate=False)


def _upsert(options: Options) -> None:
    """Merge a folder of messages into the city-day table."""
    spark = get_session()
    table = CityDayTable(spark, options.folder)
    if options.start_from_lake:
        table.initialize(
            Lake.under(options.start_from_lake).curated.read_existing(spark)
        )
    table.merge(
        spark.read.parquet(options.messages), options.clock or datetime.now(UTC)
    )
    table.read().groupBy("change").count().show()


def _estimate_coverage(options: Options) -> None:
    """Estimate distinct stations and readings over a date range from stored daily sketches."""
    spark = get_session()
    table = CoverageTable(spark, options.folder)
    date_filter = between(options.first, options.last)
    if options.lake:
        table.refresh(
            Lake.under(options.lake).processed.read_existing(spark).filter(date_filter)
        )
    _deliver(table.estimate(options.first, options.last), options)


def _call_tool(options: Options) -> None:
    """Call one tool, such as a lookup of a city's latest readings, and print its response."""
    tool_args = {name: getattr(options, name) for name in ARGUMENTS}
    service = ToolService(
        get_session(), options.data, _create_sql_service(options), options.folder
    )
    reply = service.ask(options.tool, options.deployment, options.clock, **tool_args)
    if reply.outcome != "ok":
        raise ValueError(f"{reply.outcome}: {reply.error}")
    print(reply.response)


def _serve(options: Options) -> None:
    """Process a table of tool requests as a batch."""
    spark = get_session()
    service = ToolService(
        spark, options.data, _create_sql_service(options), options.folder
    )
    _deliver(service.serve(spark.read.parquet(options.requests)), options)


def _sql(options: Options) -> None:
    """Run one guarded SQL statement and print its rows as JSON."""
    with _log_tool_call(options, "run_sql", sql=options.statement):
        result = _create_sql_service(options, not options.allow_writes).run(
            options.statement
        )
    response = {"rows": result.records(), "elapsed_s": round(result.elapsed_s, 3)}
    print(json.dumps(response, ensure_ascii=False))


def _export_metrics(options: Options) -> None:
    """Write each deployment's metrics page as text."""
    spark = get_session()
    if options.page == "ingestion":
        pages_df = build_ingestion_pages(spark, options.data)
    else:
        pages_df = metric_pages.render_tool_pages(
            read_table(spark, options.data, "tool_calls")
        )
    write_pages(pages_df, options.folder, options.file_per_page)


def _store_scrapes(options: Options) -> None:
    """Store new scrapes as time series, update alert states, and output the transition log."""
    spark = get_session()
    store = SeriesStore(spark, f"{options.folder}/series", f"{options.folder}/progress")
    states = AlertStates(spark, f"{options.folder}/alerts", options.rules)
    store_scrapes_and_update_alerts(
        read_documents(spark, options.data, "metric_scrapes"), store, states
    )
    _deliver(states.transitions(), options)


def _evaluate_alerts(options: Options) -> None:
    """Evaluate alert rules over stored metrics."""
    samples_df = read_table(get_session(), options.data, "metric_samples")
    _deliver(
        alerts.evaluate(samples_df, series.last_sample_time(samples_df), options.rules),
        options,
    )


def _update_live_table(options: Options) -> None:
    """Update a live table from a topic, or from a folder of runs or metric samples."""
    spark = get_session()
    batch_limit = options.batch_limit

    def read_feed_stream(table_name: str) -> DataFrame:
        return FolderFeed(
            options.topic, SCHEMAS[table_name], options.rows_per_file
        ).stream(spark, batch_limit)

    if options.kind in _LIVE_RUN_TABLES:
        table = _LIVE_RUN_TABLES[options.kind](spark, options.folder)
        stream_df = read_feed_stream("poll_runs")
    elif options.kind in _LIVE_READING_TABLES:
        raw_df = to_raw_messages(
            _topic(options).stream(spark, batch_limit), datetime.now(UTC)
        )
        table = _LIVE_READING_TABLES[options.kind](spark, options.folder)
        stream_df = extract_measurements(raw_df)
    else:
        table = AlertStates(spark, options.folder, options.rules)
        stream_df = read_feed_stream("metric_samples")
    table.update(stream_df)
    _deliver(table.read(), options)


def _deliver(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _create_sql_service(options: Options, read_only: bool = True) -> SqlService:
    spark = get_session()
    create_database(spark, options.table.database)
    if options.lake:
        publish_curated(spark, options.table, Lake.under(options.lake).curated)
    return SqlService(
        spark, options.table.database, options.max_rows, options.timeout, read_only
    )


def _log_tool_call(
    options: Options, tool: str, **tool_args: str
) -> AbstractContextManager:
    if not options.call_log:
        return nullcontext()
    return logged_call(
        get_session(), options.call_log, tool, options.deployment, **tool_args
    )


def _topic(options: Options) -> Topic:
    if options.topic.startswith("kafka://"):
        servers, _, topic_name = options.topic.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, topic_name, options.starting_offsets)
    return FolderTopic(options.topic, rows_per_file=options.rows_per_file)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def rules_file(path: str) -> list[alerts.AlertRule]:
    """Load alert rules from a JSON array of objects with the fields of `AlertRule`."""
    try:
        return [
            alerts.AlertRule(**fields) for fields in json.loads(Path(path).read_bytes())
        ]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Options that several commands share.
_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--output": {
        "help": "write the rows to this new Parquet folder instead of showing some"
    },
    "--folder": {"required": True, "help": "where the result is kept"},
    "--topic": {
        "required": True,
        "help": "kafka://SERVERS/TOPIC, or a folder of Parquet files",
    },
    "--starting-offsets": {
        "default": "earliest",
        "help": "where a first run starts in Kafka",
    },
    "--rows-per-file": {
        "type": int,
        "default": MAX_ROWS_PER_FILE,
        "help": "for a folder topic",
    },
    "--batch-limit": {"type": int, "default": BATCH_LIMIT, "help": "rows per batch"},
    "--lake": {
        "required": True,
        "help": "folder that holds raw, processed and curated",
    },
    "--table": {
        "type": TableName.parse,
        "default": "air_quality.curated_partials",
        "help": "the curated table (default: %(default)s)",
    },
    "--clock": {"type": instant, "help": "time to stamp rows with (default: now)"},
    "--rules": {
        "type": rules_file,
        "default": alerts.INGESTION_RULES,
        "help": "JSON rules file",
    },
    "--max-rows": {"type": int, "default": MAX_ROWS},
    "--timeout": {
        "type": float,
        "default": TIMEOUT_S,
        "help": "seconds for a statement",
    },
    "--deployment": {
        "type": int,
        "default": 0,
        "help": "the deployment that makes the call",
    },
    "--call-log": {"help": "folder to which the outcome of this call is added"},
}
_TOPIC_OPTIONS = ("--topic", "--starting-offsets", "--rows-per-file")
_SQL_OPTIONS = ("--table", "--max-rows", "--timeout")
_CALL_LOG_OPTIONS = ("--deployment", "--call-log")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Options], None], *shared_flags: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for flag in shared_flags:
            command_parser.add_argument(flag, **_SHARED_OPTIONS[flag])
        return command_parser

    add_command("list", _list_queries)
    add_command("query", _run_query, "--data", "--output").add_argument("name")

    subparser = add_command("poll", _poll, "--data", *_TOPIC_OPTIONS)
    subparser.add_argument(
        "--progress", help="folder for progress and logs (default: TOPIC/_poller)"
    )

    subparser = add_command(
        "ingest",
        _ingest,
        *_TOPIC_OPTIONS,
        "--batch-limit",
        "--lake",
        "--table",
        "--clock",
    )
    subparser.add_argument(
        "--progress", help="folder for saved progress (default: LAKE/progress)"
    )

    subparser = add_command(
        "backfill", _backfill, "--lake", "--table", "--clock", *_CALL_LOG_OPTIONS
    )
    subparser.add_argument(
        "--job", default="transform", help="name under which the run is logged"
    )
    subparser.add_argument("dates", nargs="+", type=business_date, metavar="YYYY-MM-DD")

    subparser = add_command(
        "run-backfills", _run_backfills, "--lake", "--table", "--clock"
    )
    subparser.add_argument(
        "--tools", required=True, help="the --folder of `ask` and `serve`"
    )

    subparser = add_command("compact", _compact, "--lake")
    subparser.add_argument(
        "--target", required=True, help="new folder for the compacted zone"
    )

    subparser = add_command("upsert", _upsert, "--folder", "--clock")
    subparser.add_argument(
        "--messages", required=True, help="Parquet file or folder of topic messages"
    )
    subparser.add_argument(
        "--start-from-lake", help="first fill a new table from this lake"
    )

    subparser = add_command("coverage", _estimate_coverage, "--folder", "--output")
    subparser.add_argument(
        "--lake", help="first refresh the sketches of these dates from this lake"
    )
    for bound_flag in ("--first", "--last"):
        subparser.add_argument(bound_flag, type=business_date, metavar="YYYY-MM-DD")

    sql_parser = add_command("sql", _sql, *_SQL_OPTIONS, *_CALL_LOG_OPTIONS)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--allow-writes", action="store_true", help="turn the read-only guard off"
    )

    ask_parser = add_command(
        "ask",
        _call_tool,
        "--data",
        "--folder",
        "--deployment",
        "--clock",
        *_SQL_OPTIONS,
    )
    ask_parser.add_argument("tool", choices=TOOLS)
    for name in ARGUMENTS:
        ask_parser.add_argument(f"--{name}", help="argument of the tool")

    serve_parser = add_command(
        "serve", _serve, "--data", "--folder", "--output", *_SQL_OPTIONS
    )
    serve_parser.add_argument(
        "--requests", required=True, help="Parquet rows shaped like tool_calls"
    )
    for subparser in (sql_parser, ask_parser, serve_parser):
        subparser.add_argument(
            "--lake", help="register this lake's curated zone if the catalog lacks it"
        )

    subparser = add_command("export-metrics", _export_metrics, "--data", "--folder")
    subparser.add_argument("page", choices=["ingestion", "tools"])
    subparser.add_argument(
        "--file-per-page", action="store_true", help="one folder per deployment"
    )

    add_command(
        "store-scrapes", _store_scrapes, "--data", "--folder", "--rules", "--output"
    )
    add_command("alerts", _evaluate_alerts, "--data", "--rules", "--output")

    subparser = add_command(
        "live",
        _update_live_table,
        *_TOPIC_OPTIONS,
        "--batch-limit",
        "--folder",
        "--rules",
        "--output",
    )
    subparser.add_argument(
        "kind", choices=[*_LIVE_RUN_TABLES, *_LIVE_READING_TABLES, "alert-states"]
    )
    return parser
