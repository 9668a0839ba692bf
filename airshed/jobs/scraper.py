"""Monitoring job: stores scraped metrics pages and updates alert states from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from airshed.operators import scrapes
from airshed.operators.relational import join_lookup
from airshed.operators.scrapes import TARGET_KEYS
from airshed.operators.timelines import Timeline, fill_forward
from airshed.sources.tables import SCHEMAS
from airshed.sources.versions import VERSION_COL, VersionedTable
from airshed.sources.workspace import materialize, write_table
from airshed.streaming.alerts import AlertStates

_SCRAPE = "scrape_id bigint, deployment_id bigint, job string, target string, scraped_at timestamp"
_TARGET_TIME_KEYS = [*TARGET_KEYS, "scraped_at"]


def store_scrapes(pages: DataFrame, samples_path: str, rejected_path: str) -> DataFrame:
    """Write parsed samples and rejected lines to separate new tables, and return the samples."""
    write_table(scrapes.rejected_lines(pages), rejected_path)
    return write_table(scrapes.parse_samples(pages), samples_path)


class SeriesStore:
    """Stores each scrape once, as time series for alerts and the dashboard.

    A ledger of the stored scrapes and their series is committed last, so an interrupted run has no
    effect. Stored rows are immutable: a late-arriving scrape is stored, but does not update the
    next scrape's stale markers or replace a scrape with the same target and timestamp.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint_path: str):
        series_field = "series array<struct<metric: string, labels: string>>"
        rejected_schema = f"{_SCRAPE}, line_no int, line string"
        self._samples = VersionedTable(
            spark, f"{path}/samples", SCHEMAS["metric_samples"]
        )
        self._rejected = VersionedTable(spark, f"{path}/rejected", rejected_schema)
        self._ledger = VersionedTable(
            spark, checkpoint_path, f"{_SCRAPE}, {series_field}"
        )

    def add_new(self, pages: DataFrame) -> None:
        """Store new scrapes, deduplicated by target and timestamp, keeping the highest `scrape_id`.

        A series that has disappeared since the target's previous scrape gets a null stale marker.
        """
        version = self.next_version()
        ledger = self._ledger.appended(version)
        new_scrapes = materialize(
            pages.join(ledger, "scrape_id", "left_anti"), "new-scrapes"
        )
        if new_scrapes.isEmpty():
            return
        latest = F.max(struct("scrape_id", "body")).alias("last")
        deduped = (
            new_scrapes.groupBy(*_TARGET_TIME_KEYS)
            .agg(latest)
            .join(ledger, _TARGET_TIME_KEYS, "left_anti")
        )
        parsed = materialize(
            scrapes.with_series(deduped.select(*_TARGET_TIME_KEYS, "last.*")), "series"
        )

        scraped_samples = parsed.select(
            *_TARGET_TIME_KEYS, inline(arrays_zip("series", "values"))
        )
        missing_series = explode(array_except("previous", "series")).alias("series")
        stale_markers = _with_previous_series(parsed, ledger).select(
            *_TARGET_TIME_KEYS, missing_series
        )
        samples = scraped_samples.unionByName(
            stale_markers, allowMissingColumns=True
        ).selectExpr(
            "deployment_id", "series.*", "scraped_at AS sampled_at", "`values` AS value"
        )
        self._samples.write(samples, version)
        self._rejected.write(scrapes.rejected_lines(new_scrapes), version)
        ledger_entries = new_scrapes.drop("body").join(
            parsed.select("scrape_id", "series"), "scrape_id", "left"
        )
        self._ledger.write(ledger_entries, version)

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed runs."""
        return self._ledger.next_version()

    def read(self, version: int | None = None) -> DataFrame:
        """Return all samples, or only those added in `version`, with the `metric_samples` schema."""
        versions = range(self.next_version()) if version is None else [version]
        return self._samples.read(versions).drop(VERSION_COL)

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their scrape metadata."""
        return self._rejected.appended(before=self.next_version())


def store_scrapes_and_update_alerts(
    pages: DataFrame, store: SeriesStore, alerts: AlertStates
) -> None:
    """Store new scrapes, then apply all unprocessed versions to the alert states and their log."""
    store.add_new(pages)
    for version in range(alerts.next_batch_id(), store.next_version()):
        alerts.apply(store.read(version), version)


def _with_previous_series(new_scrapes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a `previous` column with the series of the target's preceding scrape, new or stored."""
    new_scrapes = new_scrapes.select(*_TARGET_TIME_KEYS, "series")
    start_times = new_scrapes.groupBy(*TARGET_KEYS).agg(
        F.min("scraped_at").alias("start")
    )
    # Of the stored scrapes preceding a target's first new scrape, only the latest is needed.
    time_if_after_start = when(col("scraped_at") > col("start"), col("scraped_at"))
    stored = (
        join_lookup(ledger.filter(col("series").isNotNull()), start_times, TARGET_KEYS)
        .groupBy(*TARGET_KEYS, time_if_after_start)
        .agg(F.max(struct("scraped_at", "series")).alias("last"))
        .select(*TARGET_KEYS, "last.*")
    )
    history = new_scrapes.union(stored).selectExpr(
        *_TARGET_TIME_KEYS, "series AS previous", "true AS is_offer"
    )
    events = new_scrapes.withColumn("is_offer", lit(False)).unionByName(
        history, allowMissingColumns=True
    )
    blocks = Timeline.by_rows(new_scrapes, TARGET_KEYS, ["scraped_at"]).block
    timeline = Timeline(TARGET_KEYS, ["scraped_at", "is_offer"], blocks)
    return fill_forward(events, timeline, ["previous"]).filter(~col("is_offer"))
