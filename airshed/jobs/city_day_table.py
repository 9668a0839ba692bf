"""A persisted table with one row per city-day, upserted from new and late-arriving messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    shiftright,
    unix_date,
    when,
    zeroifnull,
)

from airshed.operators import city_days
from airshed.operators.city_days import CITY_DAY_KEYS
from airshed.operators.measurements import extract_measurements, to_raw_messages
from airshed.sources.tables import create_small_table
from airshed.sources.versions import KeyedTable
from airshed.sources.workspace import materialize

_SCHEMA = """
    event_date date, city string, parameter string, unit string, avg_value double,
    max_value double, min_value double, sample_count bigint, last_measurement_time timestamp,
    change string, merge_no bigint"""

# The ledger is a bitmap of merged offsets: one bit per message, packed into 64-bit words.
_LEDGER_KEYS = ("msg_partition", "word")
_LEDGER_SCHEMA = "msg_partition bigint, word bigint, bits bigint"


class CityDayTable:
    """City-day aggregates with a ledger of merged message offsets for deduplication.

    A merge writes the ledger first and the rows last under the same version, and the ledger is
    read only up to the last committed version of the rows, so an interrupted merge has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = KeyedTable(spark, f"{path}/rows", _SCHEMA, CITY_DAY_KEYS)
        self._ledger = KeyedTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, _LEDGER_KEYS)

    def initialize(self, partials_df: DataFrame) -> None:
        """Initialize a new table from the partial aggregates in a curated zone."""
        if self._rows.next_version() > 0:
            raise FileExistsError("the table has been written to already")
        merged_df = city_days.merge_valid_partials(partials_df).drop("partials")
        audit_columns = {"change": lit("kept"), "merge_no": lit(0).cast("long")}
        self._ledger.upsert(
            create_small_table(partials_df.sparkSession, _LEDGER_SCHEMA), 0
        )
        self._rows.upsert(merged_df.withColumns(audit_columns), 0)

    def merge(self, messages_df: DataFrame, ingested_at: datetime) -> None:
        """Merge messages that are not yet in the ledger, regardless of arrival order."""
        version = self._rows.next_version()
        keyed_df = messages_df.withColumns(
            {
                "word": shiftright("msg_offset", 6),
                "bit": expr("shiftleft(1L, msg_offset & 63)"),
            }
        )
        ledger_keys_df = keyed_df.select(*_LEDGER_KEYS).distinct()
        new_messages_df = (
            keyed_df.join(
                self._ledger.read(version, keys=ledger_keys_df),
                list(_LEDGER_KEYS),
                "left",
            )
            .withColumn("bits", zeroifnull("bits"))
            .filter("bits & bit = 0")
        )
        if new_messages_df.isEmpty():
            return
        ledger_updates_df = new_messages_df.groupBy(*_LEDGER_KEYS).agg(
            expr("bit_or(bits | bit)").alias("bits")
        )
        self._ledger.upsert(ledger_updates_df, version)
        new_aggregates_df = city_days.rollup(
            extract_measurements(to_raw_messages(new_messages_df, ingested_at))
        )
        self._rows.upsert(self._changed_rows(new_aggregates_df, version), version)

    def read(self) -> DataFrame:
        """Return each city-day with its change type in the last merge: 'inserted', 'updated' or 'kept'."""
        in_last_merge = col("merge_no") == self._rows.next_version() - 1
        change_type = when(in_last_merge, col("change")).otherwise("kept")
        return self._rows.read().withColumn("change", change_type).drop("merge_no")

    def _changed_rows(self, new_aggregates_df: DataFrame, version: int) -> DataFrame:
        new_aggregates_df = materialize(new_aggregates_df, "added-days")
        epoch_days = new_aggregates_df.agg(
            collect_set(unix_date("event_date"))
        ).first()[0]
        dates = [expr(f"date_from_unix_date({day})") for day in epoch_days]
        change_type = when(count("*") > 1, "updated").otherwise("inserted")
        return (
            self._rows.read(
                version, keys=new_aggregates_df, where=col("event_date").isin(dates)
            )
            .unionByName(new_aggregates_df, allowMissingColumns=True)
            .groupBy(*CITY_DAY_KEYS)
            .agg(*city_days.merge_aggregates(), change_type.alias("change"))
            .withColumn("merge_no", lit(version).cast("long"))
        )
