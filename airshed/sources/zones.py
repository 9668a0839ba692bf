"""The lake's three Parquet zones: raw messages, processed measurements and curated city-days."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from airshed.sources.files import Folder, ManagedFolder
from airshed.sources.tables import SCHEMAS, create_small_table

RAW_SCHEMA = """
    kafka_timestamp timestamp, kafka_partition bigint, kafka_offset bigint, kafka_key string,
    payload string, ingested_at timestamp"""
PROCESSED_SCHEMA = """
    fetched_at timestamp, source_country string, country string, city string, location string,
    latitude double, longitude double, parameter string, value double, unit string,
    measurement_time timestamp, kafka_timestamp timestamp, kafka_partition bigint,
    kafka_offset bigint, ingested_at timestamp, event_date date, event_id string"""
CURATED_SCHEMA = SCHEMAS["curated_partials"]

# Spark and Hive skip directories whose names start with an underscore.
_STAGING_DIR = "_staging"
_REPLACED_DIR = "_replaced"
_JOURNAL = "_partitions_to_replace"
_CLEARED_MARKER = "_partitions_cleared"


@dataclass(frozen=True)
class Zone:
    """A Parquet directory with a fixed schema, optionally partitioned by one date column."""

    path: str
    schema: str
    partition: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the zone's directory exists."""
        return Folder(spark, self.path).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the zone, returning an empty DataFrame if nothing has been written yet."""
        if not self.exists(spark):
            return create_small_table(spark, self.schema)
        schema = StructType.fromDDL(self.schema)
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def read_existing(self, spark: SparkSession) -> DataFrame:
        """Read the zone, raising if it is missing so a mistyped path is not treated as empty."""
        if not self.exists(spark):
            raise FileNotFoundError(f"there is no zone at {self.path}")
        return self.read(spark)

    def append(self, df: DataFrame, gathered: bool = False) -> None:
        """Append rows. Set `gathered` to skip the shuffle if each date is already in few tasks."""
        self._writer(df, gathered).mode("append").parquet(self.path)

    def stage(self, df: DataFrame, label: str) -> tuple[ManagedFolder, DataFrame]:
        """Write to a new staging area, hidden from readers, and return it with the staged rows."""
        staging_area = ManagedFolder(
            df.sparkSession, f"{self.path}/{_STAGING_DIR}", label
        )
        staging_zone = replace(self, path=staging_area.path)
        try:
            staging_zone.append(df)
        except Exception:
            staging_area.remove()
            raise
        return staging_area, staging_zone.read(df.sparkSession)

    def adopt(self, spark: SparkSession, staging_name: str) -> None:
        """Move a staging area's files into the zone. A retry moves any remaining files."""
        folder = Folder(spark, self.path)
        pattern = f"{self.partition}=*" if self.partition else "*.parquet"
        folder.move_into(folder.find(f"{_STAGING_DIR}/{staging_name}/{pattern}"), ".")

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the given date partitions with `df`, which may be read from this zone.

        Whole directories are swapped, and the old ones are kept under `_replaced`. The partitions
        are journaled first, so `finish_replacements` can complete the swap after a crash.
        """
        staging_area, _ = self.stage(df, "replacement")
        staging_area.write_text(
            _JOURNAL, "\n".join(f"{self.partition}={day}" for day in dates)
        )
        self.finish_replacements(df.sparkSession)
        staging_area.remove()

    def finish_replacements(self, spark: SparkSession) -> None:
        """Complete all journaled partition swaps. Each journal's file name records its progress."""
        folder = Folder(spark, self.path)
        for journal in folder.find(f"{_STAGING_DIR}/*/{_JOURNAL}"):
            staging_name = journal.split("/")[1]
            old_partitions = list(
                filter(folder.exists, folder.read_text(journal).splitlines())
            )
            folder.move_into(old_partitions, f"{_REPLACED_DIR}/{staging_name}")
            folder.move(journal, f"{_STAGING_DIR}/{staging_name}/{_CLEARED_MARKER}")
        for journal in folder.find(f"{_STAGING_DIR}/*/{_CLEARED_MARKER}"):
            staging_name = journal.split("/")[1]
            self.adopt(spark, staging_name)
            folder.move(journal, f"{_REPLACED_DIR}/{staging_name}/{_CLEARED_MARKER}")

    def _writer(self, df: DataFrame, gathered: bool) -> DataFrameWriter:
        if self.partition is None:
            return df.write
        if not gathered:
            # Rebalance to write few files per date while still splitting skewed dates.
            df = df.hint("rebalance", self.partition)
        return df.write.partitionBy(self.partition)


@dataclass(frozen=True)
class Lake:
    """The raw, processed and curated zones of the data lake."""

    raw: Zone
    processed: Zone
    curated: Zone

    @classmethod
    def at(cls, raw_path: str, processed_path: str, curated_path: str) -> "Lake":
        """Create a lake from the path of each zone."""
        return cls(
            Zone(raw_path, RAW_SCHEMA),
            Zone(processed_path, PROCESSED_SCHEMA, "event_date"),
            Zone(curated_path, CURATED_SCHEMA, "snapshot_date"),
        )

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Create a lake from the raw, processed and curated subdirectories of `root`."""
        return cls.at(f"{root}/raw", f"{root}/processed", f"{root}/curated")
