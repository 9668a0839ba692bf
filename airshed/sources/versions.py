"""Versioned Parquet tables with one version per write, such as a micro-batch.

Each write goes to its own folder and is committed by Spark's `_SUCCESS` marker, so readers never
see partial writes. A retry after a crash creates a new attempt for the same version, and readers
use the latest committed attempt. Versions are numbered from 0 without gaps, so the latest is found
by binary search, and only the folders being read are listed.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from airshed.operators.relational import join_lookup
from airshed.sources.files import Folder
from airshed.sources.tables import create_small_table

VERSION_COL = "version"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table stored as `version=N/attempt=M` partitions under a base path."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, {VERSION_COL} bigint"
        self._folder = Folder(spark, path)

    def next_version(self) -> int:
        """Return the version number following the last committed write."""
        min_version = 0
        if not self.has(min_version):
            version_dirs = self._folder.find(f"{VERSION_COL}=*")
            min_version = min(
                (int(name.partition("=")[2]) for name in version_dirs), default=0
            )
        bound = 1
        while self.has(min_version + bound):
            bound *= 2
        return min_version + bisect_left(
            range(bound), True, key=lambda offset: not self.has(min_version + offset)
        )

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return bool(self._complete_attempts(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write rows as a new attempt for the given version."""
        attempt = len(self._folder.find(_folder_name(version, "*")))
        writer = df.write.option(_SUCCESS_MARKER_SETTING, True)
        writer.parquet(f"{self._path}/{_folder_name(version, attempt)}")

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the `version` column."""
        if not versions:
            return create_small_table(self._spark, self._schema)
        attempt_dirs = [
            _folder_name(version, max(self._complete_attempts(version)))
            for version in versions
        ]
        paths = [f"{self._path}/{name}" for name in attempt_dirs]
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).drop("attempt")

    def appended(self, before: int | None = None) -> DataFrame:
        """Read the rows of all versions, or only of versions earlier than `before`."""
        return self.read(range(self.next_version() if before is None else before)).drop(
            VERSION_COL
        )

    def _complete_attempts(self, version: int) -> list[int]:
        markers = self._folder.find(f"{_folder_name(version, '*')}/_SUCCESS")
        return [int(marker.split("/")[1].partition("=")[2]) for marker in markers]


def _folder_name(version: int | str, attempt: int | str) -> str:
    return f"{VERSION_COL}={version}/attempt={attempt}"


class KeyedTable:
    """A merge-on-read table with one row per key, whose update cost scales with the change size.

    An upsert writes only the changed rows, and a read returns the latest row per key. Every
    `FULL_EVERY`-th version is a full snapshot, so later reads skip all older versions.
    """

    FULL_EVERY = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._log = VersionedTable(spark, path, schema)
        self._keys = list(keys)

    def next_version(self) -> int:
        """Return the version number following the last committed upsert."""
        return self._log.next_version()

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows, one per key. Retrying a version is idempotent."""
        if version and version % self.FULL_EVERY == 0:
            existing_df = self._log.read(self._live_versions(version))
            merged_df = self._newest(
                existing_df.unionByName(df.withColumn(VERSION_COL, lit(version)))
            )
            df = merged_df.drop(VERSION_COL)
        # Sorting enables data skipping for filters on the first key column.
        self._log.write(df.sortWithinPartitions(self._keys[0]), version)

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        `keys` (a DataFrame of keys to look up) and `where` (a predicate on key columns) are applied
        before versions are merged, to avoid shuffling unneeded rows.
        """
        versions = self._live_versions(before)
        df = self._log.read(versions)
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = join_lookup(df, keys.select(*self._keys), self._keys, "left_semi")
        return (self._newest(df) if len(versions) > 1 else df).drop(VERSION_COL)

    def _live_versions(self, before: int | None) -> range:
        end = self.next_version() if before is None else before
        return range(max(end - 1, 0) // self.FULL_EVERY * self.FULL_EVERY, end)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(*[name for name in df.columns if name not in self._keys])
        latest_df = df.groupBy(*self._keys).agg(
            max_by(value_struct, VERSION_COL).alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*").select(*df.columns)
