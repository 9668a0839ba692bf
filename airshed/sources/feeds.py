"""Streaming sources that read Parquet folders in bounded micro-batches."""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from airshed.sources.files import Folder
from airshed.sources.tables import SCHEMAS, read_table, table_path
from airshed.sources.workspace import create_working_folder

MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FolderFeed:
    """An append-only folder with up to `rows_per_file` rows expected per file, or a single file."""

    path: str
    schema: str
    rows_per_file: int = MAX_ROWS_PER_FILE

    def append(self, df: DataFrame) -> None:
        """Append rows as new Parquet files."""
        df.write.mode("append").option("maxRecordsPerFile", self.rows_per_file).parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the feed's current contents as a batch DataFrame."""
        Folder(spark, self.path).create()
        return spark.read.schema(self.schema).parquet(self.path)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream files oldest first, up to `batch_limit` rows per batch but at least one file."""
        folder = Folder(spark, self.path)
        folder.create()
        reader = spark.readStream.schema(self.schema)
        if batch_limit is not None:
            reader = reader.option(
                "maxFilesPerTrigger", max(1, batch_limit // self.rows_per_file)
            )
        # Spark can only stream a folder or a glob, so wrap a single file's name in a glob.
        parent, _, name = folder.path.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}" if folder.is_file() else self.path)


def compute_replay_sizes(df: DataFrame) -> tuple[int, int]:
    """Return rows per file and per batch, targeting one file per core and at least two batches."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(MAX_ROWS_PER_FILE, max(1, math.ceil(df.count() / (2 * cores))))
    return rows_per_file, rows_per_file * cores


def create_table_feed(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[FolderFeed, int]:
    """Return a feed for a stored table, along with a suitable batch limit.

    A micro-batch reads whole files, so a table with too few files to use all cores is first
    copied into smaller ones. Otherwise the table is streamed in place.
    """
    df = read_table(spark, data_dir, table_name)
    num_files, _ = Folder(spark, table_path(data_dir, table_name)).size()
    cores = spark.sparkContext.defaultParallelism
    if num_files >= 2 * cores:
        rows_per_file = max(1, math.ceil(df.count() / num_files))
        files_per_batch = max(cores, cores * MAX_ROWS_PER_FILE // rows_per_file)
        batch_limit = rows_per_file * min(files_per_batch, math.ceil(num_files / 2))
        return (
            FolderFeed(
                table_path(data_dir, table_name), SCHEMAS[table_name], rows_per_file
            ),
            batch_limit,
        )
    rows_per_file, batch_limit = compute_replay_sizes(df)
    feed = FolderFeed(
        create_working_folder(spark, "feed"), SCHEMAS[table_name], rows_per_file
    )
    feed.append(df)
    return feed, batch_limit


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Replay a stored table as a stream, in no particular order."""
    feed, batch_limit = create_table_feed(spark, data_dir, table_name)
    return feed.stream(spark, batch_limit)


def stream_in_time_order(
    df: DataFrame, time_col: str, rows_per_batch: int
) -> Iterator[DataFrame]:
    """Replay time buckets of about `rows_per_batch` rows. Drain the stream after each yield.

    Files written together reach a stream in arbitrary order. The buckets are written in one pass,
    so each is moved into the feed only after the previous one has been consumed.
    """
    spark = df.sparkSession
    num_batches = math.ceil(df.count() / rows_per_batch)
    micros_df = df.withColumn("_micros", unix_micros(time_col).cast("double"))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        micros_df.approxQuantile("_micros", probabilities, 0.05 / num_batches)
        if probabilities
        else []
    )
    splits = sorted({-math.inf, *quantiles, sys.float_info.max, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_micros", outputCol="span"
    ).transform(micros_df)
    bucketed_df = bucketed_df.drop("_micros").hint("rebalance", "span")
    folder = Folder(spark, create_working_folder(spark, "feed"))
    bucketed_df.write.partitionBy("span").parquet(f"{folder.path}/spans")
    for partition_dir in sorted(
        folder.find("spans/span=*"), key=lambda name: float(name.split("=")[1])
    ):
        folder.move_into([partition_dir], "feed")
        yield spark.readStream.schema(df.schema).parquet(f"{folder.path}/feed/*")
