"""Topics that connect the pollers to the lake, backed by Kafka or a folder with the same schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from airshed.sources.feeds import FolderFeed
from airshed.sources.files import Folder
from airshed.sources.tables import SCHEMAS
from airshed.sources.zones import Zone

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the `topic_messages` schema."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        col("timestamp").alias("msg_timestamp"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package on the classpath."""

    servers: str
    name: str
    starting_offsets: str = "earliest"
    max_message_bytes: int = 1_000_000

    def stream(self, spark: SparkSession, batch_limit: int) -> DataFrame:
        """Stream up to `batch_limit` messages per batch. Expired offsets do not fail the query."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": batch_limit,
            "failOnDataLoss": False,
        }
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Publish each `payload` as an unkeyed message with at-least-once delivery.

        Spark's Kafka sink is not transactional, so retrying a `delivery_id` sends duplicates.
        """
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records_df = messages_df.select(col("payload").alias("value"))
        records_df.write.save(format="kafka", mode="append", **options)


@dataclass(frozen=True)
class FolderTopic(FolderFeed):
    """A topic backed by Parquet files. Concurrent publishers are not supported."""

    schema: str = SCHEMAS["topic_messages"]
    max_message_bytes: int = 2**31

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Append each `payload` as an unkeyed message with `sent_at` as its timestamp.

        Idempotent per `delivery_id`: a retry only completes the delivery if it was interrupted.
        """
        spark = messages_df.sparkSession
        zone = Zone(self.path, self.schema)
        delivery_log = Folder(spark, f"{self.path}/_deliveries")
        if delivery_log.exists(delivery_id):
            zone.adopt(spark, delivery_log.read_text(delivery_id))
            return
        staging_folder, _ = zone.stage(self._numbered(messages_df), "delivery")
        delivery_log.write_text(delivery_id, staging_folder.name)
        zone.adopt(spark, staging_folder.name)
        staging_folder.remove()

    def _numbered(self, messages_df: DataFrame) -> DataFrame:
        """Map each Spark partition to a topic partition and assign its next offsets."""
        next_offsets_df = (
            self.read(messages_df.sparkSession)
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("next_offset"))
        )
        indexed_df = messages_df.withColumns(
            {
                "msg_partition": spark_partition_id().cast("long"),
                "place": monotonically_increasing_id() % _ROWS_PER_TASK,
            }
        )
        return indexed_df.join(next_offsets_df, "msg_partition", "left").select(
            (zeroifnull("next_offset") + col("place")).alias("msg_offset"),
            "msg_partition",
            col("sent_at").alias("msg_timestamp"),
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary").alias("msg_value"),
        )


Topic = KafkaTopic | FolderTopic
