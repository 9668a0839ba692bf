"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from airshed.session import is_local

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Use RocksDB because state that retains every reading outgrows the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Process all available input in micro-batches, checkpoint the progress, and stop.

    A batch that was processed but not yet committed is replayed after a restart with the same ID
    and rows, so `batch_handler` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    with _apply_state_settings(stream_df.sparkSession):
        query = writer.foreachBatch(batch_handler).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults that a query copies at startup. Explicit settings are preserved.

    Adaptive query execution does not coalesce stateful partitions, so by default every batch would
    commit 200 state stores. Local mode uses one per core instead.
    """
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
