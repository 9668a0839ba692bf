"""Base class for tables that are incrementally updated from a stream."""

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.versions import KeyedTable
from airshed.streaming.drain import drain


class LiveTable:
    """A table and the checkpoint of the stream that updates it, stored in one directory.

    Subclasses declare `schema` and `keys`. If Spark's built-in state is sufficient, override only
    `prepare`, whose updated rows are upserted. Otherwise, also override `changed_rows`.
    """

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self._progress_path = f"{path}/progress"
        self._table = KeyedTable(spark, f"{path}/table", self.schema, self.keys)

    def update(self, stream_df: DataFrame) -> None:
        """Process the stream's new input in micro-batches, then stop."""
        drain(self.prepare(stream_df), self._progress_path, self.apply, mode="update")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch's changes. Replaying the last batch is idempotent."""
        self._table.upsert(self.changed_rows(batch_df, batch_id), batch_id)

    def next_batch_id(self) -> int:
        """Return the ID following that of the last committed batch."""
        return self._table.next_version()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query. Returns the input unchanged by default."""
        return stream_df

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's rows to upsert. Stored state must be read as of before `batch_id`."""
        return batch_df
