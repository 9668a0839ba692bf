"""Run NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import airshed
from airshed.sources.files import Folder
from airshed.sources.workspace import create_working_folder

SLICE_BYTES = 2**20

_contexts_with_package = WeakSet()
_shipping = Lock()


def sanitised_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def document_key() -> Column:
    """Return a composite key to identify and sort documents, even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(coalesce("text", lit(""))).alias("text_hash"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count to use for rows that are small but expensive to process.

    Adaptive query execution sizes tasks by input size, unless a shuffle sets its partition count.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `target_bytes` bytes, keeping each text whole."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def map_column(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply `func` to a column as an Arrow UDF, one batch at a time."""
    _ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_and_cast(batch: pa.Array) -> pa.Array:
        return func(batch).cast(arrow_type) if len(batch) else pa.array([], arrow_type)

    return arrow_udf(apply_and_cast, spark_type)(column)


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column one slice at a time. It never receives nulls."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    return map_column(apply_to_slices, return_type, sanitised_text())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It must yield lists of columns."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_with_schema(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_with_schema, spark_schema)


def map_text_partitions(
    documents: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's texts, passed as an iterator of slices."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return func(
            batch[0][chunk] for batch in batches for chunk in iter_slices(batch[0])
        )

    return map_partitions(
        documents.select(sanitised_text().alias("text")), apply_to_slices, schema
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was supplied as a `--py-files` zip."""
    package_dir = Path(airshed.__file__).parent
    with _shipping:
        if spark.sparkContext not in _contexts_with_package and package_dir.is_dir():
            folder = Folder(spark, create_working_folder(spark, "package"))
            folder.write_bytes("airshed-tasks.zip", _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.path}/airshed-tasks.zip")
            _contexts_with_package.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
