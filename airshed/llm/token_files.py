"""Read and write bit-packed token ids: one shard per range of document ids, plus a manifest."""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from airshed.llm import task_files, tasks, tokens
from airshed.llm.token_shards import ShardReader, ShardWriter
from airshed.operators.relational import join_lookup
from airshed.sources.files import Folder

_MANIFEST_SCHEMA = (
    "shard int, file string, first_doc_id long, n_documents long, n_tokens long"
)
_PARTS_SCHEMA = "start long, stop long, first long, ids binary"
_IDS_PER_READ = 2**18

# Consecutive token positions per stripe. The stripe is the join key between ranges and shards.
STRIPE_IDS = 2**22


def write(
    documents: DataFrame,
    path: str,
    eos_id: int = 2,
    vocabulary_path: str | None = None,
    block_ids: int = 16384,
) -> None:
    """Tokenise documents, append `eos_id` to each, and write the ids in ascending `doc_id` order.

    Ids use the smallest bit width that fits the vocabulary and `eos_id`. A null or empty text is
    encoded as `eos_id` alone. Every row is written: null `doc_id`s sort first, and ties are broken
    by text hash. The manifest is committed last, so its presence marks the output as complete.
    """
    spark = documents.sparkSession
    folder = task_files.create_output_dir(spark, path)
    vocabulary = tokens.broadcast_vocabulary(spark, vocabulary_path)
    bits = max(tokens.encoder(vocabulary.value).largest_id, eos_id, 1).bit_length()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:06d}.bin"
        with task_files.create(folder, file_name) as stream:
            writer = ShardWriter(stream, bits, block_ids)
            for encoded in tokens.encode_batches(
                chain([first_batch], batches), vocabulary.value, eos_id
            ):
                writer.add(*encoded)
            n_documents, n_tokens = writer.finish()
        yield [
            [shard_id],
            [file_name],
            first_batch["doc_id"][:1],
            [n_documents],
            [n_tokens],
        ]

    hashed_df = tokens.select_ids_and_texts(documents).withColumn(
        "text_hash", xxhash64("text")
    )
    sort_keys = ["doc_id", "text_hash"]
    sorted_df = hashed_df.repartitionByRange(*sort_keys).sortWithinPartitions(sort_keys)
    tasks.map_partitions(sorted_df, write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard, with its token offset in the corpus as `start`."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # This unpartitioned window runs in a single task, but there is only one row per write task.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", cumulative_tokens - col("n_tokens"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read tokenised documents: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`."""
    folder = Folder(spark, path).path

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(f"{folder}/{entry['file']}") as file:
                yield from _read_shard_documents(ShardReader(file), entry["start"])

    shards = read_manifest(spark, folder).select("file", "start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return tasks.map_partitions(
        shards.repartition(max(shards.count(), 1)), read_shards, schema
    )


def read_ranges(
    ranges: DataFrame, path: str, stripe_ids: int = STRIPE_IDS
) -> DataFrame:
    """Add an `ids` column with the token ids in each row's corpus range `[start, stop)`.

    Only the blocks containing those ids are read, so a trainer can sample windows in any order.
    A range may span documents and shards. Ranges are clipped to the corpus, and a null or reversed
    range gets empty `ids`. Duplicate ranges are read once, but all input rows are preserved.
    """
    spark = ranges.sparkSession
    folder = Folder(spark, path).path

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_parts in groupby(parts, itemgetter("file")):
            with task_files.open_file(f"{folder}/{file_name}") as file:
                yield from _read_parts(ShardReader(file), file_parts)

    join_keys = ["start", "stop"]
    df = ranges.select(
        struct("*").alias("row"), *(col(key).cast("long") for key in join_keys)
    )
    parts = _split_ranges(
        df.select(join_keys).distinct(), read_manifest(spark, folder), stripe_ids
    )
    partitioned = parts.repartitionByRange(tasks.task_count(spark), "first", *join_keys)
    fetched = tasks.map_partitions(
        partitioned.sortWithinPartitions("first"), read_parts, _PARTS_SCHEMA
    )
    sorted_parts = array_sort(collect_list(struct("first", "ids")))["ids"]
    merged_ids = aggregate(sorted_parts, lit(b""), lambda acc, x: concat(acc, x)).alias(
        "ids"
    )
    joined = join_lookup(
        df, fetched.groupBy(join_keys).agg(merged_ids).hint("merge"), join_keys, "left"
    )
    row = col("row").withField("ids", coalesce("ids", lit(b"")))
    return joined.select(row.alias("row")).select("row.*")


def _split_ranges(ranges: DataFrame, shards: DataFrame, stripe_ids: int) -> DataFrame:
    """Split ranges at shard and stripe boundaries into parts covering `[first, after)`."""

    def explode_stripes(first: Column, stop: Column) -> Column:
        bounds = (
            call_function("div", offset, lit(stripe_ids))
            for offset in (first, stop - 1)
        )
        return explode(when(first < stop, sequence(*bounds))).alias("stripe")

    start = col("start")
    total = shards.agg(F.sum("n_tokens")).first()[0] or 0
    limit = start + col("n_tokens")
    shard_stripes = shards.select(
        "file", start.alias("base"), limit.alias("limit"), explode_stripes(start, limit)
    )
    range_stripes = ranges.select(
        "*", explode_stripes(greatest(start, lit(0)), least("stop", lit(total)))
    )
    stripe_start = col("stripe") * stripe_ids
    first = greatest(start, "base", stripe_start)
    after = least("stop", "limit", stripe_start + stripe_ids)
    joined = range_stripes.filter("start < stop").join(
        shard_stripes.hint("merge"), "stripe"
    )
    return joined.filter(first < after).withColumns({"first": first, "after": after})


def _read_parts(shard: ShardReader, parts: Iterator[dict]) -> Iterator[list]:
    """Yield the token ids for range parts within one shard, in batches of bounded size."""
    rows, n_tokens = [], 0
    for part in parts:
        ids = shard.read(part["first"] - part["base"], part["after"] - part["base"])
        rows.append(
            (part["start"], part["stop"], part["first"], ids.astype("<u4").tobytes())
        )
        n_tokens += len(ids)
        if n_tokens >= _IDS_PER_READ:
            yield list(zip(*rows))
            rows, n_tokens = [], 0
    if rows:
        yield list(zip(*rows))


def _read_shard_documents(shard: ShardReader, shard_offset: int) -> Iterator[list]:
    batch_starts = np.flatnonzero(
        np.diff(shard.bounds[:-1] // _IDS_PER_READ, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
        bounds = shard.bounds[start : stop + 1]
        ids = tokens.as_binary(shard.read(bounds[0], bounds[-1]), bounds - bounds[0])
        yield [
            shard.doc_ids[start:stop],
            shard_offset + bounds[:-1],
            np.diff(bounds),
            ids,
        ]
