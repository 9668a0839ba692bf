"""Pack tokenised documents into training sequences using exact-fit, then best-fit bin packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from airshed.llm import packing_plan, tasks, tokens, words
from airshed.llm.ranking import with_global_rank

CAPACITY = 2048


def split_into_chunks(
    documents: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenise documents, append `eos_id` to each, and split those longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids`. Only a document's first chunk can be shorter than `capacity`. Null or empty
    text yields one chunk containing only `eos_id`. Each row is treated as a separate document, even
    if its id is null or duplicated.
    """
    vocabulary = tokens.broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for doc_ids, token_ids, bounds in tokens.encode_batches(
            batches, vocabulary.value, eos_id
        ):
            doc_lengths = np.diff(bounds)
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = words.concat_ranges(0, chunk_counts)
            stop = (
                doc_lengths[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(stop, capacity)
            token_bytes = tokens.as_binary(token_ids, words.counts_to_bounds(length))
            yield [doc_ids.take(doc_idx), chunk_idx, stop - length, length, token_bytes]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return tasks.map_partitions(
        tokens.select_ids_and_texts(documents), chunk_partition, schema
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence.

    A single packing plan is built from the table's length histogram, which has at most `capacity`
    rows. Chunks of each length are then assigned to slots in `doc_id`, `piece` order. Duplicate
    rows each get their own slot. Raises `ValueError` if a `length` is outside 1 to `capacity`.
    """
    ranked_df = with_global_rank(chunks, col("length"), col("doc_id"), col("piece"))
    length = col("row.length")
    counts = np.zeros(capacity + 1, np.int64)
    length_bucket = when(length.between(1, capacity), length).otherwise(0)
    for size, count in ranked_df.groupBy(length_bucket).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces do not have 1 to {capacity} tokens")
    broadcast_plan = chunks.sparkSession.sparkContext.broadcast(
        _slot_runs(packing_plan.plan_packing(counts))
    )

    def assign_slots(ranks: pa.Array) -> pa.Array:
        start_ranks, runs = broadcast_plan.value
        rank = ranks.to_numpy()
        run_idx = np.searchsorted(start_ranks, rank, "right") - 1
        size, first_sequence, first_offset, copies, _ = runs[run_idx].T
        sequence_idx, slot_idx = np.divmod(rank - start_ranks[run_idx], copies)
        columns = [first_sequence + sequence_idx, first_offset + slot_idx * size]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    slot = tasks.map_column(assign_slots, "sequence_id long, offset long", col("rank"))
    packed_row = col("row").withField("sequence_id", slot["sequence_id"])
    return ranked_df.select(
        packed_row.withField("offset", slot["offset"]).alias("row")
    ).select("row.*")


def sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `lengths`."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _slot_runs(patterns: list[packing_plan.Pattern]) -> tuple[np.ndarray, np.ndarray]:
    """Return `(start_ranks, runs)` for the plan's runs of equal-length slots, sorted by length."""
    runs, first_sequence = [], 0
    for parts, num_sequences in patterns:
        offset = 0
        for length, copies in parts:
            runs.append(
                (length, first_sequence, offset, copies, copies * num_sequences)
            )
            offset += length * copies
        first_sequence += num_sequences
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return words.counts_to_bounds(table[:, -1]), table
