from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airshed.llm import packing, packing_plan
from airshed.llm.ranking import with_global_rank
from airshed.sources.tables import create_small_table
from tests.helpers import records, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    get_reference_token_ids,
    add_conflicting_columns,
)


def build_length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def expand_patterns(patterns):
    return sorted(
        [length for length, count in length_counts for _ in range(count)]
        for length_counts, num_sequences in patterns
        for _ in range(num_sequences)
    )


def count_bins_naive_best_fit(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [free for free in free_capacities if free >= length]:
            free_capacities[free_capacities.index(min(candidates))] -= length
        else:
            free_capacities.append(capacity - length)
    return len(free_capacities)


def test_exact_fit_fills_remaining_capacity_with_up_to_three_chunks():
    counts = build_length_histogram([100, 90, 10, 70, 17, 13, 60, 21, 11, 8, 55], 100)
    expected = [[60, 21, 11, 8], [70, 17, 13], [90, 10], [100]]
    assert expand_patterns(packing_plan.pack_exact_fit(counts)) == expected


def test_exact_fit_does_not_reuse_chunks():
    assert packing_plan.pack_exact_fit(build_length_histogram([50, 40, 30], 100)) == []


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = build_length_histogram([40, 30, 30], 100) * 6 * 10**11
    assert packing_plan.sequence_count(packing_plan.plan_packing(counts)) == 6 * 10**11
    assert packing_plan.sequence_count(packing_plan.pack_best_fit(counts)) == 7 * 10**11


@pytest.mark.parametrize("seed", range(30))
def test_plan_includes_all_chunks_and_is_no_worse_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 200))
    lengths = rng.integers(
        1 + seed % 3 * capacity // 5, capacity + 1, seed * 7
    ).tolist()
    counts = build_length_histogram(np.array(lengths, int), capacity)
    expected = sorted(lengths)
    sequences = expand_patterns(packing_plan.plan_packing(counts))
    assert sorted(length for sequence in sequences for length in sequence) == expected
    assert all(sum(sequence) <= capacity for sequence in sequences)
    best_fit_count = packing_plan.sequence_count(packing_plan.pack_best_fit(counts))
    assert (
        len(sequences) <= best_fit_count == count_bins_naive_best_fit(lengths, capacity)
    )


def test_ranks_are_contiguous_when_ties_span_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id, 7) AS rank")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = sorted(
            (row.rank, row.row.rank)
            for row in with_global_rank(df, col("rank")).collect()
        )
    assert result == list(
        enumerate(sorted(n if n % 3 == 0 else 7 for n in range(3000)))
    )


def test_packed_sequences_preserve_all_token_ids(spark):
    capacity = 256
    rows = [*EDGE_CASE_ROWS, (0, " a" * 255), (1, " a" * 256), (2, " a" * 511)]
    rows += [(n, prose(n, n)) for n in range(3, 120)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*get_reference_token_ids(text), 0]
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, chunk_index, start, tuple(token_ids[start:stop])] += 1

    chunks_df = packing.split_into_chunks(
        add_conflicting_columns(create_documents_df(spark, rows)), capacity
    )
    packed_df = packing.pack(chunks_df.withColumn("offset", lit("clash")), capacity)
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in records(packing.sequences(packed_df))
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(records(packed_df), key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
        token_ids = tokens_by_sequence[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
        actual[row["doc_id"], row["piece"], row["start"], tuple(token_ids)] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) == capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / capacity + 3


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.pack(
            packing.split_into_chunks(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_small_table(
        spark, "doc_id long, piece int, length long", [(1, 0, 9), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(chunks_df, 8)
