import math
import random
from collections import Counter

import numpy as np
import pytest

from airshed.llm import decontamination, queries, tables
from airshed.llm.benchmark_index import HammingIndex, window_fingerprints
from airshed.llm.simhash import bitwise_majority
from airshed.sources.tables import create_small_table
from airshed.sources.workspace import materialize
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [prose(seed, size) for seed, size in enumerate([12, 30, 104, 300])]


def create_benchmark_df(spark, rows):
    return create_small_table(spark, "item_id long, text string", rows)


def matches(spark, texts, items, **options):
    docs_df = create_documents_df(spark, enumerate(texts))
    matches_df = decontamination.find_benchmark_items(
        docs_df, create_benchmark_df(spark, items), **options
    )
    rows = sorted(matches_df.collect())
    return [
        [(m.item_id, m.first_word, round(m.similarity, 9)) for m in r.matches]
        for r in rows
    ]


@pytest.mark.parametrize("longest", [1, 2, 5, 6, 7, 61, 62, 64])
def test_sliding_fingerprints_match_per_window_simhash(longest):
    hashes = np.random.default_rng(0).integers(0, 2**62, 80, np.uint64) | np.uint64(1)
    for size, fingerprints in enumerate(window_fingerprints(hashes, 10, longest), 1):
        assert fingerprints.tolist() == [
            bitwise_majority(hashes[start : start + size]) for start in range(10)
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_fingerprints = rng.integers(0, 2**64, 40, np.uint64)
    flip_masks = [
        sum(1 << int(b) for b in rng.permutation(64)[: n % 17]) for n in range(2000)
    ]
    query_fingerprints = rng.choice(indexed_fingerprints, 2000) ^ np.array(
        flip_masks, np.uint64
    )
    distances = np.bitwise_count(query_fingerprints[:, None] ^ indexed_fingerprints)
    expected = {
        (*pair, distances[tuple(pair)]) for pair in np.argwhere(distances <= radius)
    }
    assert (
        set(HammingIndex(indexed_fingerprints, radius).search(query_fingerprints))
        == expected
    )


@pytest.mark.parametrize("index_bytes", [2**26, 150_000])
def test_finds_items_regardless_of_position_and_formatting(spark, index_bytes):
    edited = BENCHMARK_ITEMS[2].split()
    edited[50] = "changed"
    cases = [
        (f"{prose(10, 20_000)} {BENCHMARK_ITEMS[0]}", [(0, 20_000, 1)]),
        (
            f"{BENCHMARK_ITEMS[3]}\n{prose(11, 9)} {BENCHMARK_ITEMS[1]}",
            [(1, 309, 1), (3, 0, 1)],
        ),
        ("“" + BENCHMARK_ITEMS[1].upper().replace(" ", ",\n") + "”", [(1, 0, 1)]),
        (" ".join(edited), [(2, 0, round(95 / 105, 9))]),
        (" ".join(BENCHMARK_ITEMS[3].split()[:-4]), [(3, 0, round(292 / 296, 9))]),
        (" ".join(BENCHMARK_ITEMS[1].split()[:15]), []),
        (" ".join(BENCHMARK_ITEMS[1].split()[15:]), []),
        (" ".join(reversed(BENCHMARK_ITEMS[2].split())), []),
        ("Yes indeed!", [(None, 0, 1)]),
        (f"yes indeed {prose(12, 50)}", []),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (None, "yes indeed"),
        (8, None),
        (9, "..."),
    ]
    texts, expected = zip(*cases)
    assert matches(spark, texts, items, index_bytes=index_bytes) == list(expected)


def best_similarity(item, text):
    """Compute the maximum Jaccard similarity over all item-sized windows by brute force."""
    item_shingles, text_shingles = (
        list(zip(*(words[n:] for n in range(5)))) for words in (item, text)
    )
    windows = (
        set(text_shingles[n : n + len(item_shingles)])
        for n in range(len(text_shingles) - len(item_shingles) + 1)
    )
    return max(
        len(window & set(item_shingles)) / len(window | set(item_shingles))
        for window in windows
    )


def test_recall_on_edited_items_is_at_least_90_percent(spark):
    rng, items, texts = random.Random(0), [], []
    for seed in range(600):
        item = prose(seed, rng.randint(15, 80)).split()
        position, (removed, added) = rng.randrange(len(item)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited = [*item[:position], *["changed"] * added, *item[position + removed :]]
        items.append(item)
        texts.append(
            [*prose(1000 + seed, 9).split(), *edited, *prose(2000 + seed, 9).split()]
        )
    expected_ids = {
        n for n, pair in enumerate(zip(items, texts)) if best_similarity(*pair) >= 0.8
    }
    result = matches(spark, map(" ".join, texts), enumerate(map(" ".join, items)))
    matched_ids = {n for n, doc_matches in enumerate(result) if doc_matches}
    assert matched_ids <= expected_ids
    assert len(matched_ids) >= 0.9 * len(expected_ids) > 200


@pytest.mark.parametrize("options", [{}, {"radius": 0}])
def test_finds_all_edited_items_meeting_similarity_threshold(spark, options):
    # The items and their edited copies are synthetic.
    rng, items, texts = random.Random(1), [], []
    for seed in range(300):
        item = prose(seed, rng.randint(15, 80)).split()
        position, (removed, added) = rng.randrange(len(item)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited = [*item[:position], *["changed"] * added, *item[position + removed :]]
        items.append(item)
        texts.append(
            [*prose(1000 + seed, 9).split(), *edited, *prose(2000 + seed, 9).split()]
        )
    similarities = map(best_similarity, items, texts)
    expected = [
        [(n, round(value, 9))] if value >= 0.8 else []
        for n, value in enumerate(similarities)
    ]
    result = matches(
        spark, map(" ".join, texts), enumerate(map(" ".join, items)), **options
    )
    assert [
        [(item_id, value) for item_id, _, value in doc_matches]
        for doc_matches in result
    ] == expected


def test_finds_truncated_items_exactly_at_similarity_threshold(spark):
    items = [prose(seed, 24) for seed in range(100)]
    texts = [" ".join(item.split()[n % 5 :][:20]) for n, item in enumerate(items)]
    assert matches(spark, texts, enumerate(items)) == [
        [(n, 0, 0.8)] for n in range(100)
    ]


def test_downweights_shingles_shared_across_items(spark):
    items = [(1, "a b c d e f g"), (2, "a b c d e f h")]
    shared_weight = 2 / (1 + math.log(2))
    similarity = round(shared_weight / (shared_weight + 2), 9)
    result = matches(spark, ["a b c d e f i"], items, min_similarity=0.1, radius=64)
    assert result == [[(1, 0, similarity), (2, 0, similarity)]]


def test_drops_only_contaminated_rows(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (None, BENCHMARK_ITEMS[0]), (1008, BENCHMARK_ITEMS[1])],
        )
    )
    clean_df = decontamination.drop_contaminated(
        docs_df,
        add_conflicting_columns(create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))),
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in records(clean_df)
    ) == Counter(EDGE_CASE_ROWS)


def test_multi_block_benchmark_materializes_only_matches(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0]),
        (7, " ".join(BENCHMARK_ITEMS)),
        (7, " ".join(BENCHMARK_ITEMS)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    benchmark_df = create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    matches_df = decontamination.find_benchmark_items(
        docs_df, benchmark_df, index_bytes=1
    )
    assert matches_df.columns == docs_df.columns
    actual = Counter(
        (r.doc_id, *(m.item_id for m in r.matches)) for r in matches_df.collect()
    )
    clean_rows = [(doc_id,) for doc_id, _ in EDGE_CASE_ROWS]
    assert actual == Counter([*clean_rows, (None, 0), (7, 0, 1, 2, 3), (7, 0, 1, 2, 3)])
    assert [df.count() for df in materialized_dfs] == [3, 2, 2]
    assert all("text" not in df.columns for df in materialized_dfs)


def test_empty_input_returns_no_matches(spark):
    assert matches(spark, [BENCHMARK_ITEMS[0]], []) == [[]]
    assert matches(spark, [], enumerate(BENCHMARK_ITEMS)) == []


def test_sample_corpus_results_match_substring_search(spark, sample_dir):
    items = tables.read(spark, sample_dir, "benchmark").collect()
    expected = {
        row.doc_id: sorted(item.item_id for item in items if item.text in row.text)
        for row in tables.read(spark, sample_dir, "documents").collect()
    }
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    exact_matches = {
        row.doc_id: row.item_ids if row.similarity == 1 else [] for row in result
    }
    assert exact_matches == expected
    assert any(expected.values())
