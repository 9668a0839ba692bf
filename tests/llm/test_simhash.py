import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from airshed.llm import ball_hashing, simhash
from airshed.sources.tables import create_small_table
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 4]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_brute_force(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


@pytest.mark.parametrize(
    "radius, cell_variants", [(4, 2**21), (3, 2**21), (0, 9), (2, 70), (2, 1)]
)
def test_ball_hashing_components_match_brute_force(spark, radius, cell_variants):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    distinct = sorted(set(fingerprints))
    fingerprints_df = create_small_table(
        spark, "fingerprint long", [(f - (f >> 63 << 64),) for f in distinct]
    )
    edges = ball_hashing.find_hamming_edges(
        fingerprints_df, radius, cell_variants
    ).collect()
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert find_connected_components(distinct, unsigned_edges) == cluster_brute_force(
        distinct, radius
    )


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case rows and a chain of near-duplicates, with fingerprints and group IDs."""
    rows = [*EDGE_CASE_ROWS, (1, "ONE"), (2, "É a"), (3, "é a")]
    words = prose(1, 1500).split()
    for doc_id in range(60, 20, -1):
        words[doc_id * 20] = "changed"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = cluster_brute_force(set(fingerprints), 4)
    assert any((a ^ b).bit_count() > 4 for a in components for b in components[a])
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    group_ids = [
        min(
            (n for n, other_fp in docs_with_ids if other_fp in components[fp]),
            default=None,
        )
        for fp in fingerprints
    ]
    return rows, fingerprints, group_ids


def test_groups_match_brute_force(spark, corpus):
    result_df = simhash.find_near_duplicate_groups(
        add_conflicting_columns(create_documents_df(spark, corpus[0]))
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id) for (doc_id, _), fp, group_id in zip(*corpus)
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, group_ids = corpus
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        [*set(group_ids), 1008]
    )


def test_empty_input_has_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )
