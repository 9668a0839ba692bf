"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within the radius if and only if their Hamming balls of half that radius
intersect. Each fingerprint therefore emits every variant in its ball, and equal variants are grouped.

A ball of radius 2 has 2,081 variants. Variants with the same bit prefix form a *cell* and go to the
same task, so they are shuffled as one row and expanded there. A cell with too many variants, because
the table is large or has many near-duplicates, is split using a longer prefix.
"""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from airshed.llm import tasks, words
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

# Cell prefix lengths in bits, from coarse to fine. A 64-bit prefix identifies a single variant.
_DEPTHS = (12, 20, 28, 44, 64)

MAX_VARIANTS_PER_CELL = 2**21


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_variants: int = MAX_VARIANTS_PER_CELL
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `radius`.

    `fingerprints` must have distinct values in its `fingerprint` column. `max_variants` is the
    per-cell limit that bounds task memory. It does not affect the connected components.
    """
    if not 0 <= radius <= 64:
        raise ValueError("the radius must be 0 to 64 bits")

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in _batch_by_cell(batches, max_variants // 8 + 1):
            yield _link_shared_variants(*rows.T, radius)

    materialized = materialize(fingerprints, "distinct-fingerprints")
    repartitioned = materialized.repartition(
        tasks.task_count(materialized.sparkSession), "fingerprint"
    )
    cells = _assign_cells(repartitioned, (radius + 1) // 2, max_variants)
    sorted_cells = cells.repartition("depth", "cell").sortWithinPartitions(
        "depth", "cell"
    )
    return tasks.map_partitions(
        sorted_cells, find_partition_edges, "one long, other long"
    )


def _assign_cells(fingerprints: DataFrame, flips: int, max_variants: int) -> DataFrame:
    """Emit a row for each cell a fingerprint's ball overlaps, with the remaining flip budget in `spare`."""
    df = fingerprints.selectExpr("0L AS cell", "fingerprint", f"{flips} AS spare")
    assigned_dfs = []
    for parent_depth, depth in pairwise((0, *_DEPTHS)):
        step = depth - parent_depth
        masks = expr(f"array({', '.join(map(str, _flip_masks(step, flips)))})")
        next_bits = shiftrightunsigned("fingerprint", 64 - depth).bitwiseAND(
            2**step - 1
        )
        df = df.withColumn(
            "mask", explode(F.slice(masks, 1, _variant_count(step, flips)))
        ).select(
            lit(depth).alias("depth"),
            shiftleft("cell", step)
            .bitwiseOR(next_bits)
            .bitwiseXOR(col("mask"))
            .alias("cell"),
            "fingerprint",
            (col("spare") - bit_count("mask")).alias("spare"),
        )
        if depth == 64:
            break
        cell_sizes = df.groupBy("cell").agg(
            F.sum(_variant_count(64 - depth, flips)).alias("load")
        )
        oversized_cells = materialize(
            cell_sizes.filter(col("load") > max_variants).drop("load"), "cells"
        )
        if oversized_cells.isEmpty():
            break
        assigned_dfs.append(join_lookup(df, oversized_cells, ["cell"], "left_anti"))
        df = join_lookup(df, oversized_cells, ["cell"], "left_semi")
    return reduce(DataFrame.unionByName, assigned_dfs, df)


def _ball_size(bits: int, flips: int) -> int:
    return sum(comb(bits, count) for count in range(flips + 1))


def _variant_count(bits: int, flips: int) -> Column:
    """Count the variants of `bits` bits reachable with a row's remaining flip budget (`spare`)."""
    return get(
        lit([_ball_size(bits, flip_budget) for flip_budget in range(flips + 1)]),
        "spare",
    )


@cache
def _flip_masks(bits: int, flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `flips` of the lowest `bits` bits, fewest flips first."""
    bit_combinations = (
        positions
        for count in range(flips + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << pos for pos in positions) for positions in bit_combinations],
        np.uint64,
    )


def _batch_by_cell(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[np.ndarray]:
    """Regroup sorted rows into batches of about `target_size` variants without splitting a cell."""
    rows = np.zeros((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([rows, np.column_stack(batch.columns)])
        depth, cell, _, flip_budget = rows.T
        variant_counts = np.zeros(len(rows), np.int64)
        for indices, masks in _group_by_flip_budget(depth, flip_budget):
            variant_counts[indices] = len(masks)
        cell_starts = np.flatnonzero(
            np.r_[True, (depth[1:] != depth[:-1]) | (cell[1:] != cell[:-1])]
        )
        batch_ids = words.counts_to_bounds(variant_counts)[cell_starts] // target_size
        *complete_batches, rows = np.split(
            rows, cell_starts[1:][np.diff(batch_ids) > 0]
        )
        yield from complete_batches
    if len(rows):
        yield rows


def _group_by_flip_budget(
    depth: np.ndarray, flip_budget: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and flip masks for each distinct (depth, flip budget) pair."""
    group_keys = depth * 64 + flip_budget
    for key in np.flatnonzero(np.bincount(group_keys)).tolist():
        yield np.flatnonzero(group_keys == key), _flip_masks(64 - key // 64, key % 64)


def _link_shared_variants(
    depth: np.ndarray,
    cell: np.ndarray,
    fingerprint: np.ndarray,
    flip_budget: np.ndarray,
    radius: int,
) -> list[np.ndarray]:
    """Expand the given cells into variants and link the fingerprints that share a variant.

    Fingerprints sharing a variant are paired only with the one nearest to it. If the variant is the
    midpoint of any two of them, both are within the radius of the nearest, so connectivity is preserved.
    """
    nodes, node_ids = np.unique(fingerprint.astype(np.uint64), return_inverse=True)
    suffix_bits = (64 - depth).astype(np.uint64)
    bases = (cell.astype(np.uint64) << suffix_bits) | (
        nodes[node_ids] & ((np.uint64(1) << suffix_bits) - 1)
    )
    groups = list(_group_by_flip_budget(depth, flip_budget))
    variants = np.concatenate(
        [(bases[indices, None] ^ masks).ravel() for indices, masks in groups]
    )
    node_ids = np.concatenate(
        [
            node_ids[indices].astype(np.int32).repeat(len(masks))
            for indices, masks in groups
        ]
    )

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    collisions = order[np.r_[False, equals_next] | np.r_[equals_next, False]]
    variants, node_ids = variants[collisions], node_ids[collisions]
    _, starts, sizes = np.unique(variants, return_index=True, return_counts=True)
    distances = np.bitwise_count(variants ^ nodes[node_ids]).astype(np.int64)
    nearest = np.minimum.reduceat(distances * len(nodes) + node_ids, starts) % len(
        nodes
    )
    src, dst = np.divmod(
        np.unique(nearest.repeat(sizes) * len(nodes) + node_ids), len(nodes)
    )
    within_radius = np.bitwise_count(nodes[src] ^ nodes[dst]) <= radius

    roots = _find_component_roots(src[within_radius], dst[within_radius], len(nodes))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[roots[non_roots]].astype(np.int64), nodes[non_roots].astype(np.int64)]


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node to the smallest node in its connected component, so one edge per node suffices."""
    roots = np.arange(num_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
