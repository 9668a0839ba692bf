"""Find benchmark items in texts using sliding-window SimHash, a Hamming index and exact verification.

The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (CVPR 2012). Similar windows can fall outside the radius, so those are found by a prefix
filter (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", ICDE 2006).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from airshed.llm import words
from airshed.llm.simhash import bitwise_majority

# Number of windows processed at once, chosen so that their counters fit in the CPU cache.
_TILE_SIZE = 8192

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
# Each of a fingerprint's four blocks looks up one flag byte. This mask keeps only bit i of byte i.
_BLOCK_FLAGS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)[0]

_ANCHOR_MASK = 2**20 - 1
# Tolerance on similarity bounds, so that floating-point rounding cannot drop a match.
_EPSILON = 1e-9


class BenchmarkItem(NamedTuple):
    """A benchmark item with its ordered shingle hashes and their weights."""

    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray


class HammingIndex:
    """Finds all indexed 64-bit fingerprints within a Hamming radius of a query.

    Two fingerprints within the radius differ by at most `radius // 4` bits in at least one of their
    four 16-bit blocks. Each block is therefore indexed under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        )
        variants = fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS, 1) ^ masks
        self._flags = np.zeros(_BLOCK_VALUES, np.uint8)
        for block in range(_NUM_BLOCKS):
            self._flags[variants[:, block]] |= 1 << block
        keys = (
            (variants * _NUM_BLOCKS + np.arange(_NUM_BLOCKS)[:, None])
            .ravel()
            .astype(np.int32)
        )
        self._listed = (np.argsort(keys) // (_NUM_BLOCKS * len(masks))).astype(np.int32)
        self._keys, counts = np.unique(keys, return_counts=True)
        self._bounds = words.counts_to_bounds(counts).astype(np.int32)

    def promising(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of queries with at least one indexed block. Only these can match."""
        return (self._listed_blocks(queries) != 0).nonzero()[0]

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (query index, fingerprint index, Hamming distance) for each match.

        A match is yielded once per matching block, so results may contain duplicates.
        """
        hits = np.flatnonzero(self._listed_blocks(queries).view(np.uint8) != 0)
        keys = (
            queries.view(np.uint16)[hits] * np.int64(_NUM_BLOCKS) + hits % _NUM_BLOCKS
        )
        buckets = np.searchsorted(self._keys, keys.astype(np.int32))
        counts = self._bounds[buckets + 1] - self._bounds[buckets]
        query_indices = np.repeat(hits // _NUM_BLOCKS, counts)
        candidates = self._listed[words.concat_ranges(self._bounds[buckets], counts)]
        distances = np.bitwise_count(
            queries[query_indices] ^ self._fingerprints[candidates]
        )
        matches = np.flatnonzero(distances <= self._radius)
        return zip(
            query_indices[matches].tolist(),
            candidates[matches].tolist(),
            distances[matches].tolist(),
        )

    def _listed_blocks(self, queries: np.ndarray) -> np.ndarray:
        """Return one flag byte per block of each query, nonzero only if the block is indexed."""
        # Unlike NumPy, Arrow accepts 16-bit indices without upcasting them first.
        flags = pc.take(self._flags, queries.view(np.uint16), boundscheck=False)
        return flags.to_numpy().view(np.uint32) & _BLOCK_FLAGS


class AnchorIndex:
    """Prefix filter that finds all windows whose similarity to an item can reach `min_similarity`.

    An item's anchors are its highest-weight shingles, chosen so that the rest account for less than
    `min_similarity` of its total weight. A window without an anchor therefore cannot match,
    provided `min_similarity` is positive.
    """

    def __init__(self, items: list[BenchmarkItem], min_similarity: float):
        self._items = items
        self._least = min_similarity - _EPSILON
        item_anchors = [self._anchors_of(item) for item in items]
        anchors = np.concatenate(item_anchors)
        self._listed = np.repeat(
            np.arange(len(item_anchors)), list(map(len, item_anchors))
        )[np.argsort(anchors)]
        self._anchors, counts = np.unique(anchors, return_counts=True)
        self._counts = counts
        self._bounds = words.counts_to_bounds(counts)
        self._flags = np.zeros(_ANCHOR_MASK + 1, bool)
        self._flags[anchors.view(np.int64) & _ANCHOR_MASK] = True

    def search(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, window start) for each candidate window."""
        positions = np.flatnonzero(self._flags[shingles.view(np.int64) & _ANCHOR_MASK])
        counts = words.look_up(self._anchors, self._counts, shingles[positions])
        offsets = self._bounds[np.searchsorted(self._anchors, shingles[positions])]
        text_indices = np.repeat(
            np.searchsorted(bounds, positions, "right") - 1, counts
        )
        pairs = np.unique(
            text_indices * len(self._items)
            + self._listed[words.concat_ranges(offsets, counts)]
        )
        for pair in pairs.tolist():
            text_idx, item_idx = divmod(pair, len(self._items))
            text_shingles = shingles[bounds[text_idx] : bounds[text_idx + 1]]
            for start in self._starts(self._items[item_idx], text_shingles).tolist():
                yield text_idx, item_idx, start

    def _anchors_of(self, item: BenchmarkItem) -> np.ndarray:
        order = np.argsort(item.weights, kind="stable")
        cumulative_weights = np.cumsum(item.weights[order])
        return np.unique(
            item.shingles[order][
                cumulative_weights >= self._least * cumulative_weights[-1]
            ]
        )

    def _starts(self, item: BenchmarkItem, text_shingles: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows whose similarity upper bound meets the threshold.

        The bound counts every occurrence of an item's shingle as shared, even if the item has fewer.
        """
        order = np.argsort(item.shingles)
        size = min(len(item.shingles), len(text_shingles))
        weights = words.look_up(
            item.shingles[order], item.weights[order], text_shingles
        )
        prefix_sums = np.pad(
            np.cumsum([weights, weights == 0], axis=1), ((0, 0), (1, 0))
        )
        shared_weight, unmatched_count = prefix_sums[:, size:] - prefix_sums[:, :-size]
        return np.flatnonzero(
            shared_weight >= self._least * (item.weights.sum() + unmatched_count)
        )


class BenchmarkIndex:
    """Indexes benchmark items with an anchor index and one Hamming index per item size."""

    def __init__(
        self, items: Iterable[BenchmarkItem], radius: int, min_similarity: float
    ):
        self._items = defaultdict(list)
        self._least = min_similarity
        for item in items:
            self._items[len(item.shingles)].append(item)
        self._indexes = {
            size: HammingIndex(
                np.array([bitwise_majority(item.shingles) for item in group]), radius
            )
            for size, group in sorted(self._items.items())
        }
        self._places = [
            (size, i) for size, group in self._items.items() for i in range(len(group))
        ]
        self._anchors = AnchorIndex(
            [self._items[size][i] for size, i in self._places], min_similarity
        )

    def matches(self, shingles: np.ndarray, bounds: np.ndarray) -> list[list[tuple]]:
        """Return, for each text, the best window for every item that reaches `min_similarity`.

        Each match is (item ID, offset of the window's first shingle, Hamming distance, similarity).
        """
        matches_by_text = [[] for _ in bounds[1:]]
        for (text_idx, size, item_idx), windows in sorted(
            self._candidates(shingles, bounds).items()
        ):
            item = self._items[size][item_idx]
            text_shingles = shingles[bounds[text_idx] : bounds[text_idx + 1]]
            best_match = None
            for distance, start in sorted(windows):
                similarity = weighted_similarity(
                    item, text_shingles[start : start + size]
                )
                if similarity >= self._least and (
                    best_match is None or similarity > best_match[-1]
                ):
                    best_match = (item.item_id, start, distance, similarity)
                if similarity == 1:
                    break
            if best_match:
                matches_by_text[text_idx].append(best_match)
        return matches_by_text

    def _candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> dict[tuple, set]:
        """Map (text index, item size, item index) to the (distance, start) of Hamming and anchor hits."""
        candidates = defaultdict(set)
        text_indices = words.group_indices(bounds)
        counts = np.diff(bounds)
        for size, starts, fingerprints in self._promising_windows(
            shingles, int(counts.max())
        ):
            for query_idx, item_idx, distance in self._indexes[size].search(
                fingerprints
            ):
                text_idx = text_indices[starts[query_idx]]
                if starts[query_idx] + size <= bounds[text_idx + 1]:
                    candidates[text_idx, size, item_idx].add(
                        (distance, int(starts[query_idx] - bounds[text_idx]))
                    )

        # A text shorter than an item is treated as a single window.
        short_texts = np.flatnonzero((counts > 0) & (counts < max(self._indexes)))
        text_fingerprints = np.array(
            [bitwise_majority(shingles[bounds[i] : bounds[i + 1]]) for i in short_texts]
        )
        for size, index in self._indexes.items():
            if len(shorter_indices := np.flatnonzero(counts[short_texts] < size)):
                for query_idx, item_idx, distance in index.search(
                    text_fingerprints[shorter_indices]
                ):
                    candidates[
                        short_texts[shorter_indices[query_idx]], size, item_idx
                    ].add((distance, 0))

        for text_idx, flat_idx, start in self._anchors.search(shingles, bounds):
            size, item_idx = self._places[flat_idx]
            window = shingles[bounds[text_idx] : bounds[text_idx + 1]][
                start : start + size
            ]
            diff_bits = bitwise_majority(window) ^ bitwise_majority(
                self._items[size][item_idx].shingles
            )
            candidates[text_idx, size, item_idx].add(
                (int(diff_bits).bit_count(), start)
            )
        return candidates

    def _promising_windows(
        self, shingles: np.ndarray, max_text_size: int
    ) -> Iterator[tuple]:
        """Yield (size, starts, fingerprints) batches of windows that pass the Hamming index prefilter."""
        max_size = max(
            (size for size in self._indexes if size <= max_text_size), default=0
        )
        padded = np.pad(shingles, (0, max_size))
        buffers = defaultdict(list)
        for tile_start in range(0, len(shingles), _TILE_SIZE):
            num_windows = min(_TILE_SIZE, len(shingles) - tile_start)
            for size, fingerprints in enumerate(
                window_fingerprints(padded[tile_start:], num_windows, max_size), 1
            ):
                if size not in self._indexes:
                    continue
                positions = self._indexes[size].promising(fingerprints)
                buffers[size].append((tile_start + positions, fingerprints[positions]))
                is_last_tile = tile_start + num_windows == len(shingles)
                if (
                    is_last_tile
                    or sum(len(starts) for starts, _ in buffers[size]) >= _TILE_SIZE
                ):
                    yield size, *map(np.concatenate, zip(*buffers.pop(size)))


def weighted_similarity(item: BenchmarkItem, window: np.ndarray) -> float:
    """Compute the weighted Jaccard similarity of two shingle multisets.

    Shingles that are not in the item have weight 1.
    """
    weights = dict(zip(item.shingles.tolist(), item.weights.tolist()))
    item_counts = Counter(item.shingles.tolist())
    window_counts = Counter(window.tolist())
    overlap = sum(
        weights[shingle] * count
        for shingle, count in (item_counts & window_counts).items()
    )
    return overlap / sum(
        weights.get(shingle, 1) * count
        for shingle, count in (item_counts | window_counts).items()
    )


def window_fingerprints(
    hashes: np.ndarray, num_windows: int, max_size: int
) -> Iterator[np.ndarray]:
    """Yield the SimHashes of the first `num_windows` windows for each size from 1 to `max_size`.

    A window's 64 vote counters are bit-sliced: bit plane j holds bit j of every counter, so one
    operation updates all 64. A counter is incremented for a set bit at odd sizes and decremented
    for a clear bit at even sizes, which keeps its top bit equal to the majority. Arrays are reused
    between sizes.
    """
    num_planes = (max_size + 2).bit_length()
    *lower_planes, top_plane = np.full((num_planes, num_windows), 2**64 - 1, np.uint64)
    top_plane[:] = 0
    carry_buffers = np.empty((2, num_windows), np.uint64)
    inverted = ~hashes[: num_windows + max_size]
    for step in range(max_size):
        carry = (inverted if step % 2 else hashes)[step : step + num_windows]
        for plane, next_carry in zip(lower_planes, cycle(carry_buffers)):
            if step % 2:
                plane ^= carry
                np.bitwise_and(plane, carry, out=next_carry)
            else:
                np.bitwise_and(plane, carry, out=next_carry)
                plane ^= carry
            carry = next_carry
        top_plane ^= carry
        yield top_plane
