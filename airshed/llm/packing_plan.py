"""Build a bin-packing plan for training sequences from a histogram of chunk lengths.

Running time and plan size depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout of `parts`, as (length, copies) pairs, and the number of `sequences` that use it."""

    parts: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(counts: np.ndarray) -> list[Pattern]:
    """Pack `counts[length]` chunks of each length into sequences of `len(counts) - 1` tokens.

    Exact fit runs first, and best fit packs the remainder. The last exact-fit patterns can consume
    short chunks that would have filled the space left by long ones, so a growing number of these
    patterns is repacked with the remainder. A repacking is used only if it needs fewer sequences.
    """
    exact_patterns = pack_exact_fit(counts)
    lower_bound = -(-int(counts @ np.arange(len(counts))) // (len(counts) - 1))
    plans, num_repacked = [], 0
    while True:
        fixed_patterns = exact_patterns[: len(exact_patterns) - num_repacked]
        remaining_counts = counts.copy()
        for parts, num_sequences in fixed_patterns:
            for length, copies in parts:
                remaining_counts[length] -= copies * num_sequences
        plans.append(fixed_patterns + pack_best_fit(remaining_counts))
        if sequence_count(plans[-1]) == lower_bound or not fixed_patterns:
            return min(plans, key=sequence_count)
        num_repacked = min(2 * num_repacked + 1, len(exact_patterns))


def sequence_count(patterns: list[Pattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.sequences for pattern in patterns)


def pack_exact_fit(counts: np.ndarray) -> list[Pattern]:
    """Combine each chunk, longest first, with up to three others to fill a sequence exactly.

    Each combination is used as often as the counts allow. Chunks with no exact fit are skipped.
    """
    capacity = len(counts) - 1
    index = _SubsetSumIndex(counts)
    patterns = []
    for length in range(capacity, 0, -1):
        while index.counts[length]:
            for complement in index.complements(capacity - length):
                if pattern := index.take((length, *complement)):
                    patterns.append(pattern)
                    break
            else:
                index.take((length,))
    return patterns


def pack_best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack chunks by best-fit decreasing, opening a new sequence when no existing one has room."""
    capacity = len(counts) - 1
    bins = [(capacity, Pattern((), int(counts.sum())))]
    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            free_space, (parts, num_sequences) = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    Pattern((*parts, (length, copies)), num_used),
                ),
            )
            if num_used < num_sequences:
                insort(bins, (free_space, Pattern(parts, num_sequences - num_used)))
            remaining -= num_used * copies
    return [pattern for _, pattern in bins if pattern.parts]


class _SubsetSumIndex:
    """Index of unassigned chunks by the sums of one, two and three chunk lengths.

    Sums are small, so each index is a direct-address table. Each entry holds the number of ordered
    tuples of available lengths with that sum.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._singles = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: len(counts)]
        self._triples = np.convolve(self._pairs, self._singles)[: len(counts)]

    def complements(self, target: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of available lengths that sum to `target`.

        Combinations with fewer chunks come first, then those with more balanced lengths. This
        order conserves short chunks, which are the only ones that can fill small gaps.
        """
        if target == 0:
            yield ()
        if self._singles[target]:
            yield (target,)
        yield from self._pairs_for(target, 1)
        if self._triples[target]:
            candidates = np.arange(target // 3, 0, -1)
            for length in candidates[
                self._singles[candidates] * self._pairs[target - candidates] > 0
            ]:
                yield from (
                    (*pair, int(length))
                    for pair in self._pairs_for(target - length, length)
                )

    def take(self, lengths: tuple[int, ...]) -> Pattern | None:
        """Consume this combination as many times as possible; return None if it is unavailable."""
        parts = tuple(Counter(lengths).items())
        num_sequences = min(
            int(self.counts[length]) // copies for length, copies in parts
        )
        if not num_sequences:
            return None
        for length, copies in parts:
            self.counts[length] -= num_sequences * copies
            if not self.counts[length]:
                self._unlist(length)
        return Pattern(parts, num_sequences)

    def _pairs_for(self, target: int, min_length: int) -> Iterator[tuple[int, int]]:
        if self._pairs[target]:
            candidates = np.arange(target // 2, min_length - 1, -1)
            for length in candidates[
                self._singles[candidates] * self._singles[target - candidates] > 0
            ]:
                yield int(target - length), int(length)

    def _unlist(self, length: int) -> None:
        """Remove all combinations containing `length` from the index, using the binomial theorem."""

        def shift_right(values: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), values[:-length]])

        one_hot = np.zeros_like(self._singles)
        one_hot[length] = 1
        self._triples -= shift_right(
            3 * self._pairs - shift_right(3 * self._singles - one_hot)
        )
        self._pairs -= shift_right(2 * self._singles - one_hot)
        self._singles -= one_hot
