"""Vectorised tokenisation, shingling and hashing of texts, using flat arrays with group bounds."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITESPACE = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()

# Each lookup table maps bytes to classes. A word is a run of bytes with the same non-zero class.
SPLIT_ON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
SPLIT_ON_WHITESPACE_OR_PUNCTUATION = bytes(
    byte > 32 and byte not in _PUNCTUATION for byte in range(256)
)
PUNCTUATION_AS_WORDS = bytes(
    2 if byte in _PUNCTUATION else byte not in _WHITESPACE for byte in range(256)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenised texts. The words of text `i` are `strings[bounds[i] : bounds[i + 1]]`."""

    strings: pa.Array
    bounds: np.ndarray

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split(texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE) -> Words:
    """Split texts into words, on ASCII whitespace by default."""
    data, offsets = raw_bytes(texts)
    byte_classes = translate(data, class_table)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[bounds[:-1]])
    return Words(
        from_bytes(data, bounds).take(word_indices),
        np.searchsorted(bounds[word_indices], offsets),
    )


def tokenise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, discarding whitespace and punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split(pc.utf8_lower(cleaned), SPLIT_ON_WHITESPACE_OR_PUNCTUATION)


def tokenise_with_punctuation(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens, keeping each run of ASCII punctuation as its own token."""
    return split(pc.utf8_lower(texts), PUNCTUATION_AS_WORDS)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the bounds of each string."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    if not len(binary_array) or not data:
        return np.zeros(0, np.uint8), np.zeros(len(binary_array) + 1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array, of strings by default, from bytes and bounds. Inverts `raw_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype or pa.large_string(), len(bounds) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + count - 1`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def reduce_groups(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each group with `ufunc` (sum by default), returning 0 for empty groups."""
    non_empty = np.flatnonzero(np.diff(bounds))
    reduced = ufunc.reduceat(values, bounds[non_empty])
    result = np.zeros(len(bounds) - 1, reduced.dtype)
    result[non_empty] = reduced
    return result


def look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the value for each of `query_keys`, or 0 if it is missing. `keys` must be sorted."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, processing it in 8-byte blocks."""
    data, offsets = raw_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_blocks = (np.diff(offsets) + 7) // 8
    block_starts = np.repeat(offsets[:-1], n_blocks) + 8 * concat_ranges(0, n_blocks)
    remaining = np.repeat(offsets[1:], n_blocks) - block_starts
    blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return reduce_groups(
        mix64(blocks + remaining.astype(np.uint64) * _HASH_MULTIPLIER),
        counts_to_bounds(n_blocks),
    )


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word, ignoring text boundaries."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    combined = word_hashes
    for offset in range(1, width):
        combined = (
            combined * _HASH_MULTIPLIER + padded[offset : offset + len(word_hashes)]
        )
    return mix64(combined)


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and their bounds per text.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    word_hashes = hash_strings(words.strings)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    result = hash_windows(word_hashes, width)[
        concat_ranges(words.bounds[:-1], shingle_counts)
    ]
    bounds = counts_to_bounds(shingle_counts)
    for text_index in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        text_word_hashes = word_hashes[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ]
        result[bounds[text_index]] = hash_windows(text_word_hashes, width)[0]
    return result, bounds
