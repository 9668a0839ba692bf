"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa

from airshed.llm import words

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight words that occurs more than once",
    "n_lines": "lines with a word",
    "n_stutters": "words that equal the word before",
    "n_capitals": "letters A to Z",
    "n_marks": "ASCII punctuation characters",
}

_WINDOW_WORDS = 8


def _table(chars: str) -> bytes:
    return bytes(chr(byte) in chars for byte in range(256))


_BYTE_COUNT_TABLES = {
    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a code point.
    "word_chars": bytes(
        words.SPLIT_ON_WHITESPACE[byte] and byte >> 6 != 0b10 for byte in range(256)
    ),
    "n_symbols": _table("#*$%&|<>"),
    "n_capitals": _table(string.ascii_uppercase),
    "n_marks": _table(string.punctuation),
}


def count(texts: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` for each text."""
    data, offsets = words.raw_bytes(texts)
    counts = {}
    for name, table in _BYTE_COUNT_TABLES.items():
        positions = np.flatnonzero(words.translate(data, table).view(bool))
        counts[name] = np.diff(np.searchsorted(positions, offsets))

    tokenised = words.split(texts)
    hashes = words.hash_strings(tokenised.strings)
    text_idx = words.group_indices(tokenised.bounds)
    adjacent_repeats = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    counts["n_words"] = np.diff(tokenised.bounds)
    counts["n_stutters"] = np.bincount(adjacent_repeats, minlength=len(texts))
    counts["n_repeat_words"] = _count_repeated_words(hashes, text_idx, tokenised.bounds)

    encoded_texts = texts.cast(pa.binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    counts["n_lines"] = [len(lines) for lines in lines_per_text]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in lines_per_text]
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_repeated_words(
    hashes: np.ndarray, text_idx: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count words in repeated n-grams per text, comparing 64-bit hashes salted by text index."""
    starts = words.concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - _WINDOW_WORDS + 1, 0)
    )
    ngram_hashes = words.hash_windows(hashes, _WINDOW_WORDS)[starts] + text_idx[
        starts
    ].astype(np.uint64)
    order = np.argsort(ngram_hashes)
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
    repeated_starts = starts[is_repeated]
    nonoverlapping_counts = np.minimum(
        np.diff(repeated_starts, append=len(hashes)), _WINDOW_WORDS
    )
    return words.reduce_groups(
        nonoverlapping_counts, np.searchsorted(repeated_starts, bounds)
    )
