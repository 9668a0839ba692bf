"""Dense features for the toxicity classifier, computed from a text's words alone."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm import words

FEATURES = (
    "word_density",
    "word_hits",
    "strongest_word",
    "stem_density",
    "strongest_stem",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're you’re u ur
    du dich dir dein deine euch euer
    tu toi te ton ta tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

_PROXIMITY_WINDOW_WORDS = 4
_STEM_LENGTHS = (4, 5, 6)
_TRIM_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL|\pL[._-]\pL[._-]\pL"


class Lexicon(NamedTuple):
    """The sorted hashes of words and stems that suggest toxicity, with strengths from 0 to 1."""

    terms: np.ndarray
    strengths: np.ndarray


def terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct term hashes: even for words and odd for stems."""
    tokenised = words.split(texts)
    unique_words, codes = tokenised.coded()
    hashes = _hash_words_and_stems(_normalise_words(unique_words))
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    pair_keys = inverse.reshape(hashes.shape)[:, codes] + words.group_indices(
        tokenised.bounds
    ) * len(unique_hashes)
    text_idx, term_idx = np.divmod(
        np.unique(pair_keys, return_counts=True)[0], len(unique_hashes)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, range(len(texts) + 1)), unique_hashes[term_idx]
    )


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text. A text without words gets all zeros."""
    tokenised = words.split(texts)
    unique_words, codes = tokenised.coded()
    normalised = _normalise_words(unique_words)
    word_counts = np.diff(tokenised.bounds)
    word_scores, *prefix_scores = (
        words.look_up(*lexicon, hashes) for hashes in _hash_words_and_stems(normalised)
    )
    word_scores = word_scores[codes]
    stem_scores = np.max(prefix_scores, axis=0)[codes]

    def per_word(values: pa.Array) -> np.ndarray:
        return np.asarray(values)[codes]

    def text_mean(values: np.ndarray) -> np.ndarray:
        return words.reduce_groups(values, tokenised.bounds) / np.maximum(
            word_counts, 1
        )

    def text_max(values: np.ndarray) -> np.ndarray:
        return words.reduce_groups(values, tokenised.bounds, np.maximum)

    is_second_person = per_word(
        pc.is_in(normalised, pa.array(SECOND_PERSON, normalised.type))
    )
    word_lengths = per_word(pc.utf8_length(normalised))
    columns = {
        "word_density": text_mean(word_scores),
        "word_hits": words.reduce_groups(word_scores > 0, tokenised.bounds),
        "strongest_word": text_max(word_scores),
        "stem_density": text_mean(stem_scores),
        "strongest_stem": text_max(stem_scores),
        "second_person_rate": text_mean(is_second_person),
        "second_person_proximity": text_max(
            np.maximum(word_scores, stem_scores)
            * _second_person_proximity(is_second_person, tokenised)
        ),
        "capitals_rate": text_mean(
            per_word(pc.utf8_is_upper(unique_words)) & (word_lengths > 1)
        ),
        "punctuation_rate": text_mean(
            per_word(pc.utf8_length(unique_words)) - word_lengths
        ),
        "exclamation_rate": text_mean(per_word(pc.count_substring(unique_words, "!"))),
        "obfuscation_rate": text_mean(
            per_word(pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN))
        ),
        "log_words": np.log1p(word_counts),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _normalise_words(strings: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(strings, _TRIM_PUNCTUATION))


def _hash_words_and_stems(normalised: pa.Array) -> np.ndarray:
    """Decode leetspeak and hash each word and its stems, returning one column per word."""
    data, offsets = words.raw_bytes(normalised)
    decoded = words.from_bytes(words.translate(data, _LEETSPEAK_TABLE), offsets)
    stems = [
        words.hash_strings(pc.utf8_slice_codeunits(decoded, 0, size)) | 1
        for size in _STEM_LENGTHS
    ]
    return np.array([words.hash_strings(decoded) << 1, *stems]).view(np.int64)


def _second_person_proximity(
    is_second_person: np.ndarray, tokenised: words.Words
) -> np.ndarray:
    """Return each word's inverse distance to a nearby second-person word in the same text, or 0."""
    positions = np.flatnonzero(is_second_person)
    proximity = np.zeros(len(is_second_person))
    text_idx = np.searchsorted(tokenised.bounds, positions, "right") - 1
    for distance in range(_PROXIMITY_WINDOW_WORDS, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            in_bounds = (neighbours >= tokenised.bounds[text_idx]) & (
                neighbours < tokenised.bounds[text_idx + 1]
            )
            proximity[neighbours[in_bounds]] = 1 / distance
    return proximity
