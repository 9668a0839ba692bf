import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import tasks, tokens, words
from tests.llm.corpora import EDGE_CASE_ROWS, prose, get_reference_token_ids, tokenizer

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00aB1.'<é  　\u0085漢🙂",
    "'s",
    " the",
    "<|endoftext|>",
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join)
TEXT_BATCH_STRATEGY = st.lists(_TEXT_STRATEGY, min_size=1, max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def split_by_offsets(values, offsets):
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCH_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    word_batch = words.split(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert (
        split_by_offsets(word_batch.strings.to_pylist(), word_batch.bounds) == expected
    )


def test_hashes_match_only_for_equal_strings():
    strings = ["", "a", "a\x00", "abcdefgh12345678", "12345678abcdefgh"]
    strings = 2 * [*strings, *prose(1, 9000).split()]
    hashes = words.hash_strings(pa.array(strings)).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_shingles_do_not_depend_on_neighbouring_texts():
    word_batch = words.split(pa.array(["a b", "", "a b c d", "b c d", "a b"]))
    first, empty, longer, exact, last = split_by_offsets(
        *words.hash_shingles(word_batch, 3)
    )
    assert (first, empty, longer[1:]) == (last, [], exact)
    assert len({*first, *longer}) == 3


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "aaaa", "a" * 50, "", "aa", "aaaaaaaaa", "a"])
    assert [(part.start, part.stop) for part in tasks.iter_slices(texts, 10)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]


@pytest.fixture(scope="module")
def word_by_word():
    return tokens.ByteLevelEncoder(tokenizer())


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCH_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(word_by_word, texts):
    assert split_by_offsets(*word_by_word.encode(pa.array(texts))) == [
        get_reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_correct_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    encoder = tokens.encoder(tokenizer(name).to_str())
    assert isinstance(encoder, tokens.ByteLevelEncoder) == name.startswith("byte")
    for _, text in EDGE_CASE_ROWS:
        assert np.array_equal(
            encoder.encode(pa.array([text or ""]))[0],
            get_reference_token_ids(text, name),
        )
