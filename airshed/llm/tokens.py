"""Encode text as token ids using a `tokenizers` vocabulary file.

In tables, a list of ids is stored as a binary value of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from airshed.llm import tasks, words

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 12 * 2**20
_BYTES_PER_CALL = 2**14
_WORDS_PER_RUN = 128

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file's contents, using the default in `TOKENIZER_DIR` if no path."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select the `doc_id` and `text` columns that `encode_batches` expects."""
    return documents.select(
        col("doc_id").cast("long"), tasks.sanitised_text().alias("text")
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str, eos_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, token ids, document bounds), appending `eos_id` to each document."""
    for batch in batches:
        for chunk in tasks.iter_slices(batch["text"], _SLICE_BYTES):
            ids, bounds = encoder(vocabulary).encode(batch["text"][chunk])
            ids_with_eos = np.insert(ids, bounds[1:], eos_id)
            yield batch["doc_id"][chunk], ids_with_eos, bounds + np.arange(len(bounds))


def as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise each group of ids delimited by `bounds` as one binary value."""
    return words.from_bytes(
        ids.astype("<u4", copy=False), 4 * bounds, pa.large_binary()
    )


class Encoder:
    """Encodes whole texts as token ids, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds of each text's ids."""
        ids, counts = [np.zeros(0, np.uint32)], []
        for chunk in tasks.iter_slices(texts, _BYTES_PER_CALL):
            batch = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts.extend(map(len, id_lists))
        return np.concatenate(ids), words.counts_to_bounds(np.array(counts, np.int64))


class ByteLevelEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster, for byte-level BPE vocabularies.

    These tokenizers never merge across the start of a word, so texts are split there and ids are
    cached per word. Only cache misses are passed to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        ambiguous_bytes = set(_MULTIBYTE_SPACE_LEAD_BYTES)
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            ambiguous_bytes.add(added_token.content.encode()[0])
        self._starts_word = bytes(
            byte > 32 and byte not in ambiguous_bytes for byte in range(256)
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = np.zeros(0, np.uint32)
        self._known_bounds = np.zeros(1, np.int64)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer splits at word boundaries and encodes text losslessly."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(token.content.split() == [token.content] for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = words.raw_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = pa.concat_arrays(
            [self._known, words.from_bytes(data, word_offsets)]
        ).dictionary_encode()
        new_ids, new_bounds = self._encode_words(encoded.dictionary[len(self._known) :])
        ids = np.concatenate([self._known_ids, new_ids])
        bounds = np.concatenate(
            [self._known_bounds, new_bounds[1:] + len(self._known_ids)]
        )
        codes = encoded.indices[len(self._known) :].to_numpy()
        self._remember(encoded.dictionary, ids, bounds, codes)
        counts = np.diff(bounds)[codes]
        text_bounds = words.counts_to_bounds(counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return ids[words.concat_ranges(bounds[codes], counts)], text_bounds

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark safe split points: before a space that starts a word or a newline that ends one."""
        is_boundary = np.zeros(len(data) + 1, bool)
        starts_word = words.translate(data, self._starts_word).view(bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
        is_boundary[1:-1] |= (
            (data[1:] == ord("\n")) & (data[:-1] > 32) & (data[:-1] < 127)
        )
        return is_boundary

    def _encode_words(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, which halves the cost, and split the ids by byte length."""
        data, offsets = words.raw_bytes(strings)
        continues_run = self._safe_cuts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        continues_run[::_WORDS_PER_RUN] = False
        ids, _ = super().encode(words.from_bytes(data, offsets[~continues_run]))
        return ids, np.searchsorted(
            words.counts_to_bounds(self._token_bytes[ids]), offsets
        )

    def _remember(
        self,
        strings: pa.Array,
        ids: np.ndarray,
        bounds: np.ndarray,
        used_codes: np.ndarray,
    ) -> None:
        """Cache the words' ids. When full, evict to half capacity, favouring words just used."""
        if strings.nbytes > _REMEMBERED_BYTES:
            sizes = np.diff(words.raw_bytes(strings)[1]) + 8
            order = np.argsort(
                np.bincount(used_codes, minlength=len(strings)) == 0, kind="stable"
            )
            retained = order[np.cumsum(sizes[order]) <= _REMEMBERED_BYTES // 2]
            counts = np.diff(bounds)[retained]
            strings = strings.take(retained)
            ids = ids[words.concat_ranges(bounds[retained], counts)]
            bounds = words.counts_to_bounds(counts)
        self._known, self._known_ids, self._known_bounds = strings, ids, bounds


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """Return the encoder for a vocabulary file's contents, cached across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        ByteLevelEncoder(tokenizer)
        if ByteLevelEncoder.suits(tokenizer)
        else Encoder(tokenizer)
    )
