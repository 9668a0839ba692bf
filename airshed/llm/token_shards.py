"""The shard file format: blocks of fixed-width bit-packed token ids, followed by an index.

All numbers are little-endian.

    blocks          `block_ids` ids each (the last may have fewer); `bits` bits per id, LSB first,
                    zero-padded to a multiple of 64 ids
    block offsets   int64 per block, plus an end offset: byte offsets within the file
    document bounds int64 per document, plus an end offset: token offsets within the shard
    document ids    int64 per document
    null flags      one byte per document, 1 if its id is null
    footer          `bits`, `block_ids`, block count, document count and file signature
"""

import struct
from array import array

import numpy as np
import pyarrow as pa

_FOOTER = struct.Struct("<IIQQ8s")
_SIGNATURE = b"TOKBITS1"

# A group of this many ids fills a whole number of 64-bit words at any bit width.
_GROUP_SIZE = 64


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into `bits` bits."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % _GROUP_SIZE)).reshape(
        -1, _GROUP_SIZE
    )
    word, shift, spanning = _layout(bits)
    packed = np.bitwise_or.reduceat(
        lanes << shift, np.searchsorted(word, range(bits)), axis=1
    )
    packed[:, word[spanning] + 1] |= lanes[:, spanning] >> (64 - shift[spanning])
    return packed.astype("<u8", copy=False).tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the ids written by `pack_bits`, including any trailing padding."""
    packed = np.frombuffer(data, "<u8").reshape(-1, bits)
    word, shift, spanning = _layout(bits)
    lanes = packed.take(word, axis=1) >> shift
    lanes[:, spanning] |= packed[:, word[spanning] + 1] << (64 - shift[spanning])
    return lanes.astype(np.uint32).ravel() & np.uint32(2**bits - 1)


class ShardWriter:
    """Appends documents to a shard, buffering only the index and a partial block of ids."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        if block_ids < 1 or block_ids % _GROUP_SIZE:
            raise ValueError(f"block_ids must be a positive multiple of {_GROUP_SIZE}")
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.zeros(0, np.uint32)
        self._block_offsets = array("q", [0])
        self._bounds = array("q", [0])
        self._doc_ids = array("q")
        self._null_flags = bytearray()

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the document bounds."""
        self._doc_ids.extend(doc_ids.fill_null(0).to_pylist())
        self._null_flags.extend(doc_ids.is_null().to_pylist())
        self._bounds.extend((bounds[1:] + self._bounds[-1]).tolist())
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Write the last block, index and footer, and return the document and token counts."""
        if len(self._waiting):
            self._write_block()
        for section in (self._block_offsets, self._bounds, self._doc_ids):
            self._stream.write(np.array(section, "<i8").tobytes())
        self._stream.write(self._null_flags)
        counts = len(self._block_offsets) - 1, len(self._doc_ids)
        self._stream.write(
            _FOOTER.pack(self._bits, self._block_ids, *counts, _SIGNATURE)
        )
        return len(self._doc_ids), self._bounds[-1]

    def _write_block(self) -> None:
        block = pack_bits(self._waiting[: self._block_ids], self._bits)
        self._stream.write(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))
        self._waiting = self._waiting[self._block_ids :]


class ShardReader:
    """Random-access shard reader. Document `doc_ids[i]` spans `[bounds[i], bounds[i + 1])`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_SIGNATURE):
            raise ValueError("not a whole file of token ids")
        self.bits, self._block_ids, n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        n_ints = n_blocks + 2 * n_documents + 2
        index = file.read_at(
            8 * n_ints + n_documents, footer_offset - 8 * n_ints - n_documents
        )
        self._block_offsets, self.bounds, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_ints),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_ints)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, reading only the blocks containing them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"the file has ids 0 to {self.bounds[-1]}, not {start} to {stop}"
            )
        first_block, offset = divmod(start, self._block_ids)
        begin, end = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        ids = unpack_bits(self._file.read_at(end - begin, begin), self.bits)
        return ids[offset : offset + stop - start]


def _layout(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and bit offset of each id in a group, and which ids span two words."""
    word, shift = np.divmod(np.arange(_GROUP_SIZE) * bits, 64)
    return word, shift.astype(np.uint64), np.flatnonzero(shift + bits > 64)
