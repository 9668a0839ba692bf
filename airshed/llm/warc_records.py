"""WARC 1.1 record serialization and a reader that recovers from corrupt data."""

import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from hashlib import algorithms_guaranteed, new, sha1
from itertools import chain, islice, takewhile
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 2**30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = 11
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**24
_BUFFER_BYTES = 2**20
_FIRST_READ_BYTES = 2**12


class Record(NamedTuple):
    """A validated WARC record. Header names are lowercase."""

    headers: dict[str, str]
    block: bytes

    @property
    def size(self) -> int:
        """The approximate size of the record in bytes."""
        return len(self.block) + sum(map(len, [*self.headers, *self.headers.values()]))

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class Span(NamedTuple):
    """A byte range of a file, with either a valid `record` or an error message in `problem`."""

    offset: int
    length: int
    record: Record | None
    problem: str | None


class CorruptRecordError(ValueError):
    """Raised when bytes cannot be parsed as a valid WARC record."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return b32encode(sha1(content).digest()).decode()


def encode(headers: Mapping[str, str], block: bytes, compress: bool = True) -> bytes:
    """Serialize a record with length and block digest headers, by default as one gzip member."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 4, _GZIP_WBITS) if compress else record


def recover_records(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Span]:
    """Split an entire uncompressed or gzipped file into valid records and corrupt spans.

    A valid record passes its gzip checksum, has a version line and the mandatory headers, and
    matches its declared length and block digest. After an error, scanning resumes at the next gzip
    signature or version line. All bytes up to the next valid record form one corrupt span, which
    reports the first error encountered.

    A gzip member may contain any number of records. These, and any corrupt spans between them, all
    get the member's offset and length, since they cannot be read independently of it. If the file
    ends mid-member, e.g. after an interrupted download, valid records before that point are kept.
    """
    return _scan_spans(_BufferedSource(file), _read_member_or_record, max_record_bytes)


class _BufferedSource:
    """A buffered random-access reader."""

    def __init__(self, file: "pa.NativeFile | _Member"):
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        """Read `n_bytes` bytes from `offset`, or fewer at the end of the file."""
        stop = min(offset + n_bytes, self.size)
        if offset < self._start or stop > self._start + len(self._buffer):
            read_size = min(max(n_bytes, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._start : stop - self._start]

    def next_start(self, offset: int) -> int:
        """Return the first candidate record start at or after `offset`, or else the file size."""
        for start in range(offset, self.size, _FIRST_READ_BYTES):
            if match := _RECORD_START.search(
                self.read(start, _FIRST_READ_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return start + match.start()
        return self.size


class _GzipMember:
    """Random access to a gzip member's content without loading it all into memory.

    An initial pass sets `length` and `is_whole`, and checkpoints the decompressor before each
    chunk. Only chunks around the last read are cached; others are decompressed again on demand.
    """

    def __init__(self, source: _BufferedSource, offset: int):
        self._source = source
        self._states = []
        self._size = 0
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        position = offset
        while self._size == len(self._states) * _CHUNK_BYTES:
            self._states.append((decompressor.copy(), position))
            chunk, position = self._inflate(decompressor, position)
            self._size += len(chunk)
        self._chunks = {len(self._states) - 1: chunk}
        self.length = position - offset
        self.is_whole = decompressor.eof

    def size(self) -> int:
        """Return the decompressed size in bytes."""
        return self._size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        """Read `n_bytes` bytes of decompressed content starting at `offset`."""
        stop = offset + n_bytes
        return b"".join(
            self._chunk(start // _CHUNK_BYTES)[max(offset - start, 0) : stop - start]
            for start in range(offset - offset % _CHUNK_BYTES, stop, _CHUNK_BYTES)
        )

    def _chunk(self, index: int) -> bytearray:
        if index not in self._chunks:
            decompressor, position = self._states[index]
            self._chunks = {
                i: chunk for i, chunk in self._chunks.items() if abs(i - index) == 1
            }
            self._chunks[index], _ = self._inflate(decompressor.copy(), position)
        return self._chunks[index]

    def _inflate(self, decompressor, start: int) -> tuple[bytearray, int]:
        """Return the next chunk and the source offset after it. Only the last chunk is partial."""
        chunk, consumed = bytearray(), 0
        while not decompressor.eof and len(chunk) < _CHUNK_BYTES:
            compressed = self._source.read(
                start + consumed, min(consumed + _FIRST_READ_BYTES, _BUFFER_BYTES)
            )
            try:
                decompressed = decompressor.decompress(
                    compressed, _CHUNK_BYTES - len(chunk)
                )
            except zlib.error as error:
                raise CorruptRecordError("corrupt gzip member") from error
            if not (compressed or decompressed):
                break
            chunk += decompressed
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            consumed += len(compressed) - len(unconsumed)
        return chunk, start + consumed


def _scan_spans(
    source: _BufferedSource,
    read_spans: Callable[[_BufferedSource, int, int], Iterable[Span]],
    limit: int,
) -> Iterator[Span]:
    """Yield spans from `read_spans` in order, merging consecutive errors into one corrupt span."""
    offset, corrupt_span = 0, None
    while offset < source.size:
        try:
            spans = read_spans(source, offset, limit)
        except CorruptRecordError as error:
            corrupt_span = corrupt_span or Span(offset, 0, None, str(error))
            offset = source.next_start(offset + 1)
            continue
        if corrupt_span:
            yield corrupt_span._replace(length=offset - corrupt_span.offset)
        for span in spans:
            yield span
        offset, corrupt_span = offset + span.length, None
    if corrupt_span:
        yield corrupt_span._replace(length=source.size - corrupt_span.offset)


def _read_member_or_record(
    source: _BufferedSource, offset: int, limit: int
) -> Iterable[Span]:
    """Read the spans of the gzip member or uncompressed record at `offset`."""
    if source.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_uncompressed_record(source, offset, limit)
    member = _GzipMember(source, offset)
    spans = _scan_spans(_BufferedSource(member), _read_uncompressed_record, limit)
    if not member.is_whole:
        spans = _recover_truncated_member(spans, member.size())

    # Corrupt spans are never adjacent, so the first two spans show whether there is any record.
    first_spans = list(islice(spans, 2))
    if not any(span.record for span in first_spans):
        raise CorruptRecordError(
            first_spans[0].problem if first_spans else "empty gzip member"
        )
    length = (
        member.length
        if member.is_whole
        else _find_next_intact_member(source, offset) - offset
    )
    return (
        span._replace(offset=offset, length=length)
        for span in chain(first_spans, spans)
    )


def _recover_truncated_member(spans: Iterator[Span], size: int) -> Iterator[Span]:
    """Yield the leading records that end before the truncation point, then one corrupt span."""
    yield from takewhile(
        lambda span: span.record and span.offset + span.length < size, spans
    )
    yield Span(0, 0, None, "truncated gzip member")


def _find_next_intact_member(source: _BufferedSource, offset: int) -> int:
    """Find where a truncated member ends, since later members can decode as part of its data."""
    while (offset := source.next_start(offset + 1)) < source.size:
        with suppress(CorruptRecordError):
            if _GzipMember(source, offset).is_whole:
                break
    return offset


def _read_uncompressed_record(
    source: _BufferedSource, offset: int, limit: int
) -> list[Span]:
    """Read and validate a single uncompressed record at `offset`."""
    buffer = source.read(offset, _FIRST_READ_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise CorruptRecordError("no version line")
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) >= min(_MAX_HEADER_BYTES, source.size - offset):
            raise CorruptRecordError("headers do not end")
        buffer = source.read(offset, 2 * len(buffer))
    headers = _parse_headers(buffer[:header_end])
    block_start = offset + header_end + len(_BLANK_LINE)
    block_size = int(headers["content-length"])
    length = block_start + block_size + len(_BLANK_LINE) - offset
    if offset + length > source.size:
        raise CorruptRecordError("truncated record")
    if length > limit:
        raise CorruptRecordError("record too large")
    if source.read(block_start + block_size, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    block = source.read(block_start, block_size)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise CorruptRecordError("wrong block digest")
    return [Span(offset, length, Record(headers, block), None)]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in _MANDATORY_HEADERS and name in headers):
            raise CorruptRecordError("malformed header")
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not all(name in headers for name in _MANDATORY_HEADERS):
        raise CorruptRecordError("missing header")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("malformed header")
    return headers


def _digest_matches(declared_digest: str, block: bytes) -> bool:
    """Check a Base32 or hex digest against `block`. Unsupported algorithms always pass."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in algorithms_guaranteed or algorithm.startswith("shake"):
        return True
    actual = new(algorithm, block).digest()
    return value.rstrip("=") in (
        b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
