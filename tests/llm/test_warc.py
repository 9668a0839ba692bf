"""Tests for WARC reading and writing, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from airshed.llm import warc, warc_records
from airshed.sources.tables import create_small_table
from tests.helpers import at, records, to_sorted_tuples
from tests.llm.corpora import prose, add_conflicting_columns

CAPTURE_TIME = at("2025-01-02T03:04:05")
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2025-01-02",
}


def read_blocks_or_errors(content, **options):
    spans = list(warc_records.recover_records(pa.BufferReader(content), **options))
    end_offsets = [0, *(span.offset + span.length for span in spans)]
    assert end_offsets == [*(span.offset for span in spans), len(content)]
    return [span.problem or span.record.block for span in spans]


def create_pages_df(spark, rows):
    return create_small_table(spark, "page_id long, url string, html string", rows)


@pytest.mark.parametrize(
    "compress, damage, problem",
    [
        (True, lambda r: r[:-6] + b"??" + r[-4:], "corrupt gzip member"),
        (True, lambda r: gzip.compress(b"other content"), "no version line"),
        (True, lambda r: gzip.compress(b""), "empty gzip member"),
        (
            False,
            lambda r: b"junk WARC/1.1\r\n \x1f\x8b\x08 junk" * 999,
            "no version line",
        ),
        (False, lambda r: r.replace(b"middle", b"muddle"), "wrong block digest"),
        (
            False,
            lambda r: r.replace(b"Length: 6", b"Length: 5"),
            "wrong content length",
        ),
        (
            False,
            lambda r: r.replace(b"Length: 6", b"Length: 99999999999"),
            "truncated record",
        ),
        (False, lambda r: r.replace(b"Length: 6", b"Length: -6"), "malformed header"),
        (False, lambda r: r.replace(b"WARC-Date", b"Other"), "missing header"),
        (False, lambda r: r[:25], "malformed header"),
    ],
)
def test_recovers_records_after_corruption(compress, damage, problem):
    blocks = (b"a", b"middle", b"")
    first, middle, last = (
        warc_records.encode(HEADERS, block, compress) for block in blocks
    )
    assert read_blocks_or_errors(first + damage(middle) + last) == [b"a", problem, b""]


@pytest.mark.parametrize("compress", [True, False])
def test_random_corruption_loses_only_affected_records(compress):
    rng = random.Random(0)
    blocks = [prose(seed, rng.randint(1, 3000)).encode() for seed in range(300)]
    parts, intact_blocks = [], []
    for block in blocks:
        record = warc_records.encode(HEADERS, block, compress)
        cutoff = rng.randrange(12, len(record) - 12)
        parts.append(rng.choice([record, record, record[:cutoff], record[cutoff:]]))
        intact_blocks += [block] * (parts[-1] == record)
    assert [
        result
        for result in read_blocks_or_errors(b"".join(parts))
        if isinstance(result, bytes)
    ] == intact_blocks


def test_handles_eof_and_oversized_records():
    record = warc_records.encode(HEADERS, b"0" * 10**6)
    assert read_blocks_or_errors(b"") == []
    assert read_blocks_or_errors(record[:-1]) == ["truncated gzip member"]
    assert read_blocks_or_errors(b"WARC/1.0\r\nWARC-Type: x") == ["headers do not end"]
    assert read_blocks_or_errors(record, max_record_bytes=10**5) == ["record too large"]


def test_recovers_records_around_corruption_in_shared_gzip_member():
    a, b, c, d = (
        warc_records.encode(HEADERS, block, False) for block in (b"a", b"b", b"c", b"d")
    )
    member = gzip.compress(b + b"junk" + c)
    spans = list(warc_records.recover_records(pa.BufferReader(a + member + d)))
    actual = [span.problem or span.record.block for span in spans]
    assert actual == [b"a", b"b", "no version line", b"c", b"d"]
    expected_spans = [
        (0, len(a)),
        *[(len(a), len(member))] * 3,
        (len(a + member), len(d)),
    ]
    assert [span[:2] for span in spans] == expected_spans


@pytest.mark.parametrize("chunk_bytes", [1, 97, 4096])
def test_reads_gzip_member_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_records, "_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(warc_records, "_BUFFER_BYTES", 50)
    blocks = [prose(seed, min(chunk_bytes, 300) * seed).encode() for seed in range(6)]
    member = gzip.compress(
        b"".join(warc_records.encode(HEADERS, block, False) for block in blocks)
    )
    spans = list(warc_records.recover_records(pa.BufferReader(member * 2)))
    assert [span.record.block for span in spans] == blocks * 2
    assert {span[:2] for span in spans} == {
        (0, len(member)),
        (len(member), len(member)),
    }


def test_reads_gzip_member_above_record_limit_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "_CHUNK_BYTES", 2**20)
    member = gzip.compress(warc_records.encode(HEADERS, b"0" * 10**5, False) * 600, 1)
    tracemalloc.start()
    spans = warc_records.recover_records(
        pa.BufferReader(member), max_record_bytes=10**6
    )
    sizes = [span.problem or len(span.record.block) for span in spans]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [10**5] * 600
    assert peak_bytes < 15 * 10**6


@pytest.mark.parametrize("later", [[], [b"later", b"last"]])
def test_recovers_complete_records_from_truncated_gzip_member(later):
    blocks = [prose(seed, 200).encode() for seed in range(5)]
    uncompressed = [warc_records.encode(HEADERS, block, False) for block in blocks]
    # At level 0 the decompressor treats bytes after the truncation as content and reports no error.
    member = zlib.compress(b"".join(uncompressed), 0, 31)
    truncated = member[: member.index(blocks[3]) + 10]
    content = truncated + b"".join(
        warc_records.encode(HEADERS, block) for block in later
    )
    spans = list(warc_records.recover_records(pa.BufferReader(content)))
    actual = [span.problem or span.record.block for span in spans]
    assert actual == [*blocks[:3], "truncated gzip member", *later]
    assert [span[:2] for span in spans[:4]] == [(0, len(truncated))] * 4


def test_recovers_all_complete_records_from_partial_download():
    blocks = [prose(seed, 150).encode() for seed in range(20)]
    member = gzip.compress(
        b"".join(warc_records.encode(HEADERS, block, False) for block in blocks)
    )
    for cutoff in range(20, len(member), 101):
        complete_count = (
            zlib.decompressobj(31).decompress(member[:cutoff]).count(b"\r\n\r\nW")
        )
        spans = warc_records.recover_records(pa.BufferReader(member[:cutoff]))
        actual = [span.problem or span.record.block for span in spans]
        assert actual == [*blocks[:complete_count], "truncated gzip member"]


def test_record_nested_in_valid_record_is_treated_as_content():
    inner = warc_records.encode(HEADERS, b"inner", compress=False)
    assert read_blocks_or_errors(
        warc_records.encode(HEADERS, inner, compress=False)
    ) == [inner]


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    long_html = prose(1, 400_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n"
    cases = [
        (5, "http://a.example/é x\r\nInjected: 1", warc_like_html, 3),
        (3, "http://b.example/", warc_like_html, None),
        (3, "http://b.example/", warc_like_html, None),
        (3, "http://a.example/", long_html, None),
        (None, None, long_html, 3),
        (None, None, "only", None),
        (7, None, None, None),
        (8, "", "", 7),
        (8, "", "", 7),
    ]
    path = f"{tmp_path}/with space"
    warc.write(
        add_conflicting_columns(create_pages_df(spark, [case[:3] for case in cases])),
        path,
        CAPTURE_TIME,
    )
    spans_df = warc.scan(spark, path)

    expected = Counter()
    for page_id, _, html, refers_to in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected[page_id, len(payload), digest, record_type, refers_to] += 1
    assert Counter(tuple(row)[:5] for row in warc.index(spans_df).collect()) == expected
    stored = records(spans_df)
    assert {row["payload"].decode() for row in stored} == {
        long_html,
        warc_like_html,
        "only",
        "",
    }
    assert len({row["record_id"] for row in stored}) == len(cases)
    assert "http://a.example/%C3%A9%20x%0D%0AInjected:%201" in {
        row["url"] for row in stored
    }
    uncompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert uncompressed.count(b"\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n") == len(cases)


def test_small_duplicates_remain_responses_and_corruption_is_reported(spark, tmp_path):
    rows = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["abc", "abc", "xy", "xy"])
    ]
    files_df = warc.write(
        create_pages_df(spark, rows),
        str(tmp_path),
        CAPTURE_TIME,
        3,
        file_bytes=1,
        compress=False,
    )
    assert [row.n_records for row in files_df.collect()] == [1] * 4
    (corrupt_file,) = (
        file for file in tmp_path.glob("*.warc") if b"Page-ID: 0" in file.read_bytes()
    )
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-5])

    spans_df = warc.scan(spark, str(tmp_path))
    corrupt_span = (
        f"file:{corrupt_file}",
        0,
        corrupt_file.stat().st_size,
        "truncated record",
    )
    assert to_sorted_tuples(warc.get_corrupt_spans(spans_df)) == [corrupt_span]
    actual = to_sorted_tuples(
        warc.index(spans_df).select(
            "page_id", "record_type", "payload_bytes", "refers_to"
        )
    )
    assert actual == [
        (1, "revisit", None, None),
        (2, "response", 2, None),
        (3, "response", 2, None),
    ]


def test_reads_archive_compressed_as_single_gzip_member(spark, tmp_path):
    rows = [
        (n, "http://a.example/", html) for n, html in enumerate(["abc", "abc", "xy"])
    ]
    warc.write(
        create_pages_df(spark, rows), f"{tmp_path}/plain", CAPTURE_TIME, compress=False
    )
    uncompressed = b"".join(file.read_bytes() for file in tmp_path.glob("plain/*.warc"))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(uncompressed))
    index_df = warc.index(warc.scan(spark, f"{tmp_path}/whole.warc.gz"))
    actual = to_sorted_tuples(index_df.select("page_id", "payload_bytes", "refers_to"))
    assert actual == [(0, 3, None), (1, 3, 0), (2, 2, None)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.write(create_pages_df(spark, []), str(tmp_path), CAPTURE_TIME).collect()
        == []
    )
    assert warc.index(warc.scan(spark, str(tmp_path))).collect() == []
