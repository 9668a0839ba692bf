import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import task_files, token_files
from airshed.llm.token_shards import ShardReader, ShardWriter, pack_bits, unpack_bits
from airshed.sources.tables import create_small_table
from tests.helpers import records, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    get_reference_token_ids,
    add_conflicting_columns,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_at_exact_bit_width(bits):
    ids = np.r_[2**bits - 1, np.random.default_rng(bits).integers(0, 2**bits, 149)]
    expected_int = sum(int(value) << (bits * i) for i, value in enumerate(ids))
    packed = pack_bits(ids, bits)
    assert packed == expected_int.to_bytes(192 * bits // 8, "little")
    assert np.array_equal(unpack_bits(packed, bits)[:150], ids)


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_shard_supports_arbitrary_range_reads():
    ids = np.arange(1000, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=10, block_ids=128)
    writer.add(pa.array([None, 4]), ids[:300], np.array([0, 1, 300]))
    writer.add(pa.array([9]), ids[300:], np.array([0, 700]))
    assert writer.finish() == (3, 1000)
    content = stream.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert (shard.doc_ids.to_pylist(), shard.bounds.tolist()) == (
        [None, 4, 9],
        [0, 1, 300, 1000],
    )
    for start, stop in [
        (0, 0),
        (0, 1000),
        (127, 129),
        (128, 256),
        (999, 1000),
        (1000, 1000),
    ]:
        assert np.array_equal(shard.read(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        shard.read(0, 1001)
    with pytest.raises(ValueError, match="not a whole file"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_documents_round_trip_in_id_order_across_shards(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, n)) for n in range(90, 0, -1))]
    path = f"{tmp_path}/with space"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write(
            add_conflicting_columns(create_documents_df(spark, rows)),
            path,
            block_ids=192,
        )
    stored = sorted(
        records(token_files.read(spark, path)), key=lambda row: row["start"]
    )

    actual = Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist()) for row in stored
    )
    assert actual == Counter(
        (doc_id, *get_reference_token_ids(text), 2) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in stored] == [None, None, *non_null_ids]
    end_offsets = np.cumsum([row["n_tokens"] for row in stored]).tolist()
    assert [row["start"] for row in stored] == [0, *end_offsets[:-1]]
    files = list(tmp_path.glob("*/*.bin"))
    assert len(files) > 4
    assert sum(file.stat().st_size for file in files) < 2.1 * end_offsets[-1]
    with pytest.raises(FileExistsError):
        token_files.write(create_documents_df(spark, rows), path)


def test_reads_ranges_across_documents_and_shards(spark, tmp_path):
    rows = [(n, prose(n, n)) for n in range(40)]
    corpus = [
        token for _, text in rows for token in [*get_reference_token_ids(text), 2]
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write(create_documents_df(spark, rows), str(tmp_path), block_ids=64)
    valid_ranges = [(start, start + 257) for start in range(0, len(corpus) + 300, 100)]
    valid_ranges += [(0, 1), (0, 1), (199, 200), (200, 400), (-7, 3), (0, 2**62)]
    empty_ranges = [(5, 5), (9, 2), (None, 4), (4, None), (-9, -2)]
    ranges_df = add_conflicting_columns(
        create_small_table(spark, "start long, stop long", valid_ranges + empty_ranges)
    )

    result_df = token_files.read_ranges(ranges_df, str(tmp_path), stripe_ids=200)
    assert result_df.columns == ranges_df.columns
    actual = [
        (r["start"], r["stop"], *np.frombuffer(r["ids"], "<u4"))
        for r in records(result_df)
    ]
    expected = [
        (start, stop, *corpus[max(start, 0) : stop]) for start, stop in valid_ranges
    ]
    assert Counter(actual) == Counter(expected + empty_ranges)


def test_bit_width_depends_on_vocabulary_and_eos_id(spark, tmp_path):
    name = "word_bpe_49k.json"
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    token_files.write(
        create_documents_df(spark, [(1, "Some Words")]),
        str(tmp_path),
        70_000,
        tokenizer_path,
    )
    shard = ShardReader(task_files.open_file(next(tmp_path.glob("*.bin")).as_uri()))
    assert shard.bits == 17
    assert shard.read(*shard.bounds).tolist() == [
        *get_reference_token_ids("Some Words", name),
        70_000,
    ]


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    token_files.write(create_documents_df(spark, []), str(tmp_path))
    assert token_files.read(spark, str(tmp_path)).collect() == []
    ranges_df = create_small_table(spark, "start long, stop long", [(0, 9)])
    assert token_files.read_ranges(ranges_df, str(tmp_path)).collect() == [(0, 9, b"")]


def test_task_retry_leaves_one_complete_file(tmp_path):
    with pytest.raises(RuntimeError), task_files.create(
        tmp_path.as_uri(), "a.bin"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.glob("*.bin"))
    for _ in range(2):
        with task_files.create(tmp_path.as_uri(), "a.bin") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.bin")] == [b"whole"]
