"""Write web pages to WARC archives with revisit records, and recover records from archives."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from airshed.llm import task_files, tasks, warc_records
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

_SPANS_SCHEMA = """
    file string, offset long, length long, problem string, record_type string, record_id string,
    refers_to_record string, page_id long, url string, payload_digest string, payload binary,
    headers map<string, string>"""

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES, _ROW_BYTES = 4 * 2**20, 2**10


def write(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) and return the file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls
    last) is written as a response and the others as revisits. Rows with that page's id and payload
    are also responses. Null html becomes an empty payload, and a null URL becomes `about:blank`.

    Only digests are aggregated, and the join key includes the page id, so a heavily duplicated
    payload causes no skew. Files are written atomically, and the manifest is committed last.
    """
    output_dir = task_files.create_output_dir(pages_df.sparkSession, path)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = "warc.gz" if compress else "warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (
            batch[part]
            for batch in batches
            for part in tasks.iter_slices(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        records = (
            warc_records.encode(*record, compress)
            for record in _build_records(rows, warc_date)
        )
        for file_index in count():
            if (first_record := next(records, None)) is None:
                return
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.{suffix}"
            )
            with task_files.create(output_dir, file_name) as stream:
                n_records = n_bytes = 0
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= file_bytes:
                        break
            yield [[file_name], [n_records], [n_bytes]]

    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        # Deduplicate on SHA-256, since a crafted SHA-1 collision could make different pages match.
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    originals_df = _find_revisit_originals(
        payloads_df.filter(length("payload") >= min_revisit_bytes)
    )
    joined_df = join_lookup(
        payloads_df, originals_df.hint("shuffle_hash"), ["page_id", "content"], "left"
    )
    sorted_df = joined_df.sortWithinPartitions("page_id", "content", "url")
    manifest_df = tasks.map_partitions(
        sorted_df, write_partition, "file string, n_records long, bytes long"
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return pages_df.sparkSession.read.schema(manifest_df.schema).parquet(
        f"{output_dir}/manifest"
    )


def scan(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = warc_records.MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all records and corrupt spans from the `.warc` and `.warc.gz` files under `path`.

    Each row covers `length` bytes of `file` from `offset`, and together they cover every byte. A
    corrupt span has a `problem` and no record fields. A record has its type, ids, `url`, `headers`
    and `payload`. Its `payload_digest` is computed, except for revisits, which use the header
    value. Files are streamed in parallel, and each task holds only a few records in memory,
    regardless of how they are compressed.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_path in map(
            unquote, chain.from_iterable(batch[0].to_pylist() for batch in batches)
        ):
            with task_files.open_file(file_path) as file:
                rows, buffered_bytes = [], 0
                for span in warc_records.recover_records(file, max_record_bytes):
                    rows.append(
                        (
                            file_path,
                            span.offset,
                            span.length,
                            span.problem,
                            *_extract_record_fields(span),
                        )
                    )
                    buffered_bytes += _ROW_BYTES + (
                        span.record.size if span.record else 0
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
                if rows:
                    yield list(zip(*rows))

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    paths_df = (
        spark.read.format("binaryFile").options(**options).load(path).select("path")
    )
    return tasks.map_partitions(paths_df, read_files, _SPANS_SCHEMA)


def get_corrupt_spans(spans_df: DataFrame) -> DataFrame:
    """Return the unreadable byte ranges from a scan, with the error for each."""
    return spans_df.filter("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )


def index(spans_df: DataFrame) -> DataFrame:
    """Build an index of page locations from a scan, resolving revisits and dropping payloads.

    A revisit gets the `payload_bytes` of its response, and that response's page id as `refers_to`.
    Both are null if the response is missing.
    """
    pages_df = spans_df.filter(col("record_type").isin("response", "revisit"))
    with_size_df = pages_df.withColumn("own_bytes", length("payload").cast("long"))
    metadata_df = materialize(
        with_size_df.drop("payload", "headers", "problem"), "warc-index"
    )
    response_lookup_df = (
        metadata_df.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.min("page_id").alias("refers_to"), F.min("own_bytes").alias("bytes"))
    )
    revisits_df = metadata_df.filter("record_type = 'revisit'").drop("own_bytes")
    resolved_df = join_lookup(
        revisits_df, response_lookup_df.hint("merge"), ["refers_to_record"], "left"
    )
    responses_df = metadata_df.filter("record_type = 'response'").withColumnRenamed(
        "own_bytes", "bytes"
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).select(
        "page_id",
        col("bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "file",
        "offset",
        "length",
    )


def _find_revisit_originals(payloads_df: DataFrame) -> DataFrame:
    """Map the `page_id` and `content` of each duplicate to the `original` page id and URL."""
    digests_df = materialize(
        payloads_df.select("page_id", "url", "content"), "payload-digests"
    )
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    originals_df = digests_df.groupBy("content").agg(F.min(sort_key).alias("original"))
    joined_df = join_lookup(
        digests_df.drop("url").distinct(), originals_df.hint("merge"), ["content"]
    )
    return joined_df.filter("NOT page_id <=> original.page_id")


def _build_records(
    rows: Iterator[dict], warc_date: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC headers and content block for each row. Duplicate rows must be adjacent."""

    def make_record_id(page: dict, content_hash: bytes, occurrence: int) -> str:
        name = f"{page['url']} {warc_date} {page['page_id']} {content_hash.hex()} {occurrence}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    previous_row, occurrence = None, 0
    for row in rows:
        previous_row, occurrence = row, occurrence + 1 if row == previous_row else 0
        payload = row["payload"]
        original = row["original"]
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": make_record_id(row, row["content"], occurrence),
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(row["url"], _URL_SAFE_CHARACTERS),
            "WARC-Payload-Digest": f"sha1:{warc_records.digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        if row["page_id"] is not None:
            headers["Page-ID"] = str(row["page_id"])
        if original:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = make_record_id(original, row["content"], 0)
            headers["WARC-Refers-To-Target-URI"] = quote(
                original["url"], _URL_SAFE_CHARACTERS
            )
            headers["WARC-Refers-To-Date"] = warc_date
        yield headers, _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
            b"" if original else payload
        )


def _extract_record_fields(span: warc_records.Span) -> tuple:
    """Return a span's values for the `_SPANS_SCHEMA` columns from `record_type` onwards."""
    if not span.record:
        return (None,) * 8
    headers = span.record.headers
    payload = span.record.payload
    declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    return (
        headers["warc-type"],
        headers["warc-record-id"],
        headers.get("warc-refers-to"),
        _parse_long(headers.get("page-id", "")),
        headers.get("warc-target-uri"),
        (
            declared_digest
            if headers["warc-type"] == "revisit"
            else warc_records.digest(payload)
        ),
        payload,
        list(headers.items()),
    )


def _parse_long(text: str) -> int | None:
    try:
        number = int(text)
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None
