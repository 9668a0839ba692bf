"""Deduplicate runs of consecutive lines by winnowing, using only built-in DataFrame functions.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting" (SIGMOD 2003).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.llm.tasks import document_key
from airshed.operators.relational import prevent_inlining, join_lookup
from airshed.sources.workspace import materialize

_WHITE_SPACE = " \t\r\f\v"


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove long runs of lines that already occurred in the same or an earlier document.

    A run is long if it has at least `min_lines` lines or `min_words` words, so common headings and
    short sentences are preserved. Returns every row with its updated `text` and a `removed_lines`
    count. Texts with no such run, including null and empty ones, are unchanged. A fully duplicated
    text becomes empty.

    Documents are ordered by `doc_id` (nulls first), then by text hash. Rows that match on both are
    treated as one document: they get the same result and are not deduplicated against each other.
    """
    spans = find_repeated_runs(documents, min_lines, min_words)
    duplicates_df = spans.select(
        "document", explode(sequence("first", "last")).alias("line")
    )
    duplicates_df = duplicates_df.groupBy("document").agg(
        collect_set("line").alias("doomed")
    )
    df = documents.select(struct("*").alias("row"), document_key().alias("document"))
    df = join_lookup(df, duplicates_df.hint("shuffle_hash"), ["document"], "left")

    lines = when(col("doomed").isNotNull(), split("row.text", "\n"))
    df = df.withColumn("lines", prevent_inlining(lines))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "doomed")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    text = when(col("doomed").isNull(), col("row.text")).otherwise(deduped_text)
    removed_count = coalesce(array_size("doomed"), lit(0)).cast("long")
    updated_row = (
        col("row").withField("text", text).withField("removed_lines", removed_count)
    )
    return df.select(prevent_inlining(updated_row).alias("row")).select("row.*")


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return overlapping spans that cover every repeat of a run after its first occurrence.

    Each span has a `document` key and zero-based `first` and `last` line numbers.

    Lines are compared by the 64-bit hash of their trimmed text, and blank lines are skipped. Each
    occurrence of a shared fingerprint is extended in both directions, and each extension is joined
    to its earliest occurrence. This avoids pairwise comparison and finds a run even if its
    fingerprint first appears in a different context. Spans chain to cover runs of any length.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    anchors = materialize(
        _fingerprints(documents, min_lines, min_words), "line-fingerprints"
    )
    shared_fingerprints = (
        anchors.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates = join_lookup(
        anchors, shared_fingerprints.hint("merge"), ["fingerprint"], "left_semi"
    )
    runs = materialize(_extend_anchors(candidates, min_lines, min_words), "line-runs")
    first_occurrences = runs.groupBy("run").agg(
        F.min(_position("last")).alias("end_of_earliest")
    )
    duplicates_df = join_lookup(runs, first_occurrences.hint("merge"), ["run"])
    duplicates_df = duplicates_df.filter(_position("first") > col("end_of_earliest"))
    return duplicates_df.select("document", "first", "last")


def _fingerprints(documents: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Select the minimum-hash line of each window, with its context lines in `around`.

    A window is the shortest run from a given line that reaches `min_lines` or `min_words`. Every
    long run contains a full window, and the selection depends only on the window's contents, so all
    copies of a run share a fingerprint.
    """

    def build_line_struct(text: Column, line_number: Column) -> Column:
        word_count = regexp_count(text, lit(r"\S+")).alias("words")
        return struct(
            xxhash64(text).alias("hash"), word_count, line_number.alias("number")
        )

    def find_min_hash_index(_: Column, start: Column) -> Column:
        window_lines = [get("lines", start + offset) for offset in range(min_lines)]
        candidates = []
        word_count = lit(0)
        min_entry = None
        for offset, line in enumerate(window_lines):
            entry = struct(line["hash"].alias("hash"), (start + offset).alias("place"))
            min_entry = entry if min_entry is None else least(min_entry, entry)
            word_count += line["words"]
            candidates.append(
                when(
                    _is_long_run(offset + 1, word_count, min_lines, min_words),
                    min_entry["place"],
                )
            )
        return coalesce(*candidates)

    trimmed = transform(
        split("text", "\n"), lambda text: btrim(text, lit(_WHITE_SPACE))
    )
    lines = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["words"] > 0
    )
    df = documents.select(document_key().alias("document"), "text")
    df = df.select("document", prevent_inlining(lines).alias("lines"))
    anchor_indices = array_distinct(
        array_compact(transform("lines", find_min_hash_index))
    )
    offsets = range(-_extension_length(min_lines), _extension_length(min_lines) + 1)
    contexts = transform(
        anchor_indices,
        lambda i: array(*(get("lines", i + offset) for offset in offsets)),
    )
    anchors = df.select("document", explode(contexts).alias("around"))
    return anchors.withColumn(
        "fingerprint", col("around")[_extension_length(min_lines)]["hash"]
    )


def _extend_anchors(anchors: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each long run that contains an anchor, up to the extension limit, hashed as `run`."""
    runs, radius = [], _extension_length(min_lines)
    for first in range(radius + 1):
        for last in range(radius, first + radius + 1):
            lines = [col("around")[i] for i in range(first, last + 1)]
            run = struct(
                xxhash64(*(line["hash"] for line in lines)).alias("run"),
                lines[0]["number"].alias("first"),
                lines[-1]["number"].alias("last"),
            )
            word_count = sum(line["words"] for line in lines)
            runs.append(
                when(_is_long_run(len(lines), word_count, min_lines, min_words), run)
            )
    return anchors.select("document", inline(array(*runs))).filter("run IS NOT NULL")


def _extension_length(min_lines: int) -> int:
    """Return the number of lines to extend an anchor by so that adjacent spans overlap."""
    return max(min_lines - 1, 1)


def _is_long_run(
    line_count: int, word_count: Column, min_lines: int, min_words: int
) -> Column:
    """Check whether a run meets the line or word threshold.

    `word_count` is null if the run extends past the document boundary.
    """
    return (
        word_count.isNotNull() if line_count >= min_lines else word_count >= min_words
    )


def _position(line_col: str) -> Column:
    return struct("document", col(line_col).alias("line"))
