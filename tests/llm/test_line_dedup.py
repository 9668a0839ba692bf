import random
import re
from collections import Counter

import pytest

from airshed.llm.line_dedup import remove_repeated_runs
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)


def deduplicate_lines_brute_force(texts, min_lines, min_words):
    """Deduplicate by comparing all line runs that meet either threshold, without fingerprints."""
    earliest_end, results = {}, []
    for doc_id, text in enumerate(texts):
        lines, duplicate_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                indices, run = zip(*non_blank_lines[start:stop])
                if len(run) >= min_lines or len(" ".join(run).split()) >= min_words:
                    if earliest_end.setdefault(run, (doc_id, indices[-1])) < (
                        doc_id,
                        indices[0],
                    ):
                        duplicate_indices.update(range(indices[0], indices[-1] + 1))
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
        results.append(("\n".join(remaining_lines), len(duplicate_indices)))
    return results


def run_line_dedup(spark, texts, *limits):
    deduped_df = remove_repeated_runs(
        create_documents_df(spark, enumerate(texts)), *limits
    )
    return [(row.text, row.removed_lines) for row in sorted(deduped_df.collect())]


@pytest.mark.parametrize("limits", [(3, 9), (1, 50), (4, 1000)])
def test_winnowing_matches_brute_force(spark, limits):
    rng = random.Random(1)
    lines = [
        prose(seed, size) for seed, size in enumerate([1, 1, 2, 2, 3, 4, 5, 6, 10])
    ]
    lines += ["", " ", f" {lines[0]}\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)]
    texts += ["same\n" * 11, texts[7]]
    assert run_line_dedup(spark, texts, *limits) == deduplicate_lines_brute_force(
        texts, *limits
    )


def test_removes_duplicate_passages_and_keeps_short_common_lines(spark):
    passage = prose(1, 40, per_line=5)
    paragraph = prose(2, 51)
    texts = [
        f"Menu\n{passage}\n{paragraph}",
        f"Menu\nown\n{passage}\nend",
        f"a\n{paragraph}\nMenu",
    ]
    assert run_line_dedup(spark, texts) == [
        (texts[0], 0),
        ("Menu\nown\nend", 8),
        ("a\nMenu", 1),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = add_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = remove_repeated_runs(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = Counter(
        (row["doc_id"], row["text"], row["lines"]) for row in records(deduped_df)
    )
    assert actual == Counter(
        (*row, "extra") for row in [*EDGE_CASE_ROWS[:-1], (2**62, "")]
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_empty_input_returns_empty_result(spark):
    assert run_line_dedup(spark, []) == []
