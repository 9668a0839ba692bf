"""Quality filtering with two fixed rules and isolation forest anomaly detection on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, greatest, lit, xxhash64

from airshed.llm import labels as labelling
from airshed.llm import rule_statistics, tasks, trees
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Use ratios as features so that document length alone is never flagged as an anomaly.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_marks", "word_chars"),
)

_SCORE_DIGITS = 4
_UNCALIBRATED_THRESHOLD = 0.6


def compute_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `rule_statistics.STATISTICS` per row. All are 0 for null text."""
    schema = ", ".join(f"{name} long" for name in rule_statistics.STATISTICS)
    counts = tasks.map_texts(rule_statistics.count, schema).alias("counts")
    return documents.select("doc_id", counts).select("doc_id", "counts.*")


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    tree_count: int = 200,
    rows_per_tree: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return per-row statistics, `base_failed`, `anomaly_score` (0 to 1), `threshold` and `kept`.

    A text fails the base rules if it has fewer than 20 words (including null and empty text) or if
    more than 30% of its words are in repeated n-grams. Other texts are kept unless their score
    exceeds the threshold.

    As the algorithm requires, each tree is fitted on a subsample of `rows_per_tree` rows, drawn
    uniformly from the rows that pass the base rules. The threshold minimises classification errors
    over all passing rows that have `labels` (`doc_id`, `quality`). Null labels are ignored, and the
    threshold defaults to 0.6 unless both classes are present.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    stats_df = materialize(compute_statistics(documents), "rule-statistics")
    stats_df = stats_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    valid_df = stats_df.filter("NOT base_failed")

    features = array(*(col(num) / greatest(denom, lit(1)) for num, denom in _RATIOS))
    shuffled_df = valid_df.orderBy(xxhash64(lit(seed), *stats_df.columns))
    sampled_df = shuffled_df.limit(tree_count * rows_per_tree)
    feature_matrix = tasks.to_matrix(
        sampled_df.select(features).toArrow()[0], len(_RATIOS)
    )
    forest = trees.fit_isolation_forest(feature_matrix, tree_count, rows_per_tree, seed)

    score = _anomaly_score(forest, features)
    labelled_df = join_lookup(
        valid_df, labelling.clean_labels(labels, "quality").hint("merge"), ["doc_id"]
    )
    threshold = _calibrate_threshold(labelled_df.select(score.alias("score"), "label"))
    scored_df = stats_df.withColumns(
        {"anomaly_score": score, "threshold": lit(threshold)}
    )
    return scored_df.withColumn(
        "kept", expr("NOT base_failed AND anomaly_score <= threshold")
    )


def _anomaly_score(forest: trees.Trees, features: Column) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        path_length = forest.total(tasks.to_matrix(batch, len(_RATIOS)))
        return pa.array(np.round(2**-path_length, _SCORE_DIGITS))

    return tasks.map_column(score_batch, "double", features)


def _calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the highest threshold that minimises errors, as the midpoint of two adjacent scores."""
    counts = [
        count_if(col("label") == label).alias(f"label_{label}") for label in (0, 1)
    ]
    # Scores are rounded, so this collects at most 10,001 rows regardless of the number of labels.
    table = labelled_df.groupBy("score").agg(*counts).toArrow().sort_by("score")
    scores, negatives, positives = (column.to_numpy() for column in table.columns)
    if not (negatives.any() and positives.any()):
        return _UNCALIBRATED_THRESHOLD
    errors = np.cumsum(negatives - positives)
    cutoff_idx = np.flatnonzero(errors == errors.min())[-1]
    return float(scores[cutoff_idx : cutoff_idx + 2].mean())
