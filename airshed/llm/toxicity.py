"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    pmod,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    xxhash64,
)

from airshed.llm import labels as labelling
from airshed.llm import tasks, trees
from airshed.llm.toxicity_features import FEATURES, Lexicon, extract_features, terms
from airshed.operators.relational import join_lookup

THRESHOLD = 0.7

_NUM_FOLDS = 4
_TOP_TERMS_PER_EXAMPLE = 5
_MIN_STRENGTH = 0.15


class Model(NamedTuple):
    """A fitted toxicity model. It can be pickled and used to score any other table."""

    lexicon: Lexicon
    classifier: trees.Classifier


def fit(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> Model:
    """Fit a lexicon and a calibrated tree classifier on `labels` (`doc_id`, `toxic`).

    Training uses a uniform sample of at most `max_rows` labelled documents, deduplicated by text.
    Null labels and ids are ignored. With a single class, the model predicts that class for every
    text; with no labels, it predicts 0.

    The lexicon is learned from the data, so it supports any language the labels cover. Training
    features use out-of-fold lexicons to avoid target leakage and match how unseen texts are scored.
    """
    examples = labelling.sample_examples(
        documents, labelling.clean_labels(labels, "toxic"), max_rows, seed
    )
    examples = examples.withColumn("example", xxhash64("text"))
    examples = examples.withColumn("fold", pmod("example", _NUM_FOLDS).cast("int"))
    *out_of_fold_lexicons, full_lexicon = _build_lexicons(examples)

    def featurise_fold(fold: int) -> DataFrame:
        lexicon = out_of_fold_lexicons[fold]
        vector = tasks.map_texts(
            lambda texts: tasks.to_lists(extract_features(texts, lexicon)),
            "array<double>",
        )
        return (
            examples.filter(col("fold") == fold).withColumn("row", vector).drop("text")
        )

    table = (
        reduce(DataFrame.union, map(featurise_fold, range(_NUM_FOLDS)))
        .toArrow()
        .sort_by("example")
    )
    features = tasks.to_matrix(table["row"], len(FEATURES))
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    return Model(full_lexicon, trees.fit_classifier(features, targets, folds, seed))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic. Null text is treated as empty."""
    return documents.withColumn("score", _predict_probability(model))


def drop_toxic(
    documents: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, without adding a score column."""
    return documents.filter(_predict_probability(model) < threshold)


def _predict_probability(model: Model) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.classifier.probability(extract_features(texts, model.lexicon))
        )

    return tasks.map_texts(predict_batch, "double")


def _build_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Build an out-of-fold lexicon for each fold, followed by one from all examples.

    Each toxic example contributes only its top few words and stems by strength. This excludes rare
    benign words in heavily duplicated toxic texts and bounds the lexicon size by the example count.
    """
    base_rate = min(examples.agg(avg("label")).first()[0] or 0, 0.99)
    term = explode(tasks.map_texts(terms, "array<long>")).alias("term")

    def compute_strength(held_out_fold: int) -> Column:
        is_train = col("fold") != held_out_fold
        lower_bound = _wilson_lower_bound(
            count_if(is_train & (col("label") == 1)), count_if(is_train)
        )
        return (lower_bound - base_rate) / (1 - base_rate)

    candidates = (
        examples.select("fold", "label", term)
        .groupBy("term")
        .agg(array(*map(compute_strength, range(_NUM_FOLDS + 1))).alias("strengths"))
        .select("term", posexplode("strengths").alias("left_out", "strength"))
        .filter(col("strength") >= _MIN_STRENGTH)
    )
    toxic_terms = join_lookup(
        examples.filter("label = 1").select("example", "fold", term),
        candidates,
        ["term"],
    )
    window = Window.partitionBy("example", "left_out", col("term").bitwiseAND(1))
    rank = row_number().over(window.orderBy(desc("strength"), "term"))
    top_terms = toxic_terms.filter("fold != left_out").withColumn("place", rank)
    top_terms = top_terms.filter(col("place") <= _TOP_TERMS_PER_EXAMPLE)
    table = (
        top_terms.select("left_out", "term", "strength")
        .distinct()
        .toArrow()
        .sort_by("term")
    )
    held_out, hashes, strengths = (column.to_numpy() for column in table.columns)
    return [
        Lexicon(hashes[held_out == n], strengths[held_out == n])
        for n in range(_NUM_FOLDS + 1)
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2), or null for zero trials."""
    spread = sqrt(try_divide(successes * (trials - successes), trials) + 1)
    return (successes + 2 - 2 * spread) / (trials + 4)
