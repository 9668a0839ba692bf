"""Clean labels and draw size-limited samples of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from airshed.llm.tasks import sanitised_text
from airshed.sources.workspace import materialize


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping nulls and resolving conflicts to 1."""
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a uniform sample of at most `max_rows` labels, small enough for a broadcast join."""
    return broadcast(
        labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(max_rows)
    )


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Materialize a sample of (`text`, `label`) examples, deduplicated by id and then by text.

    Only the sampled texts are shuffled.
    """
    texts_df = documents.select("doc_id", sanitised_text().alias("text"))
    sampled_df = texts_df.join(sample(labels, max_rows, seed), "doc_id")
    deduped_df = sampled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(
        deduped_df.groupBy("text").agg(F.max("label").alias("label")), "examples"
    )
