"""Queries that run each operator on its full table, given a Spark session and a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, crc32, lit, size

from airshed.llm import (
    decontamination,
    importance,
    line_dedup,
    packing,
    pseudo_likelihood,
    quality_rules,
    simhash,
    tables,
    token_files,
    toxicity,
    warc,
)
from airshed.sources.workspace import create_working_folder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = packing.split_into_chunks(tables.read_documents(spark, data_dir))
    return packing.pack(_with_checksum(chunks))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = tables.read_documents(spark, data_dir)
    model = toxicity.fit(
        documents, tables.read(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    labels = tables.read(spark, data_dir, "labels")
    return quality_rules.evaluate_quality(
        tables.read_documents(spark, data_dir), labels
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a network trained on all documents."""
    documents = tables.read_documents(spark, data_dir)
    return pseudo_likelihood.score(documents, pseudo_likelihood.fit(documents))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting high-quality text."""
    labels = tables.read(spark, data_dir, "labels")
    return importance.select_by_quality(tables.read_documents(spark, data_dir), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    documents = tables.read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_runs(documents)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(tables.read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    matches_df = decontamination.find_benchmark_items(
        tables.read_documents(spark, data_dir), benchmark
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        col("matches.item_id").alias("item_ids"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    output_dir = create_working_folder(spark, "warc")
    warc.write(tables.read(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    return warc.index(warc.scan(spark, output_dir)).drop("file", "offset", "length")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and read back each document's location and checksum."""
    output_dir = create_working_folder(spark, "tokens")
    token_files.write(tables.read(spark, data_dir, "documents"), output_dir)
    return _with_checksum(token_files.read(spark, output_dir))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
