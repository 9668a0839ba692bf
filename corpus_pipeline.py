"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve the input columns, including extra ones. Null text is treated as empty, a null
`doc_id` is treated as a regular ID, and empty input produces empty output.

When run as a script, it saves each stage's output and resumes from there after a restart.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from airshed.llm import decontamination, line_dedup, packing, simhash, tables, toxicity
from airshed.llm.stages import run_stages
from airshed.session import get_session
from airshed.sources.workspace import create_working_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any scoring 0.7 or higher.

    Nothing is dropped if there are no toxic labels. Duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, tables.read(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence, and drop emptied documents.

    `n_chars`, if present, is recomputed for changed text. Already blank documents are kept.
    """
    input_df = docs.select(struct("*").alias("original"), "doc_id", "text")
    is_changed = col("removed_lines") > 0
    deduped_df = line_dedup.remove_repeated_runs(input_df).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("original.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Duplicate rows share a cluster, as do all texts with no words.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, returning one row per chunk with its token IDs and position.

    `packing.sequences` concatenates these chunks into full sequences.
    """
    return packing.pack(packing.split_into_chunks(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, saving outputs in the shared working directory."""
    *_, last_stage = run_stages(
        spark, STAGES, sf_dir, create_working_folder(spark, "corpus")
    )
    return last_stage.rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages with no saved output, and print each stage's name, row count and path."""
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="keeps the table of every stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session("corpus-pipeline")
    for stage in run_stages(spark, STAGES, args.data, args.output):
        print(stage.name, stage.rows.count(), stage.path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
