"""Input table readers. Each table is a file or directory `NAME.parquet` in the data directory.

documents   doc_id, text and any other columns
labels      doc_id, quality (1 is good), toxic (1 is toxic), for a subset of the documents
benchmark   item_id, text
pages       page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.tables import repartition_for_parsing, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_for_parsing(
        read(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )
