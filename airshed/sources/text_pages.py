"""Read and write metrics pages as text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, split, substring_index

# Comment lines that delimit a page, so that one file can hold multiple pages.
_PAGE_HEADER_PREFIX = "# deployment_id "
_PAGE_FOOTER = "# EOF\n"


def write_pages(pages_df: DataFrame, path: str, file_per_page: bool = False) -> None:
    """Write each deployment's `body` to a new folder.

    By default pages share files, which scales to any number of deployments. With `file_per_page`,
    each page gets a `deployment_id=N` partition with one file, ready to be served to a scraper.
    """
    page_text = concat(
        lit(_PAGE_HEADER_PREFIX), "deployment_id", lit("\n"), "body"
    ).alias("value")
    if file_per_page:
        writer = pages_df.select("deployment_id", page_text).write.partitionBy(
            "deployment_id"
        )
    else:
        writer = pages_df.select(page_text).write
    writer.text(path, lineSep=_PAGE_FOOTER)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each page's `deployment_id` and `body` from a partitioned or unpartitioned folder."""
    parts = split("value", "\n", 2)
    return spark.read.text(path, lineSep=_PAGE_FOOTER, recursiveFileLookup=True).select(
        substring_index(parts[0], " ", -1).cast("long").alias("deployment_id"),
        parts[1].alias("body"),
    )
