"""Compact processed measurements into a few files per date, removing duplicates from retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airshed.operators.date_layout import DateLayout
from airshed.operators.readings import deduplicate_events
from airshed.sources.zones import Zone


def compact(measurements_df: DataFrame, target_path: str) -> DataFrame:
    """Write the compacted zone to a new folder and report row counts per date before and after.

    The input is not modified, so readers can be switched over once the report has been verified.
    """
    spark = measurements_df.sparkSession
    target = Zone(target_path, measurements_df.schema.toDDL(), "event_date")
    if target.exists(spark):
        raise FileExistsError(f"the compacted zone needs a new folder: {target_path}")
    date_layout = DateLayout(measurements_df)
    target.append(deduplicate_events(measurements_df, dates=date_layout), gathered=True)

    before_df = date_layout.rows_per_date("rows_before")
    after_df = (
        target.read(spark)
        .groupBy("event_date")
        .agg(
            count("*").alias("rows_after"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return before_df.join(after_df, "event_date", "left").fillna(0, ["rows_after"])
