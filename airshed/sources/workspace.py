"""Working folders and intermediate tables on shared storage that survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from airshed.session import is_local
from airshed.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_working_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"airshed-{label}")
    folder.remove_at_exit()
    return folder.path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage to truncate lineage and survive executor loss."""
    return write_table(df, f"{create_working_folder(df.sparkSession, label)}/rows")
