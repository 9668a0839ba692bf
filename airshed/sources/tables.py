"""Input table schemas and readers. Each table is a file or folder `NAME.parquet` in `data_dir`."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.sources.files import Folder

SCHEMAS = {
    "topic_messages": """
        msg_offset bigint, msg_partition bigint, msg_timestamp timestamp, msg_key binary,
        msg_value binary""",
    "archived_measurements": """
        kafka_offset bigint, kafka_partition bigint, kafka_timestamp timestamp,
        fetched_at timestamp, source_country string, country string, city string, location string,
        latitude double, longitude double, parameter string, value double, unit string,
        measurement_time timestamp, ingested_at timestamp, event_date date""",
    "curated_partials": """
        event_date date, city string, parameter string, unit string, avg_value double,
        max_value double, min_value double, sample_count bigint, last_measurement_time timestamp,
        snapshot_ts timestamp, snapshot_date date""",
    "deployments": """
        deployment_id bigint, country string, city string, location_limit bigint,
        poll_interval_s bigint""",
    "location_pages": """
        poll_id bigint, deployment_id bigint, requested_at timestamp, http_status int,
        body string""",
    "sensor_pages": """
        request_id bigint, poll_id bigint, request_path string, requested_at timestamp,
        http_status int, body string""",
    "poll_runs": """
        run_id bigint, deployment_id bigint, finished_at timestamp, duration_s double,
        succeeded boolean""",
    "poll_attempts": """
        run_id bigint, deployment_id bigint, stage string, record_no bigint, attempt_no bigint,
        attempted_at timestamp, succeeded boolean""",
    "tool_calls": """
        call_id bigint, deployment_id bigint, tool string, called_at timestamp,
        duration_ms bigint, is_error boolean, arg_city string, arg_sql string, arg_job string,
        arg_date string""",
    "status_probes": """
        probe_id bigint, deployment_id bigint, probed_at timestamp, lag_body string,
        storage_body string, jobs_body string""",
    "metric_scrapes": """
        scrape_id bigint, deployment_id bigint, job string, target string, scraped_at timestamp,
        body string""",
    "metric_samples": """
        deployment_id bigint, metric string, labels string, sampled_at timestamp, value double""",
}

_SPLITTABLE_BYTES_PER_CORE = 32 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table."""
    return f"{data_dir}/{table_name}.parquet"


def create_small_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame, empty by default, whose size is known to the optimizer.

    Using Arrow avoids the Python workers that a list of rows would need.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON or text documents, partitioned for parallel parsing."""
    return repartition_for_parsing(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition the documents read from `path` if needed to parse them on all cores.

    Documents compress well, so even a small file can be expensive to parse. A table too small to
    split across the cores is repartitioned by its first column; a larger one is returned as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = Folder(df.sparkSession, path).size()
    if num_files >= cores or size_bytes >= cores * _SPLITTABLE_BYTES_PER_CORE:
        return df
    return df.repartition(cores, df.columns[0])
