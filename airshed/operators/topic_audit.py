"""Topic audits: expected hourly batch output, offset gaps and schema drift."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_diff,
    explode,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_seconds,
    transform,
    try_subtract,
    try_variant_get,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from airshed.functions.json_values import json_type, parse_object
from airshed.functions.times import DAY, HOUR, floor_time, add_seconds, utc_date
from airshed.operators.city_days import rollup
from airshed.operators.measurements import (
    ENVELOPE_SCHEMA,
    extract_measurements,
    to_raw_messages,
)
from airshed.operators.timelines import Timeline, collapse_consecutive_rows

_OFFSET_BLOCK_BITS = 14
_JSON_OBJECT_SCHEMA = "map<string, variant>"


def compute_hourly_partials(messages_df: DataFrame) -> DataFrame:
    """Compute the curated partial aggregates for a job that runs at the end of every hour."""
    batch_end = add_seconds(floor_time("msg_timestamp", HOUR), HOUR)
    processed_df = extract_measurements(to_raw_messages(messages_df, batch_end))
    partials_df = rollup(
        processed_df.withColumnRenamed("ingested_at", "snapshot_ts"), "snapshot_ts"
    )
    return partials_df.withColumn("snapshot_date", utc_date("snapshot_ts"))


def days_late() -> Column:
    """Return days from a partial's event date to its batch start; negative for future readings."""
    return date_diff(utc_date(add_seconds("snapshot_ts", -HOUR)), "event_date")


def count_rows_by_run(raw_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return row counts and offset ranges per topic partition and run (`ingested_at`)."""
    run_keys = ["kafka_partition", "ingested_at"]
    raw_stats_df = raw_df.groupBy(*run_keys).agg(
        count("*").alias("raw_rows"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )
    processed_count = zeroifnull("count").alias("processed_rows")
    joined_df = raw_stats_df.join(
        processed_df.groupBy(*run_keys).count(), run_keys, "left"
    )
    return joined_df.select(
        *run_keys, "raw_rows", processed_count, "first_offset", "last_offset"
    )


def count_hourly_batch_rows(messages_df: DataFrame) -> DataFrame:
    """Count the rows each hourly batch adds to each zone, including hours without messages."""
    batch_starts_df = messages_df.select(
        floor_time("msg_timestamp", HOUR).alias("batch_start")
    )
    raw_counts_df = batch_starts_df.groupBy("batch_start").agg(
        count("*").alias("raw_rows")
    )
    output_counts_df = (
        compute_hourly_partials(messages_df)
        .groupBy(add_seconds("snapshot_ts", -HOUR).alias("batch_start"))
        .agg(
            F.sum("sample_count").alias("processed_rows"),
            count("*").alias("curated_rows"),
        )
    )
    count_cols = ("raw_rows", "processed_rows", "curated_rows")
    return (
        _build_hour_spine(batch_starts_df)
        .unionByName(raw_counts_df, allowMissingColumns=True)
        .unionByName(output_counts_df, allowMissingColumns=True)
        .groupBy("batch_start")
        .agg(
            F.max("batch_id").alias("batch_id"),
            when(count("raw_rows") > 0, "ok").otherwise("empty").alias("status"),
            *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
        )
        .select("batch_id", "batch_start", "status", *count_cols)
    )


def _build_hour_spine(batch_starts_df: DataFrame) -> DataFrame:
    """Enumerate hours from the first batch to the last, exploding by day to keep arrays small."""
    epoch_seconds = unix_seconds("batch_start")
    first_start = col("first")
    last_start = col("last")
    day_end = least(col("day") + DAY - HOUR, last_start)
    return (
        batch_starts_df.agg(
            F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last")
        )
        .withColumn("day", explode(sequence(first_start, last_start, lit(DAY))))
        .withColumn("hour", explode(sequence("day", day_end, lit(HOUR))))
        .select(
            ((col("hour") - first_start) / HOUR).cast("long").alias("batch_id"),
            timestamp_seconds("hour").alias("batch_start"),
        )
    )


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find the missing offset ranges between messages in each topic partition."""
    timeline = Timeline(
        keys=["msg_partition"],
        order=["msg_offset", "msg_timestamp"],
        block=shiftright("msg_offset", _OFFSET_BLOCK_BITS),
    )
    segments_df = collapse_consecutive_rows(
        messages_df,
        timeline,
        adjacent=lambda earlier, later: later["msg_offset"] - 1
        <= earlier["msg_offset"],
        keep=col("following").isNotNull(),
    )
    prev_offset = col("last.msg_offset")
    next_offset = col("following.msg_offset")
    return segments_df.select(
        col("msg_partition").alias("kafka_partition"),
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        try_subtract(next_offset - 1, prev_offset).alias("missing_count"),
        col("last.msg_timestamp").alias("before_timestamp"),
        col("following.msg_timestamp").alias("after_timestamp"),
    )


def profile_envelope_fields(raw_df: DataFrame) -> DataFrame:
    """Count envelope fields by path and JSON type, and flag paths that are not in the schema."""
    envelope = col("top")
    result = col("top")["result"]
    coordinates = try_variant_get(result, "$.coordinates", _JSON_OBJECT_SCHEMA)
    measurements = try_variant_get(
        result, "$.measurements", f"array<{_JSON_OBJECT_SCHEMA}>"
    )

    def tag_with_prefix(prefix: str, fields: Column) -> Column:
        return struct(lit(prefix).alias("prefix"), fields.alias("fields"))

    json_objects = concat(
        array(
            tag_with_prefix("", envelope),
            tag_with_prefix("result.", result.try_cast(_JSON_OBJECT_SCHEMA)),
            tag_with_prefix("result.coordinates.", coordinates),
        ),
        transform(
            coalesce(measurements, array()),
            lambda item: tag_with_prefix("result.measurements[].", item),
        ),
    )
    known_paths = list(_iter_field_paths(DataType.fromDDL(ENVELOPE_SCHEMA)))
    parsed_payload = parse_object(raw_df.sparkSession, "payload", _JSON_OBJECT_SCHEMA)
    return (
        raw_df.select("kafka_timestamp", parsed_payload.alias("top"))
        .select("kafka_timestamp", inline(json_objects))
        .select("kafka_timestamp", "prefix", explode("fields").alias("name", "value"))
        .groupBy(
            concat("prefix", "name").alias("path"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .withColumn("known", col("path").isin(known_paths))
        .select("path", "json_type", "occurrences", "known", "first_seen", "last_seen")
    )


def _iter_field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema.fields:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _iter_field_paths(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, ArrayType):
            yield from _iter_field_paths(
                field.dataType.elementType, f"{prefix}{field.name}[]."
            )
