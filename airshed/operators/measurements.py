"""Transform Kafka messages into raw-zone and processed-zone rows without a shuffle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from airshed.functions.json_values import END_MARKER, parse_object
from airshed.functions.numbers import shortest_decimal
from airshed.functions.text import is_blank, or_empty
from airshed.functions.times import parse_iso_8601, utc_date, to_utc_ntz
from airshed.operators.relational import prevent_inlining

# Schema of a poller message: one station's results from a single poll.
ENVELOPE_SCHEMA = """struct<
    source: string, country: string, fetched_at: string,
    result: struct<
        location: string, city: string, country: string,
        coordinates: struct<latitude: double, longitude: double>,
        measurements: array<struct<
            parameter: string, value: double, unit: string, lastUpdated: string>>>>"""

_MESSAGE_COLS = ("kafka_partition", "kafka_offset", "kafka_timestamp")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def to_raw_messages(
    messages_df: DataFrame, ingested_at: datetime | Column
) -> DataFrame:
    """Convert each message to a raw-zone row, replacing invalid UTF-8 bytes with U+FFFD."""
    return messages_df.select(
        col("msg_timestamp").alias("kafka_timestamp"),
        col("msg_partition").alias("kafka_partition"),
        col("msg_offset").alias("kafka_offset"),
        make_valid_utf8(col("msg_key").cast("string")).alias("kafka_key"),
        make_valid_utf8(col("msg_value").cast("string")).alias("payload"),
        lit(ingested_at).alias("ingested_at"),
    )


def parse_envelopes(raw_df: DataFrame) -> DataFrame:
    """Add `envelope`, which is null unless the payload is a single well-formed JSON object.

    Nearly all payloads match the schema and are parsed once. Spark's typed parser discards an
    entire array when one element has the wrong type, so a non-conforming payload is first
    rewritten with its mismatched fields set to null. Wrapping the payload with an end marker
    detects trailing text after the object, which the parser would otherwise ignore.
    """
    wrapper_field = f"found_{END_MARKER}"
    wrapped_payload = concat(
        lit(f'{{"{wrapper_field}":['),
        "payload",
        lit(f',{{"source":"{END_MARKER}"}}]}}'),
    )
    wrapper_schema = f"{wrapper_field} array<{ENVELOPE_SCHEMA}>, misfit string"
    parsed_objects = col("frame")[wrapper_field]
    matches_schema = col("frame.misfit").isNull() & (
        get(parsed_objects, 1)["source"] == END_MARKER
    )
    # Without an exponent, -0.0 would be read as a decimal and lose its sign, changing the event id.
    signed_zero_payload = regexp_replace(
        "payload", r'("value"\s*:\s*-0\.0++)(?![\deE])', "$1e0"
    )
    variant_schema = ENVELOPE_SCHEMA.replace("double", "variant")
    sanitized_json = to_json(
        parse_object(raw_df.sparkSession, signed_zero_payload, variant_schema)
    )
    envelope = when(matches_schema, parsed_objects[0]).otherwise(
        from_json(sanitized_json, ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return (
        raw_df.withColumn(
            "frame", from_json(wrapped_payload, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("envelope", prevent_inlining(envelope))
        .drop("frame")
    )


def extract_measurements(raw_df: DataFrame) -> DataFrame:
    """Return one processed-zone row per valid measurement, deduplicated within each message."""
    station_cols = ("country", "city", "location")
    envelopes_df = parse_envelopes(raw_df).select(
        parse_iso_8601(col("envelope.fetched_at")).alias("fetched_at"),
        col("envelope.country").alias("source_country"),
        *[f"envelope.result.{name}" for name in station_cols],
        "envelope.result.coordinates",
        _sort_valid_readings(col("envelope.result.measurements")).alias("readings"),
        *raw_df.columns,
    )
    flattened_df = envelopes_df.withColumn(
        "reading", explode(_deduplicate_sorted_readings(col("readings")))
    ).select(
        "fetched_at",
        "source_country",
        *station_cols,
        "coordinates.*",
        "reading.identity.parameter",
        "reading.identity.value",
        "reading.unit",
        "reading.identity.measurement_time",
        "kafka_timestamp",
        "kafka_partition",
        "kafka_offset",
        "ingested_at",
    )
    return flattened_df.withColumns(
        {
            "event_date": utc_date(
                coalesce("measurement_time", "fetched_at", "ingested_at")
            ),
            "event_id": sha2(event_id_hash_input(), 256),
        }
    )


def event_id_hash_input() -> Column:
    """Build the string whose SHA-256 hash is a processed row's `event_id`. Excludes the unit."""
    return concat_ws(
        "||",
        or_empty("city"),
        or_empty("location"),
        "parameter",
        shortest_decimal(col("value")),
        or_empty(to_utc_ntz("measurement_time").cast("string")),
        col("kafka_partition").cast("string"),
        col("kafka_offset").cast("string"),
    )


def get_rejected_messages(raw_df: DataFrame) -> DataFrame:
    """Return messages that produce no processed rows, each with the first applicable `reason`."""
    measurements = col("envelope.result.measurements")
    parse_failure_reason = when(is_blank("payload"), "empty").otherwise("malformed")
    reason = (
        when(col("envelope").isNull(), parse_failure_reason)
        .when(zeroifnull(array_size(measurements)) == 0, "no_measurements")
        .when(~exists(measurements, _is_valid), "no_valid_measurement")
    )
    rejected_df = (
        parse_envelopes(raw_df)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )
    return rejected_df.select(*_MESSAGE_COLS, "reason", "payload")


def _is_valid(measurement: Column) -> Column:
    return measurement["parameter"].isNotNull() & measurement["value"].isNotNull()


def _sort_valid_readings(measurements: Column) -> Column:
    """Sort a message's valid measurements so duplicates are adjacent and in their original order."""

    def to_reading(measurement: Column, index: Column) -> Column:
        dedup_key = struct(
            measurement["parameter"].alias("parameter"),
            measurement["value"].alias("value"),
            parse_iso_8601(measurement["lastUpdated"]).alias("measurement_time"),
        )
        unit = measurement["unit"]
        return struct(
            dedup_key.alias("identity"), index.alias("place"), unit.alias("unit")
        )

    return sort_array(transform(F.filter(measurements, _is_valid), to_reading))


def _deduplicate_sorted_readings(readings: Column) -> Column:
    return F.filter(
        readings,
        lambda reading, index: ~reading["identity"].eqNullSafe(
            get(readings, index - 1)["identity"]
        ),
    )
