"""Strict parsing of JSON whose fields may have any type.

A schema declares the objects and arrays of a document. Leaf fields whose type matters are declared
as `variant` and read with `json_string` or `json_number`, which distinguish 7 from "7".
"""

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Sentinel generated randomly on each run so that input documents cannot spoof it.
END_MARKER = uuid4().hex

# JSON types keyed by the first four letters of the type that Spark infers for a value.
_JSON_TYPES = {
    "VOID": "null",
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
}


def parse_object(spark: SparkSession, text: Column | str, schema: str) -> Column:
    """Parse a single well-formed JSON object with the given schema; return null for other input.

    A field that does not match the schema becomes null without affecting other fields. Spark's
    parser stops after the first value and would accept '{} junk', so the text is wrapped in an
    array, followed by a sentinel, and accepted only if the sentinel is the second element.

    Duplicate keys keep their last value. This requires `spark.sql.variant.allowDuplicateKeys`,
    which is enabled here on the session that will run the expression.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{END_MARKER}"]')))

    def unwrap(pair: Column) -> Column:
        has_end_marker = try_variant_get(pair, "$[1]", "string") == END_MARKER
        return when(has_end_marker, try_variant_get(pair, "$[0]", schema))

    return transform(array(wrapped), unwrap)[0]


def json_type(value: Column) -> Column:
    """Return 'null', 'string', 'number', 'boolean', 'array' or 'object'; null if missing."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return type_map[substring(schema_of_variant(value), 1, 4)]


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, otherwise null. No other JSON type casts to binary."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Return a JSON number that fits a double, otherwise null. Strings and booleans are not coerced."""
    # Failed casts are slow, so rule out the common non-numeric types first.
    is_non_numeric = schema_of_variant(value).isin("STRING", "VOID", "BOOLEAN")
    return when(~is_non_numeric, to_json(value).try_cast("double"))


def is_absent(value: Column) -> Column:
    """Return true for a missing field or JSON null."""
    return value.isNull() | is_variant_null(value)
