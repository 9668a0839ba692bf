"""Parsing, truncating and formatting timestamps, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    get,
    instr,
    lit,
    pmod,
    regexp_replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_multiply,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from airshed.functions.json_values import json_number, json_string
from airshed.functions.numbers import floor_to
from airshed.functions.text import matches

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_RFC_3339 = rf"{_DATE_PATTERN}[Tt]{_TIME_PATTERN}(?:[Zz]|[+-]\d\d:\d\d)"
_ISO_8601 = (
    rf"{_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_OTHER_ISO_FORMS = (
    (r"\A(\d{8}T\d{4})(\d\d)", "$1:$2"),
    (r"\A(\d{8}T\d\d)(\d\d)", "$1:$2"),
    (r"\A(\d{4})(\d\d)(\d\d)T", "$1-$2-$3T"),
    (r"(?<=:\d\d:\d\d),", "."),
)

# Epoch milliseconds at the start of the years 1 and 10000.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_END_EPOCH_MILLIS = 253_402_300_800_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), DAY) / HOUR).cast("int")


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC date and time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_iso(timestamp_ntz: Column) -> Column:
    """Format like '2025-05-31T08:00:00', adding six fractional digits if microseconds are nonzero."""
    text = translate(timestamp_ntz.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )


def format_rfc_3339(timestamp: Column | str) -> Column:
    """Format like '2025-06-20T08:15:00Z', truncating to whole seconds."""
    return concat(format_iso(to_utc_ntz(floor_time(timestamp, 1))), lit("Z"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null if invalid."""
    return when(matches(text, f"(?!0000){_DATE_PATTERN}"), text.try_cast("date"))


def parse_rfc_3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with full date, time and offset; return null if invalid."""
    return when(matches(text, _RFC_3339), upper(text).try_cast("timestamp"))


def parse_iso_8601(text: Column) -> Column:
    """Parse a timestamp with optional offset (default UTC), seconds and time; return null if invalid.

    The basic format, like '20250601T080000Z', and a decimal comma are also accepted. The text is
    validated first because a cast would interpret '12:30' as a time on the current date.
    """
    extended = text
    for pattern, replacement in _OTHER_ISO_FORMS:
        extended = regexp_replace(extended, pattern, replacement)
    with_time = regexp_replace(extended, rf"\A({_DATE_PATTERN})\z", "$1T00:00")
    with_seconds = regexp_replace(with_time, r"\A(.{16})(?!:)", "$1:00")
    with_zone = regexp_replace(with_seconds, r"\A(.{19}[.\d]*)\z", "$1Z")
    parsed_timestamp = when(
        matches(extended, _ISO_8601), with_zone.try_cast("timestamp")
    )
    return coalesce(parse_rfc_3339(text), parsed_timestamp)


def parse_flexible_time(value: Column) -> Column:
    """Parse a JSON value holding epoch milliseconds, RFC 3339 text or ISO text ending in 'GMT'.

    Milliseconds may be a number or a digit string with a positive value. Other values, and
    timestamps outside the years 1 to 9999, return null.
    """
    text = json_string(value)
    millis_from_text = when(matches(text, r"0*+[1-9]\d*+"), text.try_cast("double"))
    millis = coalesce(json_number(value), millis_from_text).try_cast("long")
    parsed_timestamp = parse_rfc_3339(regexp_replace(text, r"GMT\z", "Z"))
    micros = coalesce(try_multiply(millis, lit(1000)), unix_micros(parsed_timestamp))
    valid_micros = F.filter(
        array(micros),
        lambda x: (x >= _MIN_EPOCH_MILLIS * 1000) & (x < _END_EPOCH_MILLIS * 1000),
    )
    return timestamp_micros(get(valid_micros, 0))
