"""Parsing, rounding and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    pmod,
    regexp_replace,
    rint,
    signum,
    when,
)

from airshed.functions.text import matches

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def round_for_comparison(mean: Column | str) -> Column:
    """Round to six decimal places so that summation order does not affect ranks or threshold checks."""
    return F.round(mean, 6)


def floor_to(value: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return value - pmod(value, step)


def ceil_to(value: Column, step: Column | int) -> Column:
    """Round an integer up to a multiple of `step`."""
    return value + pmod(-value, step)


def parse_decimal(text: Column) -> Column:
    """Strictly parse a decimal number. A plain cast would also accept ' 1', '1d' or 'NaN'."""
    return when(matches(text, DECIMAL_NUMBER), text.try_cast("double"))


def shortest_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string: '12.0', '4.0E-4', '1.25E7'.

    Before Java 19, a cast emits extra digits for some very large and very small numbers
    (2e23 as '1.9999999999999998E23'). Hash IDs are built from this string and must be stable across
    JVMs, so long scientific notation is reformatted with the fewest digits that round-trip.
    """
    text = value.cast("string")
    candidates = [format_string(f"%.{precision}E", value) for precision in (14, 15, 16)]
    shortest = coalesce(
        *[
            when(candidate.try_cast("double") == value, candidate)
            for candidate in candidates
        ]
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    is_plain_notation = F.abs(value).between(1e-3, 1e7)
    return when(is_plain_notation | (length(text) < 18), text).otherwise(normalized)


def one_decimal(value: Column) -> Column:
    """Format to one decimal place like C's `%.1f`: only exact ties, such as 1.25, round to even.

    Java would treat 0.15 as a tie although that double lies just below it. Multiplying by 8 and
    by 2 is exact, so `rounding_error` recovers the error from multiplying by 10, and its sign
    breaks false ties.
    """
    tenths = value * 10
    rounding_error = (value * 8 - tenths) + value * 2
    tie_correction = when(
        F.abs(tenths % 1) == 0.5, signum(rounding_error) / 4
    ).otherwise(0.0)
    return format_string("%.1f", rint(tenths + tie_correction) / 10)
