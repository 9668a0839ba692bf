"""Test column expressions against Python's built-in formatting and parsing."""

import json
import struct
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json, unix_micros

from airshed.functions import json_values, numbers, text, times
from airshed.sources.tables import create_small_table
from tests.helpers import at, records, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Provide a helper that evaluates an expression on each value, with ANSI mode on and off."""

    def evaluate(function, values, data_type="string"):
        df = create_small_table(spark, f"x {data_type}", zip(values))
        return [row["y"] for row in records(df.select(function(col("x")).alias("y")))]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def assert_function_results(apply, function, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(function, list(cases), data_type))) == cases


def test_strip_removes_only_unicode_whitespace(apply):
    assert_function_results(
        apply,
        text.strip,
        {"\u3000\t a b\u00a0\n\x85": "a b", "\u200bx\x1f": "\u200bx\x1f"},
    )


def test_shortest_decimal_matches_python_repr_digits(apply):
    def format_expected(value: float) -> str:
        if value == 0 or 1e-3 <= abs(value) < 1e7:
            return repr(value)
        digits, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
        return f"{digits if '.' in digits else digits + '.0'}E{int(exponent)}"

    rng = Random(1)
    values = [
        12.0,
        -0.0,
        4e-4,
        1e-3,
        1e7,
        1.25e7,
        2e23,
        1e23,
        2.82879384806159e17,
        2.0**60,
    ]
    values += [
        float(f"{rng.randint(1, 999)}e{rng.randint(-30, 30)}") for _ in range(2000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 15) for _ in range(2000)]
    assert apply(numbers.shortest_decimal, values, "double") == list(
        map(format_expected, values)
    )


def test_shortest_decimal_round_trips_random_bit_patterns(apply):
    values = [
        value for (value,) in struct.iter_unpack("d", Random(2).randbytes(16_000))
    ]
    values = [value for value in values if value == value]
    assert list(map(float, apply(numbers.shortest_decimal, values, "double"))) == values


def test_one_decimal_rounds_only_exact_ties_to_even(apply):
    values = [step / 20 for step in range(-60, 400)] + [1234.75, 1e15]
    assert apply(numbers.one_decimal, values, "double") == [
        f"{value:.1f}" for value in values
    ]


def test_parse_decimal_accepts_only_numeric_strings(apply):
    valid_cases = {"7": 7.0, "-.5": -0.5, "+7.": 7.0, "1e2": 100.0}
    invalid_cases = dict.fromkeys([" 1", "1\n", "1d", "NaN", "", "."])
    assert_function_results(apply, numbers.parse_decimal, valid_cases | invalid_cases)


def test_parse_iso_8601_defaults_to_utc(apply):
    noon = at("2025-06-01T12:00")
    valid = ["2025-06-01T12:00", "2025-06-01 12:00:00", "2025-06-01T12:00Z"]
    valid += [
        "2025-06-01T19:00+07",
        "2025-06-01T17:30:00+0530",
        "2025-06-01T11:00:00.0-01:00",
    ]
    valid += ["20250601T120000Z", "20250601T1730+0530", "2025-06-01T12:00:00,0Z"]
    invalid = ["", "2025", "12:30", "2025-02-30", "2025-06-01T25:00:00Z", "today", None]
    cases = dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    assert_function_results(
        apply, times.parse_iso_8601, cases | {"2025-06-01": at("2025-06-01")}
    )


def test_formats_timestamps_in_utc_across_dst_transitions(apply):
    iso_strings = [
        "2025-03-09T02:30:00",
        "2025-11-02T04:00:00.250000",
        "1969-12-31T23:59:59.000001",
    ]
    cases = {at(iso_string): iso_string for iso_string in iso_strings}
    assert_function_results(
        apply, lambda x: times.format_iso(times.to_utc_ntz(x)), cases, "timestamp"
    )


def test_parse_flexible_time_accepts_only_years_1_to_9999(apply):
    cases = {
        "1500.9": 1_500_000,
        "0": 0,
        '"0"': None,
        '"001500"': 1_500_000,
        '"1970-01-01T00:00:01.5GMT"': 1_500_000,
        '"1970-01-01T00:00:01"': None,
        "true": None,
        "253402300799999": 253402300799999000,
        "253402300800000": None,
        '"0000-12-31T00:00:00Z"': None,
        "1e300": None,
    }
    assert_function_results(
        apply, lambda x: unix_micros(times.parse_flexible_time(parse_json(x))), cases
    )


def test_parse_object_accepts_only_one_complete_json_object(spark, apply):
    # The malformed JSON documents are synthetic test data.
    invalid = [
        '{"a":1} x',
        '{"a":1}]',
        "{},{}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "[{}]",
        "null",
    ]
    invalid += ['{},"end of document"', '{},"end of document"]']
    valid = ["{}", ' {"a":[1]}\n', '{"b":1,"b":2}']
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")

    def is_object(x):
        return json_values.parse_object(spark, x, "struct<a: variant>").isNotNull()

    assert_function_results(
        apply, is_object, dict.fromkeys(invalid, False) | dict.fromkeys(valid, True)
    )
