"""Prometheus-style metrics text format: `name{label="text",...} value` lines and `#` comments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from airshed.functions.numbers import DECIMAL_NUMBER
from airshed.functions.text import matches

_METRIC_NAME_PATTERN = r"[a-zA-Z_:][a-zA-Z0-9_:]*+"
_LABEL_PAIR_PATTERN = r'[a-zA-Z_][a-zA-Z0-9_]*+="(?:[^"\\]++|\\[\s\S])*+"'
_VALUE_PATTERN = rf"(?:{DECIMAL_NUMBER}|NaN|[+-]Inf)"
_SAMPLE_PATTERN = rf"{_METRIC_NAME_PATTERN}(?:\{{(?:{_LABEL_PAIR_PATTERN}(?:,{_LABEL_PAIR_PATTERN})*+)?\}})?[ \t]++{_VALUE_PATTERN}"


def clean_line(line: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(line, lit(" \t\r"))


def is_content(line: Column) -> Column:
    """Return true if a cleaned line is neither empty nor a comment."""
    return (line != "") & ~line.startswith("#")


def is_sample(line: Column) -> Column:
    """Return true if a cleaned line is a valid sample. The parsers below assume valid input."""
    return matches(line, _SAMPLE_PATTERN)


def parse_metric_name(line: Column) -> Column:
    """Extract the metric name from a sample line."""
    return regexp_extract(line, _METRIC_NAME_PATTERN, 0)


def parse_sample_labels(line: Column) -> Column:
    """Extract label pairs verbatim, stably sorted by name to give each series a canonical form."""
    return (
        when(
            line.contains('",'),
            _join_sorted_labels(regexp_extract_all(line, lit(_LABEL_PAIR_PATTERN), 0)),
        )
        .when(line.contains("{"), regexp_extract(line, r"(?s)\{(.*)\}", 1))
        .otherwise("")
    )


def add_target_labels(line: Column, job: Column, instance: Column) -> Column:
    """Extract labels like `parse_sample_labels`, adding the scrape target's job and instance.

    Existing labels with those names are prefixed with `exported_`.
    """
    scraped_labels = transform(
        regexp_extract_all(line, lit(_LABEL_PAIR_PATTERN), 0),
        lambda pair: regexp_replace(pair, r"\A(job|instance)=", "exported_$1="),
    )
    return _join_sorted_labels(
        concat(
            scraped_labels,
            array(
                _format_label_pair("job", job), _format_label_pair("instance", instance)
            ),
        )
    )


def parse_sample_value(line: Column) -> Column:
    """Parse the value at the end of a sample line as a double."""
    return substring_index(substring_index(line, " ", -1), "\t", -1).try_cast("double")


def format_sample_name(metric: str, label_name: str, label_value: Column) -> Column:
    """Format a sample name with one label, escaping backslashes, quotes and newlines."""
    return concat(
        lit(f"{metric}{{"), _format_label_pair(label_name, label_value), lit("}")
    )


def format_sample_value(value: Column) -> Column:
    """Format a double with six decimal places, writing infinities as '+Inf' and '-Inf'."""
    return (
        when(value == float("inf"), "+Inf")
        .when(value == float("-inf"), "-Inf")
        .otherwise(format_string("%.6f", value))
    )


def _format_label_pair(label_name: str, label_value: Column) -> Column:
    for char, escaped in (("\\", r"\\"), ('"', r"\""), ("\n", r"\n")):
        label_value = replace(label_value, lit(char), lit(escaped))
    return concat(lit(f'{label_name}="'), label_value, lit('"'))


def _join_sorted_labels(pairs: Column) -> Column:
    def build_sort_key(pair: Column, index: Column) -> Column:
        name = substring_index(pair, "=", 1)
        return struct(name.alias("name"), index.alias("place"), pair.alias("pair"))

    return array_join(sort_array(transform(pairs, build_sort_key))["pair"], ",")
