"""Render each deployment's metrics in the Prometheus text exposition format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    lit,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    when,
    zeroifnull,
)

from airshed.functions.metric_text import (
    is_content,
    format_sample_name,
    format_sample_value,
)
from airshed.operators import runs as run_state
from airshed.operators.snapshots import compute_current_gauges
from airshed.operators.tool_calls import COUNTS, call_counts

# Metric families: (name, type, value column, help text).
_INGESTION_FAMILIES = (
    (
        "ingestion_runs_total",
        "counter",
        "runs_total",
        "Poller runs that have finished.",
    ),
    (
        "ingestion_run_errors_total",
        "counter",
        "run_errors_total",
        "Poller runs that failed.",
    ),
    (
        "ingestion_fetch_errors_total",
        "counter",
        "fetch_errors",
        "Attempts to fetch that failed.",
    ),
    (
        "ingestion_publish_total",
        "counter",
        "published",
        "Snapshots that reached the topic.",
    ),
    (
        "ingestion_publish_errors_total",
        "counter",
        "publish_errors",
        "Failed attempts to publish.",
    ),
    (
        "ingestion_run_duration_seconds",
        "histogram",
        "bucket_counts",
        "How long runs took.",
    ),
    (
        "ingestion_last_success_timestamp_seconds",
        "gauge",
        "last_success_s",
        "Latest good run.",
    ),
    (
        "ingestion_consecutive_failures",
        "gauge",
        "consecutive_failures",
        "Failures since then.",
    ),
    (
        "air_quality_pm25_avg",
        "gauge",
        "pm25_avg",
        "Mean PM2.5 of the last poll that had any.",
    ),
    (
        "air_quality_pm10_avg",
        "gauge",
        "pm10_avg",
        "Mean PM10 of the last poll that had any.",
    ),
    ("air_quality_co_avg", "gauge", "co_avg", "Mean CO of the last poll that had any."),
    (
        "air_quality_updated_at_timestamp_seconds",
        "gauge",
        "updated_at_s",
        "Latest useful poll.",
    ),
)
_TOOL_FAMILIES = (
    ("tool_calls_total", "counter", "calls", "Calls to the serving tools."),
    ("tool_errors_total", "counter", "errors", "Calls that ended in an error."),
    ("tool_duration_ms_sum", "counter", "duration_ms", "Milliseconds spent on calls."),
)


def render_ingestion_pages(
    deployments_df: DataFrame,
    runs_df: DataFrame,
    attempts_df: DataFrame,
    snapshots_df: DataFrame,
) -> DataFrame:
    """Render each deployment's all-time poller metrics as `body`. Missing values default to zero."""
    counter_cols = ("fetch_errors", "publish_errors", "published")
    attempt_totals_df = (
        run_state.count_hourly_attempts(attempts_df)
        .groupBy("deployment_id")
        .agg(*[F.sum(name).alias(name) for name in counter_cols])
    )
    metrics_df = deployments_df.select("deployment_id")
    for source_df in (
        run_state.compute_current_state(runs_df),
        attempt_totals_df,
        compute_current_gauges(snapshots_df),
    ):
        metrics_df = metrics_df.join(source_df, "deployment_id", "left")
    return _render_pages(metrics_df, _INGESTION_FAMILIES)


def render_tool_pages(calls_df: DataFrame) -> DataFrame:
    """Render each deployment's tool metrics as `body`: totals, then calls and errors by tool."""

    def collect_tool_lines(metric_name: str, count_col: str) -> Column:
        line = concat_ws(
            " ", format_sample_name(metric_name, "tool", col("tool")), count_col
        )
        return sort_array(collect_list(when(col(count_col) > 0, line)))

    metrics_df = (
        call_counts(calls_df, "deployment_id", "tool")
        .groupBy("deployment_id")
        .agg(
            *[F.sum(name).alias(name) for name in COUNTS],
            collect_tool_lines("tool_calls_by_tool_total", "calls").alias("call_lines"),
            collect_tool_lines("tool_errors_by_tool_total", "errors").alias(
                "error_lines"
            ),
        )
    )
    return _render_pages(metrics_df, _TOOL_FAMILIES, "call_lines", "error_lines")


def extract_sample_lines(pages_df: DataFrame) -> DataFrame:
    """Split the non-comment lines of rendered pages into `sample` and `value_text`."""
    line = col("line")
    return (
        pages_df.select("deployment_id", explode(split("body", "\n")).alias("line"))
        .filter(is_content(line))
        .select(
            "deployment_id",
            regexp_replace(line, r" [^ ]*+\z", "").alias("sample"),
            substring_index(line, " ", -1).alias("value_text"),
        )
    )


def _render_pages(
    metrics_df: DataFrame, families: tuple, *extra_line_cols: str
) -> DataFrame:
    dtypes = dict(metrics_df.dtypes)

    def format_sample(name: str, value: Column, is_double: bool = False) -> Column:
        number = zeroifnull(value)
        return concat_ws(
            " ", lit(name), format_sample_value(number) if is_double else number
        )

    lines = []
    for name, metric_type, value_col, help_text in families:
        lines.append(lit(f"# HELP {name} {help_text}\n# TYPE {name} {metric_type}"))
        if metric_type == "histogram":
            bounds = enumerate(run_state.DURATION_BOUNDS)
            lines += [
                format_sample(f'{name}_bucket{{le="{le}"}}', metrics_df[value_col][i])
                for i, le in bounds
            ]
            lines.append(
                format_sample(f"{name}_sum", metrics_df["duration_sum"], is_double=True)
            )
            lines.append(format_sample(f"{name}_count", element_at(value_col, -1)))
        else:
            lines.append(
                format_sample(
                    name, metrics_df[value_col], dtypes[value_col] == "double"
                )
            )
    body = concat_ws("\n", *lines, *extra_line_cols, lit(""))
    return metrics_df.select("deployment_id", body.alias("body"))
