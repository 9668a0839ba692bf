"""Parse scraped metrics pages into samples, and compute target uptime and histogram quantiles."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from airshed.functions import metric_text
from airshed.functions.numbers import is_finite
from airshed.operators.relational import prevent_inlining
from airshed.operators.runs import DURATION_BOUNDS

TARGET_KEYS = ("deployment_id", "job", "target")
DURATION_BUCKET_METRIC = "ingestion_run_duration_seconds_bucket"


def extract_page_lines(scrapes: DataFrame) -> DataFrame:
    """Return one row per non-empty, non-comment `line`, with `line_no` and `is_sample`."""
    line = col("line")
    return (
        scrapes.select("*", posexplode(split("body", "\n")).alias("line_no", "line"))
        .drop("body")
        .withColumns(
            {"line_no": col("line_no") + 1, "line": metric_text.clean_line(line)}
        )
        .filter(metric_text.is_content(line))
        .withColumn("is_sample", metric_text.is_sample(line))
    )


def parse_samples(scrapes: DataFrame) -> DataFrame:
    """Return one row per valid sample line, using the scrape time as its timestamp."""
    line = col("line")
    return (
        extract_page_lines(scrapes)
        .filter("is_sample")
        .select(
            "scrape_id",
            "line_no",
            *TARGET_KEYS,
            metric_text.parse_metric_name(line).alias("metric"),
            metric_text.parse_sample_labels(line).alias("labels"),
            col("scraped_at").alias("sampled_at"),
            metric_text.parse_sample_value(line).alias("value"),
        )
    )


def rejected_lines(scrapes: DataFrame) -> DataFrame:
    """Return the non-empty lines that are neither valid samples nor comments."""
    lines = extract_page_lines(scrapes).filter(~col("is_sample"))
    return lines.select("scrape_id", "line_no", *TARGET_KEYS, "scraped_at", "line")


def is_up() -> Column:
    """Check whether a scrape returned a page with no rejected lines."""
    return col("body").isNotNull() & forall(_content_lines(), metric_text.is_sample)


def with_series(scrapes: DataFrame) -> DataFrame:
    """Replace `body` with the parallel arrays `series` (metric and labels) and `values`.

    Labels include the target labels. Every scrape has an `up` series; other series are included
    only if the target is up. Duplicate series keep their first occurrence, with the synthetic `up`
    taking precedence. No shuffle is required.
    """

    def parse_sample(line: Column, index: Column) -> Column:
        labels = metric_text.add_target_labels(line, col("job"), col("target"))
        series = struct(
            metric_text.parse_metric_name(line).alias("metric"), labels.alias("labels")
        )
        value = metric_text.parse_sample_value(line)
        return struct(
            series.alias("series"), index.alias("place"), value.alias("value")
        )

    def is_first_occurrence(sample: Column, index: Column) -> Column:
        return ~sample["series"].eqNullSafe(get("listed", index - 1)["series"])

    lines = when(is_up(), array_prepend(_content_lines(), "up 1")).otherwise(
        lit(["up 0"])
    )
    parsed = scrapes.withColumn(
        "listed", prevent_inlining(sort_array(transform(lines, parse_sample)))
    )
    return (
        parsed.withColumn("listed", F.filter("listed", is_first_occurrence))
        .withColumns({"series": col("listed.series"), "values": col("listed.value")})
        .drop("body", "listed")
    )


def _content_lines() -> Column:
    lines = transform(split("body", "\n"), metric_text.clean_line)
    return F.filter(lines, metric_text.is_content)


def compute_target_uptime(scrapes: DataFrame) -> DataFrame:
    """Compute each target's uptime ratio and current status."""
    return (
        scrapes.withColumn("up", is_up())
        .groupBy(*TARGET_KEYS)
        .agg(
            F.count("*").alias("scrapes"),
            count_if("up").alias("up_scrapes"),
            (count_if("up") / F.count("*")).alias("up_ratio"),
            max_by("up", struct("scraped_at", "scrape_id")).alias("up_now"),
            F.max(when(col("up"), col("scraped_at"))).alias("last_up_at"),
        )
    )


def estimate_duration_quantiles(
    samples: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Interpolate run-duration quantiles from each complete and consistent scraped histogram."""
    bucket_names = [f"bucket_{index}" for index in range(len(DURATION_BOUNDS))]
    buckets = [
        F.max(when(col("labels") == f'le="{bound}"', col("value"))).alias(name)
        for bound, name in zip(DURATION_BOUNDS, bucket_names)
    ]
    counts = [lit(0.0), *map(col, bucket_names)]
    run_count = counts[-1]
    is_consistent = (
        (col("lines") == len(bucket_names)) & is_finite(run_count) & (run_count > 0)
    )
    for lower, upper in pairwise(counts):
        is_consistent &= lower <= upper
    return (
        samples.filter(col("metric") == DURATION_BUCKET_METRIC)
        .groupBy("scrape_id")
        .agg(F.count("*").alias("lines"), *buckets)
        .filter(is_consistent)
        .withColumn("percent", explode(lit(list(percentiles))))
        .select(
            "scrape_id",
            "percent",
            run_count.alias("runs"),
            _interpolate_duration(run_count * col("percent") / 100, counts).alias(
                "duration_s"
            ),
        )
    )


def _interpolate_duration(rank: Column, counts: Sequence[Column]) -> Column:
    """Interpolate in the first bucket that reaches `rank`. For +Inf, return its lower bound."""
    bounds = [0.0, *map(float, DURATION_BOUNDS[:-1])]
    estimates = [
        when(
            count >= rank,
            low + (high - low) * try_divide(rank - prev_count, count - prev_count),
        )
        for (low, high), (prev_count, count) in zip(pairwise(bounds), pairwise(counts))
    ]
    return coalesce(*estimates, lit(bounds[-1]))
