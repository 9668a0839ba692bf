"""Parse status probes: consumer lag, storage usage and the latest Spark job.

A probe holds all three responses in one row, so everything here is a projection without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    rint,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from airshed.functions.json_values import json_number, json_string, parse_object
from airshed.functions.numbers import one_decimal, parse_decimal
from airshed.functions.text import or_empty
from airshed.functions.times import MICROS_PER_SECOND, MINUTE, parse_flexible_time
from airshed.operators.relational import prevent_inlining

LAG_RESPONSE_SCHEMA = "struct<status: variant, data: struct<result: array<struct<value: array<variant>>>>>"
STORAGE_RESPONSE_SCHEMA = (
    "struct<beans: array<struct<CapacityTotal: variant, CapacityUsed: variant>>>"
)
JOBS_RESPONSE_SCHEMA = """struct<
    activeapps: array<struct<name: variant, starttime: variant>>,
    completedapps: array<struct<name: variant, starttime: variant>>>"""

# Sentinel job age used when the job lists contain no valid job.
NO_JOB_MINUTES = 9999.0

_GIBIBYTE = 1024**3


@dataclass(frozen=True)
class StatusThresholds:
    """A deployment is degraded if it exceeds any of these thresholds."""

    lag: float = 500
    used_ratio: float = 0.9
    job_age_minutes: float = 180


def with_lag(probes_df: DataFrame) -> DataFrame:
    """Add `lag`: the first value of a successful response if within int64 range, otherwise null."""
    response = col("answer")
    lag = parse_decimal(
        json_string(get(get(response["data"]["result"], 0)["value"], 1))
    )
    in_int64_range = (lag >= -(2.0**63)) & (lag < 2.0**63)
    is_valid = (json_string(response["status"]) == "success") & in_int64_range
    return (
        probes_df.withColumn(
            "answer",
            parse_object(probes_df.sparkSession, "lag_body", LAG_RESPONSE_SCHEMA),
        )
        .withColumn("lag", when(is_valid, lag))
        .drop("answer")
    )


def with_storage(probes_df: DataFrame) -> DataFrame:
    """Add bytes, usage ratio and label from the first JMX bean with positive capacity, or nulls."""
    capacities = transform(
        parse_object(probes_df.sparkSession, "storage_body", STORAGE_RESPONSE_SCHEMA)[
            "beans"
        ],
        lambda bean: struct(
            zeroifnull(json_number(bean["CapacityUsed"])).alias("used_bytes"),
            json_number(bean["CapacityTotal"]).alias("total_bytes"),
        ),
    )
    first_valid = F.slice(
        F.filter(capacities, lambda capacity: capacity["total_bytes"] > 0), 1, 1
    )
    used = col("used_bytes")
    total = col("total_bytes")
    label = format_string(
        "%sGB/%sGB", *[one_decimal(size / _GIBIBYTE) for size in (used, total)]
    )
    return probes_df.select("*", inline_outer(first_valid)).withColumns(
        {"used_ratio": used / total, "storage_label": when(total.isNotNull(), label)}
    )


def with_jobs(probes_df: DataFrame) -> DataFrame:
    """Add `jobs`: active jobs followed by completed jobs, or null if parsing fails."""

    def extract_jobs(field: str, job_list: str) -> Column:
        jobs = transform(
            col("answer")[field],
            lambda job: struct(
                lit(job_list).alias("job_list"),
                or_empty(json_string(job["name"])).alias("name"),
                parse_flexible_time(job["starttime"]).alias("started_at"),
            ),
        )
        return coalesce(jobs, array())

    all_jobs = concat(
        extract_jobs("activeapps", "active"), extract_jobs("completedapps", "completed")
    )
    return (
        probes_df.withColumn(
            "answer",
            parse_object(probes_df.sparkSession, "jobs_body", JOBS_RESPONSE_SCHEMA),
        )
        .withColumn("jobs", when(col("answer").isNotNull(), all_jobs))
        .drop("answer")
    )


def extract_job_starts(probes_df: DataFrame) -> DataFrame:
    """Return one row per job, with its index in the combined active and completed lists."""
    jobs_df = with_jobs(probes_df).select(
        "probe_id", posexplode_outer("jobs").alias("job_pos", "job")
    )
    return jobs_df.filter(col("job_pos").isNotNull()).select(
        "probe_id", "job_pos", "job.*"
    )


def with_latest_job(probes_df: DataFrame) -> DataFrame:
    """Add the label, start time and age of the latest named job, or nulls if parsing fails."""
    valid_jobs = F.filter(
        "jobs", lambda job: (job["name"] != "") & job["started_at"].isNotNull()
    )
    sortable_jobs = transform(
        valid_jobs,
        lambda job, index: struct(
            job["started_at"].alias("started_at"), -index, job["name"].alias("name")
        ),
    )
    latest_job_array = when(col("jobs").isNotNull(), array(array_max(sortable_jobs)))
    is_parsed = col("newest").isNotNull()
    latest_job = col("newest")[0]
    started_at = latest_job["started_at"].alias("started_at")
    age_minutes = (unix_micros("probed_at") - unix_micros(started_at)) / (
        MINUTE * MICROS_PER_SECOND
    )
    rounded_minutes = rint(age_minutes).cast("long").cast("string")
    label = concat(latest_job["name"], lit(" ("), rounded_minutes, lit("m ago)"))
    return (
        with_jobs(probes_df)
        .withColumn("newest", prevent_inlining(latest_job_array))
        .select(
            *probes_df.columns,
            when(is_parsed, coalesce(label, lit("unknown"))).alias("job_label"),
            started_at,
            when(is_parsed, coalesce(age_minutes, lit(NO_JOB_MINUTES))).alias(
                "minutes_ago"
            ),
        )
    )


def status(
    probes_df: DataFrame,
    *passthrough_cols: str,
    thresholds: StatusThresholds = StatusThresholds()
) -> DataFrame:
    """Classify each probe as 'healthy' or 'degraded', or report its first failed signal."""
    lag = col("lag")
    used_ratio = col("used_ratio")
    age_minutes = col("minutes_ago")
    signals = {"lag": lag, "storage": used_ratio, "jobs": age_minutes}
    failed_signal = coalesce(
        *[when(value.isNull(), name) for name, value in signals.items()]
    )
    is_degraded = (
        (lag > thresholds.lag)
        | (used_ratio > thresholds.used_ratio)
        | (age_minutes > thresholds.job_age_minutes)
    )
    status_cols = {
        "kafka_lag": lag.try_cast("long"),
        "storage_label": col("storage_label"),
        "job_label": col("job_label"),
        "verdict": when(is_degraded, "degraded").otherwise("healthy"),
    }
    return with_latest_job(with_storage(with_lag(probes_df))).select(
        "probe_id",
        "deployment_id",
        *passthrough_cols,
        *[
            when(failed_signal.isNull(), value).alias(name)
            for name, value in status_cols.items()
        ],
        failed_signal.alias("failed_signal"),
    )
