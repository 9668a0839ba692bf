"""Derive poller state from the run and attempt logs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from airshed.functions.numbers import is_finite
from airshed.functions.times import HOUR, floor_time, seconds_between
from airshed.operators.relational import join_lookup
from airshed.operators.timelines import Timeline, prefix_scan, collapse_consecutive_rows

# Inclusive upper bounds of the run-duration histogram in seconds, as labeled on metrics pages.
DURATION_BOUNDS = (
    "0.10",
    "0.25",
    "0.50",
    "1.00",
    "2.50",
    "5.00",
    "10.00",
    "30.00",
    "+Inf",
)

# Orange and red freshness thresholds, in seconds since a poller's last success.
ORANGE_AFTER_S = 1_800
RED_AFTER_S = 5_400

# A poller is overdue after two poll intervals, but never sooner than this.
MIN_OVERDUE_S = 120

RUN_ORDER_COLS = ("finished_at", "run_id")


def compute_outcomes(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Derive each run's counts and failed stage from attempts, and reconcile with the run log."""
    is_fetch = col("stage") == "fetch"
    is_publish = col("stage") == "publish"
    succeeded = col("succeeded")

    # Fetches are counted per attempt and publishes per record, which also deduplicates rows.
    deduplicated = attempts.groupBy(
        "run_id",
        "stage",
        "record_no",
        when(is_fetch, col("attempt_no")).alias("attempt_no"),
    ).agg(bool_or(succeeded).alias("succeeded"))
    logged_outcomes = runs.select("run_id", succeeded.alias("logged_success"))
    failed_records = count_if(is_publish & ~succeeded)
    failed_stage = when(count_if(is_fetch & succeeded) == 0, "fetch").when(
        failed_records > 0, "publish"
    )
    return (
        deduplicated.unionByName(logged_outcomes, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count_if(is_fetch).alias("fetch_attempts"),
            count_if(is_publish).alias("records"),
            failed_records.alias("failed_records"),
            failed_stage.alias("failed_stage"),
            (F.max("logged_success") == failed_stage.isNull()).alias("log_agrees"),
        )
    )


def count_hourly_attempts(attempts: DataFrame) -> DataFrame:
    """Count failed fetches, failed publishes and published records per deployment and hour."""
    stage = col("stage")
    succeeded = col("succeeded")
    return (
        attempts.distinct()
        .groupBy("deployment_id", floor_time("attempted_at", HOUR).alias("hour_start"))
        .agg(
            count_if((stage == "fetch") & ~succeeded).alias("fetch_errors"),
            count_if((stage == "publish") & ~succeeded).alias("publish_errors"),
            count_if((stage == "publish") & succeeded).alias("published"),
        )
    )


def build_state_history(runs: DataFrame) -> DataFrame:
    """Return each poller's counters, failure streak and last success after every run."""
    failure_flag = (~col("succeeded")).cast("long")
    steps = runs.select(
        "run_id",
        "deployment_id",
        "finished_at",
        lit(1).alias("runs_total"),
        failure_flag.alias("run_errors_total"),
        zeroifnull(_finite_duration()).alias("duration_sum"),
        failure_flag.alias("consecutive_failures"),
        when(col("succeeded"), unix_seconds("finished_at")).alias("last_success_s"),
    )
    history = prefix_scan(steps, _build_run_timeline(runs), _accumulate_state)
    return history.withColumn("last_success_s", zeroifnull("last_success_s"))


def _accumulate_state(steps: DataFrame, frame: WindowSpec) -> DataFrame:
    """Compute cumulative state over `frame`. Each step is a single run or a partial aggregate."""
    counters = ("runs_total", "run_errors_total", "duration_sum")
    errors = col("run_errors_total")
    errors_at_success = when(
        col("last_success_s").isNotNull(), errors - col("consecutive_failures")
    )
    return steps.withColumns(
        {name: F.sum(name).over(frame) for name in counters}
    ).withColumns(
        {
            "consecutive_failures": errors
            - zeroifnull(F.max(errors_at_success).over(frame)),
            "last_success_s": F.max("last_success_s").over(frame),
        }
    )


def compute_totals(runs: DataFrame) -> DataFrame:
    """Aggregate the order-independent part of each poller's state."""
    buckets = [
        count_if(_finite_duration() <= float(bound)) for bound in DURATION_BOUNDS
    ]
    return runs.groupBy("deployment_id").agg(
        count("*").alias("runs_total"),
        count_if(~col("succeeded")).alias("run_errors_total"),
        zeroifnull(F.sum(_finite_duration())).alias("duration_sum"),
        array(*buckets).alias("bucket_counts"),
        F.max(when(col("succeeded"), struct(*RUN_ORDER_COLS))).alias("last_success"),
    )


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_totals` into one row per deployment."""
    buckets = [
        F.sum(col("bucket_counts")[index]) for index in range(len(DURATION_BOUNDS))
    ]
    return partial_totals.groupBy("deployment_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("runs_total", "run_errors_total", "duration_sum")
        ],
        array(*buckets).alias("bucket_counts"),
        F.max("last_success").alias("last_success"),
    )


def get_failed_runs(runs: DataFrame) -> DataFrame:
    """Return the deployment, finish time and ID of each failed run."""
    return runs.filter(~col("succeeded")).select("deployment_id", *RUN_ORDER_COLS)


def get_unrecovered_failures(failures: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the failures whose deployment has no later success in `totals`."""
    last_successes = totals.select("deployment_id", "last_success")
    is_recovered = coalesce(struct(*RUN_ORDER_COLS) < col("last_success"), lit(False))
    joined = join_lookup(failures, last_successes, ["deployment_id"], "left")
    return joined.filter(~is_recovered).drop("last_success")


def with_failure_streaks(totals: DataFrame, unrecovered: DataFrame) -> DataFrame:
    """Add `consecutive_failures` and `last_success_s` to `totals`, both defaulting to 0."""
    streaks = unrecovered.groupBy("deployment_id").agg(
        count("*").alias("consecutive_failures")
    )
    return totals.join(streaks, "deployment_id", "left").withColumns(
        {
            "consecutive_failures": zeroifnull("consecutive_failures"),
            "last_success_s": zeroifnull(unix_seconds("last_success.finished_at")),
        }
    )


def compute_current_state(runs: DataFrame) -> DataFrame:
    """Compute each poller's final `build_state_history` values and histogram without sorting."""
    totals = compute_totals(runs)
    return with_failure_streaks(
        totals, get_unrecovered_failures(get_failed_runs(runs), totals)
    ).drop("last_success")


def compute_duration_histogram(runs: DataFrame) -> DataFrame:
    """Return each poller's cumulative run count per duration bucket, including empty buckets."""
    buckets = map_from_arrays(lit(list(DURATION_BOUNDS)), "bucket_counts")
    return compute_totals(runs).select(
        "deployment_id", explode(buckets).alias("le", "runs")
    )


def freshness_color(age_s: Column) -> Column:
    """Map the seconds since the last success to 'green', 'orange' or 'red'."""
    color = when(age_s < ORANGE_AFTER_S, "green").when(age_s < RED_AFTER_S, "orange")
    return color.otherwise("red")


def latest_finish_time(runs: DataFrame) -> Column:
    """Return the latest finish time as a scalar subquery, used as 'now' for a historical log."""
    return runs.agg(F.max("finished_at")).scalar()


def evaluate_health(deployments: DataFrame, runs: DataFrame, now: Column) -> DataFrame:
    """Return each deployment's health ('starting', 'degraded' or 'ok') and freshness color."""
    last_success = col("last_success_s")
    streak = col("consecutive_failures")
    age_s = zeroifnull(unix_seconds(now)) - last_success
    is_overdue = col("age_s") > greatest(
        col("poll_interval_s") * 2.0, lit(MIN_OVERDUE_S)
    )
    health = when(last_success == 0, "starting").when(
        (streak > 0) | is_overdue, "degraded"
    )
    return (
        deployments.join(compute_current_state(runs), "deployment_id", "left")
        .fillna(0, ["last_success_s", "consecutive_failures"])
        .withColumn("age_s", age_s)
        .select(
            "deployment_id",
            last_success,
            streak,
            "age_s",
            health.otherwise("ok").alias("health"),
            freshness_color(col("age_s")).alias("color"),
        )
    )


def detect_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs, with its recovery time if any."""
    streaks = collapse_consecutive_rows(
        runs, _build_run_timeline(runs), same=["succeeded"], keep=~col("succeeded")
    )
    return streaks.select(
        col("first.run_id").alias("first_run_id"),
        "deployment_id",
        col("first.finished_at").alias("started_at"),
        col("length").alias("failed_runs"),
        col("following.finished_at").alias("recovered_at"),
        seconds_between("first.finished_at", "following.finished_at").alias("outage_s"),
    )


def _build_run_timeline(runs: DataFrame) -> Timeline:
    return Timeline.by_rows(runs, ["deployment_id"], RUN_ORDER_COLS)


def _finite_duration() -> Column:
    return when(is_finite("duration_s"), col("duration_s"))
