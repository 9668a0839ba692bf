"""Shared model utilities, mainly for evaluation against a naive baseline."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    least,
    lit,
    percentile,
    percentile_approx,
    rint,
)

from airshed.operators.sketches import QUANTILE_ACCURACY


def approximate_median(value: Column) -> Column:
    """Approximate the median with a bounded-size quantile sketch."""
    return percentile_approx(value, 0.5, QUANTILE_ACCURACY)


def log_quantiles(log_ratio: Column, quantiles: float | list[float]) -> Column:
    """Compute exact quantiles of log values rounded to the nearest 0.002.

    Rounding keeps the cardinality low, which bounds the memory use of the exact aggregate. Unlike
    a sketch, this gives the same model regardless of how the rows are partitioned.
    """
    return percentile(rint(log_ratio * 500) / 500, quantiles)


def bounded_exp(log_value: Column) -> Column:
    """Exponentiate a log-scale prediction, capping it to avoid overflow."""
    return exp(least(log_value, lit(math.log(sys.float_info.max) - 1)))


def error_report(
    df: DataFrame, actual_col: str, baseline_col: str, *keys: str
) -> DataFrame:
    """Compute the mean and median absolute error of `predicted` and the baseline for each group."""
    metrics = []
    for name, prediction_col in (("model", "predicted"), ("baseline", baseline_col)):
        abs_error = F.abs(col(prediction_col) - col(actual_col))
        metrics.append(avg(abs_error).alias(f"{name}_mean_error"))
        metrics.append(approximate_median(abs_error).alias(f"{name}_median_error"))
    return df.groupBy(*keys).agg(count(actual_col).alias("test_rows"), *metrics)
