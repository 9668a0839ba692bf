"""Forecast next-day PM2.5 for each city.

A single ridge regression across all cities predicts the day-over-day change in log PM2.5. It learns
mean reversion towards each city's recent and long-term averages, and weekly seasonality.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_diff,
    greatest,
    lit,
    log1p,
    unix_date,
    weekday,
)

from airshed.models.scoring import bounded_exp, error_report
from airshed.operators.readings import filter_particulates
from airshed.sources.workspace import materialize

# Ridge penalty as an equivalent row count, so a short history has little effect on the forecast.
_PRIOR_ROWS = 5.0


def backtest(city_daily_df: DataFrame, test_days: int = 14) -> DataFrame:
    """Train on all but the last `test_days` days of daily city data, and predict those days."""
    examples_df = materialize(_build_examples(city_daily_df), "forecast-examples")
    is_test = (
        date_diff(examples_df.agg(F.max("event_date")).scalar(), "event_date")
        < test_days
    )
    valid_df = examples_df.filter(col("previous_value").isNotNull())
    log_change = _fit(valid_df.filter(~is_test))
    previous = greatest("previous_value", lit(0.0))
    predicted = previous
    if log_change is not None:
        predicted = greatest(bounded_exp(log1p(previous) + log_change) - 1, lit(0.0))
    return valid_df.filter(is_test).select(
        "city", "event_date", "actual", "previous_value", predicted.alias("predicted")
    )


def test_errors(forecasts_df: DataFrame, *keys: str) -> DataFrame:
    """Compare backtest errors with a persistence baseline (the previous day's value)."""
    return error_report(forecasts_df, "actual", "previous_value", *keys)


def _build_examples(city_daily_df: DataFrame) -> DataFrame:
    """Build `label` and `features` for each city and day. Features use only earlier days."""
    city_window = Window.partitionBy("city").orderBy("day")

    def trailing_mean(start_offset: int, column: str = "level") -> Column:
        return avg(column).over(city_window.rangeBetween(start_offset, -1))

    reversion_features = [
        trailing_mean(start) - trailing_mean(-1)
        for start in (-2, -7, Window.unboundedPreceding)
    ]
    weekday_features = [
        (weekday("event_date") == day).cast("double") for day in range(7)
    ]
    return (
        filter_particulates(city_daily_df, "pm25")
        .filter(col("city").isNotNull() & (col("min_value") >= 0))
        .withColumn("day", unix_date("event_date"))
        .withColumn("level", log1p(greatest("avg_value", lit(0.0))))
        .select(
            "city",
            "event_date",
            col("avg_value").alias("actual"),
            trailing_mean(-1, "avg_value").alias("previous_value"),
            array(*reversion_features, *weekday_features).alias("features"),
            (col("level") - trailing_mean(-1)).alias("label"),
        )
    )


def _fit(train_df: DataFrame) -> Column | None:
    """Fit the model and return its prediction as an expression, or None if `train_df` is empty."""
    n_rows = train_df.count()
    if n_rows == 0:
        return None
    regression = LinearRegression(solver="normal", regParam=_PRIOR_ROWS / n_rows)
    model = regression.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )

    # Round off floating-point noise from the summation order across tasks, so refits are identical.
    intercept, *weights = (
        round(float(w), 8) for w in (model.intercept, *model.coefficients)
    )
    return sum(
        (col("features")[i] * weight for i, weight in enumerate(weights)), intercept
    )
