"""Detect faulty sensors by comparing each station's readings with those of its neighbours.

Real pollution also affects neighbouring stations, so the ratio between two nearby stations stays
within a band. For each pair, the model estimates that band as the median and spread of the log
ratio. A reading is suspect when it falls outside the band of every neighbour in the same direction.
One agreeing neighbour is enough to pass, so a faulty station does not cause false positives nearby.

Bands estimated from a short history are shrunk toward a wide prior. A reading with no neighbour
readings in the same hour is compared with its station's historical baseline instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from airshed.functions.times import HOUR, floor_time
from airshed.models.scoring import log_quantiles
from airshed.operators.readings import CHANNEL_KEYS, STATION_KEYS
from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize

_NEIGHBOUR_KEYS = ("neighbour_city", "neighbour_location")

# Scales an interquartile range to the standard deviation of normally distributed values.
_IQR_TO_SIGMA = 1 / 1.349

# Lower bound on the spread in log space, since no two instruments agree more closely than this.
_MIN_SPREAD = 0.05

# The prior spread (also the upper bound), used without history, and its weight in hours of history.
_PRIOR_SPREAD = 1.0
_PRIOR_HOURS = 2


def compute_fault_scores(
    readings: DataFrame, neighbours: DataFrame, max_score: float = 5.0
) -> DataFrame:
    """Score every reading and flag it as `suspect` if its `score` exceeds `max_score`.

    The score measures deviation from `expected_value` in standard deviations. `basis` names the
    baseline, in order of preference: the best-agreeing of its 'neighbours', its station's
    'own_history', or 'all_stations' with the same parameter and unit. Negative values are excluded
    from band estimation.
    """
    levels = readings.select(
        *CHANNEL_KEYS,
        "measurement_time",
        "value",
        floor_time("measurement_time", HOUR).alias("hour"),
        (signum("value") * log1p(F.abs("value"))).alias("level"),
    )
    levels = materialize(levels, "levels")
    estimates = _estimate_from_neighbours(levels, neighbours).unionByName(
        _estimate_from_history(levels), allowMissingColumns=True
    )

    def agg_preferred_basis(
        aggregate: Callable[[Column], Column], value: Column
    ) -> Column:
        return coalesce(aggregate(when(is_neighbour_estimate, value)), aggregate(value))

    is_neighbour_estimate = col("basis") == "neighbours"
    expected = greatest("expected_level", lit(0.0))
    z_score = (col("level") - expected) / col("spread")
    min_z_above = agg_preferred_basis(F.min, z_score)
    min_z_below = -agg_preferred_basis(F.max, z_score)
    return (
        estimates.groupBy(*CHANNEL_KEYS, "measurement_time", "value")
        .agg(
            agg_preferred_basis(F.max, col("basis")).alias("basis"),
            count_if(is_neighbour_estimate).alias("neighbours"),
            expm1(agg_preferred_basis(avg, expected)).alias("expected_value"),
            greatest(min_z_above, min_z_below, lit(0.0)).alias("score"),
        )
        .withColumn("suspect", col("score") > max_score)
    )


def _estimate_from_neighbours(levels: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Estimate each reading's expected level from each neighbour that reported in the same hour."""
    neighbour_levels = (
        levels.filter(col("value") >= 0)
        .groupBy(*CHANNEL_KEYS, "hour")
        .agg(avg("level").alias("neighbour_level"))
        .withColumnsRenamed(dict(zip(STATION_KEYS, _NEIGHBOUR_KEYS)))
    )
    station_pairs = materialize(
        neighbours.select(*STATION_KEYS, *_NEIGHBOUR_KEYS), "neighbours"
    )
    paired = join_lookup(levels, station_pairs, STATION_KEYS)
    joined = paired.join(
        neighbour_levels.hint("merge"), [*_NEIGHBOUR_KEYS, "parameter", "unit", "hour"]
    )
    joined = materialize(joined, "neighbour-readings")
    pair_keys = [*CHANNEL_KEYS, *_NEIGHBOUR_KEYS]
    return _with_expected_band(joined, pair_keys, "neighbour_level").withColumn(
        "basis", lit("neighbours")
    )


def _estimate_from_history(levels: DataFrame) -> DataFrame:
    """Estimate expected levels from channel history, using the all-station median as a prior."""
    pollutant_keys = ["parameter", "unit"]
    median = log_quantiles(col("level"), 0.5)
    priors = (
        levels.filter(col("value") >= 0)
        .groupBy(*pollutant_keys)
        .agg(median.alias("common_level"))
    )
    joined = join_lookup(levels, priors, pollutant_keys, "left").fillna(
        0.0, ["common_level"]
    )
    basis = when(col("hours") > 0, "own_history").otherwise("all_stations")
    return _with_expected_band(joined, CHANNEL_KEYS, "common_level").withColumn(
        "basis", basis
    )


def _with_expected_band(
    df: DataFrame, keys: Sequence[str], baseline_col: str
) -> DataFrame:
    """Add `expected_level` and `spread`, based on each group's offsets from `baseline_col`."""
    quartiles = log_quantiles(
        col("level") - col(baseline_col), [0.25, 0.5, 0.75]
    ).alias("quartiles")
    bands = (
        df.filter("value >= 0").groupBy(*keys).agg(count("*").alias("hours"), quartiles)
    )
    q1, median, q3 = (zeroifnull(col("quartiles")[index]) for index in range(3))
    weight = zeroifnull(col("hours") / (col("hours") + _PRIOR_HOURS))
    observed_spread = greatest((q3 - q1) * _IQR_TO_SIGMA, lit(_MIN_SPREAD))
    spread = least(
        weight * observed_spread + (1 - weight) * _PRIOR_SPREAD, lit(_PRIOR_SPREAD)
    )
    return join_lookup(df, bands, keys, "left").withColumns(
        {"expected_level": col(baseline_col) + weight * median, "spread": spread}
    )
