"""Reports built from merged city-day aggregates.

A city has at most one row per day, pollutant and unit, so windows partitioned by city are bounded
by the number of days. Windows over all cities for one day have no such bound and are avoided.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_diff,
    date_sub,
    desc,
    explode,
    expr,
    format_string,
    get,
    grouping_id,
    lead,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
    year,
    zeroifnull,
)

from airshed.functions.json_rows import json_object
from airshed.functions.numbers import round_for_comparison, floor_to
from airshed.operators.city_days import CITY_DAY_KEYS, merge_aggregates
from airshed.operators.relational import join_lookup
from airshed.operators.timelines import Timeline
from airshed.pollutants import HIGH_PM25_THRESHOLD, MICROGRAMS_PER_M3
from airshed.sources.workspace import materialize

_SERIES_KEYS = ("city", "parameter", "unit")
_SUMMARY_COLUMNS = ("avg_value", "max_value", "sample_count")
_RANGE_JOIN_BIN_DAYS = 16


def particulate_ratio(city_days: DataFrame) -> DataFrame:
    """Return the PM2.5 and PM10 means and their ratio for each city, day and unit."""
    means = [
        F.max(_value_for_parameter(name, "avg_value")).alias(f"{name}_mean")
        for name in ("pm25", "pm10")
    ]
    pm25_mean = col("pm25_mean")
    pm10_mean = col("pm10_mean")
    return (
        _filter_city_rows(city_days, "pm25", "pm10")
        .groupBy("event_date", "city", "unit")
        .agg(*means)
        .withColumn("ratio", when(pm10_mean > 0, pm25_mean / pm10_mean))
    )


def find_days_without_co(city_days: DataFrame) -> DataFrame:
    """Find days with PM readings but no CO, noting whether and when the city did report CO."""
    co_date = _value_for_parameter("co", "event_date")
    pm_samples = when(col("parameter") != "co", col("sample_count"))
    city_window = Window.partitionBy("city")
    return (
        _filter_city_rows(city_days, "pm25", "pm10", "co")
        .groupBy("event_date", "city")
        .agg(F.sum(pm_samples).alias("dust_samples"), F.max(co_date).alias("co_date"))
        .withColumn(
            "last_co_date", F.max("co_date").over(city_window.orderBy("event_date"))
        )
        .withColumn("city_has_co", count("co_date").over(city_window) > 0)
        .filter(col("co_date").isNull())
        .select("event_date", "city", "dust_samples", "city_has_co", "last_co_date")
    )


def count_pollutant_day_overlap(city_days: DataFrame) -> DataFrame:
    """Count each city's days with either, both or only one of PM2.5 and PM10."""
    presence_flags = [
        bool_or(col("parameter") == name).alias(name) for name in ("pm25", "pm10")
    ]
    has_pm25, has_pm10 = col("pm25"), col("pm10")
    return (
        _filter_city_rows(city_days, "pm25", "pm10")
        .groupBy("city", "event_date")
        .agg(*presence_flags)
        .groupBy("city")
        .agg(
            count("*").alias("either_days"),
            count_if(has_pm25 & has_pm10).alias("both_days"),
            count_if(~has_pm10).alias("only_pm25_days"),
            count_if(~has_pm25).alias("only_pm10_days"),
        )
    )


def find_missing_days(city_days: DataFrame) -> DataFrame:
    """Find gaps in each city's daily series per pollutant, on dates when any city reported.

    The range join between gaps and dates is implemented as an equi-join on date bins.
    """
    reported = (
        _filter_city_rows(city_days)
        .select("city", "parameter", "event_date")
        .distinct()
    )
    date_bin = floor_to(unix_date("event_date"), _RANGE_JOIN_BIN_DAYS)
    calendar = reported.select("event_date").distinct().withColumn("page", date_bin)
    series_window = Window.partitionBy("city", "parameter").orderBy("event_date")
    next_date = lead("event_date").over(series_window)
    gap_bins = sequence(date_bin, unix_date("next_date"), lit(_RANGE_JOIN_BIN_DAYS))
    gaps = (
        reported.withColumn("next_date", next_date)
        .filter(date_diff("next_date", "event_date") > 1)
        .withColumn("page", explode(gap_bins))
        .withColumnRenamed("event_date", "previous_date")
    )
    return (
        gaps.join(calendar, "page")
        .filter("previous_date < event_date AND event_date < next_date")
        .select("city", "parameter", "event_date", "previous_date", "next_date")
    )


def compute_monthly_subtotals(city_days: DataFrame) -> DataFrame:
    """Compute weighted means per pollutant and unit at city-month, city, month and overall grain."""
    grains = {
        "city_month": ["city", "month_start"],
        "city": ["city"],
        "month": ["month_start"],
        "all": [],
    }
    keys = ["parameter", "unit", "city", "month_start"]
    monthly_stats = (
        city_days.withColumn("month_start", trunc("event_date", "month"))
        .groupBy(*keys)
        .agg(*merge_aggregates(*_SUMMARY_COLUMNS))
    )
    grain = get(lit(list(grains)), grouping_id().cast("int")).alias("grain")
    return (
        monthly_stats.groupingSets(
            [["parameter", "unit", *cols] for cols in grains.values()], *keys
        )
        .agg(grain, *merge_aggregates(*_SUMMARY_COLUMNS))
        .select("grain", *keys, *_SUMMARY_COLUMNS)
    )


def rank_cities_by_day(city_days: DataFrame) -> DataFrame:
    """Rank cities within each day, pollutant and unit; rank 1 is the most polluted.

    Cities are counted per distinct level and levels are bucketed into bands, so each day is ranked
    in parallel. A rank is 1 plus the number of cities in higher bands or higher in the same band.
    """
    rank_keys = ["event_date", "parameter", "unit"]
    city_levels = _filter_city_rows(city_days).select(*CITY_DAY_KEYS, "avg_value")
    city_levels = materialize(
        city_levels.withColumn("level", round_for_comparison("avg_value")),
        "city-levels",
    )
    level_counts = (
        city_levels.groupBy(*rank_keys, "level")
        .agg(count("*").alias("tied"))
        .withColumn("band", Timeline.by_rows(city_levels, rank_keys, ["level"]).block)
    )
    group_window = Window.partitionBy(*rank_keys)
    band_offsets = (
        level_counts.groupBy(*rank_keys, "band")
        .agg(F.sum("tied").alias("tied"))
        .select(
            *rank_keys,
            "band",
            _sum_preceding_ties(group_window.orderBy(desc("band"))).alias(
                "in_higher_bands"
            ),
            F.sum("tied").over(group_window).alias("cities"),
        )
    )
    band_window = Window.partitionBy(*rank_keys, "band").orderBy(desc("level"))
    ranks = join_lookup(
        level_counts.withColumn("in_band", _sum_preceding_ties(band_window)),
        band_offsets,
        [*rank_keys, "band"],
    )
    city_rank = (1 + col("in_higher_bands") + col("in_band")).alias("city_rank")
    return join_lookup(city_levels, ranks.hint("merge"), [*rank_keys, "level"]).select(
        *CITY_DAY_KEYS, "avg_value", city_rank, "cities"
    )


def _sum_preceding_ties(window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum("tied").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def compute_daily_trend(city_days: DataFrame) -> DataFrame:
    """Compute each city-day's change from the prior calendar day and 7-day rolling weighted mean."""
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("day")
    week_window = series_window.rangeBetween(-6, 0)
    previous_value = col("previous_value")
    return (
        _filter_city_rows(city_days)
        .withColumn("day", unix_date("event_date"))
        .withColumn(
            "previous_value",
            F.max("avg_value").over(series_window.rangeBetween(-1, -1)),
        )
        .select(
            *CITY_DAY_KEYS,
            "avg_value",
            previous_value,
            when(previous_value > 0, col("avg_value") / previous_value).alias(
                "change_ratio"
            ),
            _weighted_mean(week_window).alias("week_mean"),
            count("*").over(week_window).alias("week_days"),
        )
    )


def get_most_polluted_days(city_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most polluted city-days per pollutant and unit.

    Each task shuffles only its local top rows.
    """
    rank_window = Window.partitionBy("parameter", "unit").orderBy(
        round_for_comparison("avg_value").desc(), "event_date", "city"
    )
    return (
        _filter_city_rows(city_days)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("parameter", "unit", "place", "event_date", "city", *_SUMMARY_COLUMNS)
    )


def filter_days_above_mean(city_days: DataFrame) -> DataFrame:
    """Return the days on which a city's mean exceeded its weighted mean over all days."""
    return (
        _filter_city_rows(city_days)
        .withColumn("city_mean", _weighted_mean(Window.partitionBy(*_SERIES_KEYS)))
        .filter(col("avg_value") - col("city_mean") > 1e-6)
        .select(*CITY_DAY_KEYS, "avg_value", "city_mean")
    )


def build_monthly_summary(city_days: DataFrame) -> DataFrame:
    """Return one row per city and month, with a JSON array of statistics per pollutant and unit."""
    month_text = format_string("%04d-%02d", year("event_date"), month("event_date"))
    day_bit = expr("shiftleft(1L, day(event_date))")
    pollutant_stats = struct(
        "parameter",
        "unit",
        col("avg_value").alias("mean"),
        col("max_value").alias("max"),
        col("sample_count").alias("samples"),
    )
    return (
        _filter_city_rows(city_days)
        .groupBy("city", month_text.alias("month_text"), "parameter", "unit")
        .agg(*merge_aggregates(*_SUMMARY_COLUMNS), bit_or(day_bit).alias("days"))
        .groupBy("city", "month_text")
        .agg(
            bit_count(bit_or("days")).cast("long").alias("days_reported"),
            *merge_aggregates("sample_count"),
            array_join(sort_array(collect_set("parameter")), ",").alias("parameters"),
            json_object(sort_array(collect_list(pollutant_stats))).alias(
                "summary_json"
            ),
        )
    )


def detect_pollution_episodes(
    city_days: DataFrame, threshold: float = HIGH_PM25_THRESHOLD, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days with high PM2.5, and the peak PM10 during each."""
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("event_date"))
    return (
        _filter_city_rows(city_days, "pm25", "pm10")
        .filter(col("unit") == MICROGRAMS_PER_M3)
        .groupBy("city", "event_date")
        .agg(
            F.max(_value_for_parameter("pm25", "avg_value")).alias("avg_value"),
            F.max(_value_for_parameter("pm25", "sample_count")).alias("sample_count"),
            F.max(_value_for_parameter("pm10", "max_value")).alias("peak_pm10"),
        )
        .filter(round_for_comparison("avg_value") > threshold)
        .withColumn("spell", date_sub("event_date", row_number))
        .groupBy("city", "spell")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("day_count"),
            *merge_aggregates("avg_value"),
            F.max("peak_pm10").alias("peak_pm10"),
        )
        .filter(col("day_count") >= min_days)
        .withColumnRenamed("avg_value", "mean_pm25")
        .drop("spell")
    )


def _filter_city_rows(city_days: DataFrame, *parameters: str) -> DataFrame:
    """Keep rows with a non-null city, restricted to `parameters` if any are given."""
    city_rows = city_days.filter(col("city").isNotNull())
    return (
        city_rows.filter(col("parameter").isin(*parameters))
        if parameters
        else city_rows
    )


def _value_for_parameter(parameter: str, column: str) -> Column:
    return when(col("parameter") == parameter, col(column))


def _weighted_mean(window: WindowSpec) -> Column:
    weighted_sum = F.sum(col("avg_value") * col("sample_count")).over(window)
    return weighted_sum / F.sum("sample_count").over(window)
