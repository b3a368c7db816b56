"""Data quality checks for input issues that would silently drop rows or distort features."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    lit,
    size,
    when,
)

from shelfcast.columns import SERIES_KEY, WEATHER_FEATURES, WEEK_KEY
from shelfcast.functions.statistics import total
from shelfcast.operators.calendar import join_calendar
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.series import unpivot_sales


def validate_sources(
    spans: DataFrame,
    series: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Run all source checks and return one row per ``check_name`` with its violation count."""
    price_counts = prices.groupBy(*WEEK_KEY, "sell_price").agg(
        F.count("*").alias("copies")
    )
    releases = prices.groupBy(*SERIES_KEY).agg(F.min("wm_yr_wk").alias("release_week"))
    reports = [
        _check_prices(price_counts, calendar),
        _check_series(series, releases),
        _check_sales(spans, calendar, price_counts, releases),
        _check_weather(weather, series, calendar),
    ]
    return reduce(DataFrame.union, reports)


def _build_check_report(rows: DataFrame, **checks: Column) -> DataFrame:
    counts = rows.agg(
        *(count.cast("bigint").alias(name) for name, count in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "n_found")


def _check_prices(price_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    weeks = calendar.select("wm_yr_wk", lit(True).alias("in_calendar")).distinct()
    return _build_check_report(
        price_counts.join(broadcast(weeks), "wm_yr_wk", "left"),
        price_repeats=total(col("copies") - 1),
        price_null=count_if(col("sell_price").isNull()),
        price_not_positive=count_if(col("sell_price") <= 0),
        price_week_unknown=count_if(col("in_calendar").isNull()),
    )


def _check_series(series: DataFrame, releases: DataFrame) -> DataFrame:
    return _build_check_report(
        shuffle_join(series, releases, SERIES_KEY, "full"),
        series_only_priced=count_if(col("id").isNull()),
        series_never_priced=count_if(col("release_week").isNull()),
    )


def _check_sales(
    spans: DataFrame, calendar: DataFrame, price_counts: DataFrame, releases: DataFrame
) -> DataFrame:
    sales = col("sales")
    null_or_positive_sales = unpivot_sales(spans).filter(sales.isNull() | (sales > 0))
    weekly_counts = (
        join_calendar(null_or_positive_sales, calendar, ["wm_yr_wk"])
        .groupBy(*WEEK_KEY)
        .agg(count_if(sales.isNull()).alias("n_null"), F.count(sales).alias("n_sold"))
    )
    weekly_counts = shuffle_join(weekly_counts, price_counts, WEEK_KEY, "left")
    weekly_counts = shuffle_join(weekly_counts, releases, SERIES_KEY, "left")
    is_before_release = col("wm_yr_wk") < col("release_week")
    return _build_check_report(
        weekly_counts,
        sales_null=total("n_null"),
        sales_before_release=total(when(is_before_release, col("n_sold"))),
        sales_without_price=total(when(col("sell_price").isNull(), col("n_sold"))),
    )


def _check_weather(
    weather: DataFrame, series: DataFrame, calendar: DataFrame
) -> DataFrame:
    states = series.select("state_id").distinct()
    days = calendar.select("d", lit(True).alias("in_calendar"))
    rows = weather.groupBy("state_id", "d", *WEATHER_FEATURES).agg(
        F.count("*").alias("copies")
    )
    rows = rows.join(broadcast(days), "d", "left")
    rows = shuffle_join(
        rows, states.withColumn("has_stores", lit(True)), ["state_id"], "left"
    )
    n_expected = states.count() * days.count()
    n_non_null = size(array_compact(array(*WEATHER_FEATURES)))
    return _build_check_report(
        rows,
        weather_repeats=total(col("copies") - 1),
        weather_day_missing=n_expected
        - count_if(col("in_calendar") & col("has_stores")),
        weather_measure_null=count_if(n_non_null < len(WEATHER_FEATURES)),
    )
