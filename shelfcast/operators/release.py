"""Release dates: when each item first went on sale in each store.

Zero sales before release do not reflect demand, so they are trimmed before computing features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, struct

from shelfcast.columns import ID_COLUMNS, SERIES_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.keys import day_range
from shelfcast.operators.calendar import get_calendar_weeks, join_week
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.series import (
    daily_sales,
    trim_sales_before_day,
    repartition_by_series,
)
from shelfcast.sources.scratch import materialize


def release_weeks(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each series' first week with a price row and the first calendar day in or after it.

    ``first_d`` is null for a series that is released after the calendar ends.
    """
    week_starts = get_calendar_weeks(calendar).agg(
        collect_list(struct("wm_yr_wk", "first_d"))
    )
    active_weeks = F.filter(
        "weeks", lambda week: week["wm_yr_wk"] >= col("release_week")
    )
    return (
        prices.groupBy(*SERIES_KEY)
        .agg(F.min("wm_yr_wk").alias("release_week"))
        .withColumn("weeks", week_starts.scalar())
        .select(
            *SERIES_KEY,
            "release_week",
            array_min(active_weeks["first_d"]).alias("first_d")
        )
    )


def join_release(
    series: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add ``release_week`` and its first day ``release_d``; null for series with no price rows."""
    releases = release_weeks(prices, calendar).withColumnRenamed("first_d", "release_d")
    return shuffle_join(series, releases, SERIES_KEY, "left")


def trim_sales_before_release(sales: DataFrame) -> DataFrame:
    """Trim packed sales to start at ``release_d``, dropping series where it is null."""
    release_d = col("release_d")
    return trim_sales_before_day(sales.filter(release_d.isNotNull()), release_d).drop(
        "release_d"
    )


def get_released_sales(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return packed sales from the release day onward, for series released within the calendar."""
    return trim_sales_before_release(join_release(sales, calendar, prices))


def get_released_series(
    series: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the released series with their release day as ``first_d``, without sales data."""
    joined = join_release(
        repartition_by_series(series.select(*ID_COLUMNS)), calendar, prices
    )
    return joined.filter(col("release_d").isNotNull()).withColumnRenamed(
        "release_d", "first_d"
    )


def released_days(config: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Return the array of days from a series' release through the end of the horizon."""
    return day_range(col("first_d"), config.end_day)


def rebase_release(released: DataFrame) -> DataFrame:
    """Add ``release``: the release week minus the earliest one, as a difference of week codes."""
    min_release_week = released.agg(F.min("release_week")).scalar()
    return released.withColumn("release", col("release_week") - min_release_week)


def build_released_grid(
    released: DataFrame, calendar: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build one row per series and day since release, with ``sales``, the week and ``release``."""
    daily = daily_sales(rebase_release(materialize(released)), released_days(config))
    return join_week(daily, calendar).select(
        *ID_COLUMNS, "d", "sales", "wm_yr_wk", "release"
    )
