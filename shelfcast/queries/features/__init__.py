"""Queries for the feature grid and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DAY_KEY, WEATHER_FEATURES
from shelfcast.config import DEFAULT_CONFIG
from shelfcast.operators import (
    calendar,
    encodings,
    grid,
    release,
    sales_features,
    series,
    splits,
)
from shelfcast.operators.weather import join_weather
from shelfcast.queries.common import load_feature_grid, load_released_sales
from shelfcast.sources.tables import RetailTables


def unpivot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sales from one column per day to one row per series and day."""
    return series.unpivot_sales(RetailTables(spark, data_dir).sales_spans())


def horizon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and day in the forecast horizon."""
    return series.build_horizon_rows(RetailTables(spark, data_dir).series)


def release_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week and day on which each item was released in each store."""
    tables = RetailTables(spark, data_dir)
    return release.release_weeks(tables.prices, tables.calendar)


def released_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and day, from its release through the forecast horizon."""
    tables = RetailTables(spark, data_dir)
    return release.build_released_grid(load_released_sales(tables), tables.calendar)


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28- to 42-day sales lags for each released series-day."""
    return sales_features.compute_sales_lags(
        load_released_sales(RetailTables(spark, data_dir))
    )


def rolling_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of released sales, lagged by the horizon."""
    return sales_features.compute_rolling_stats(
        load_released_sales(RetailTables(spark, data_dir))
    )


def drop_warmup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep history rows with non-null sales and sales features, plus the horizon rows."""
    return sales_features.drop_warmup(
        load_released_sales(RetailTables(spark, data_dir))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parts, event codes and SNAP flags for each day."""
    return calendar.build_calendar_features(RetailTables(spark, data_dir).calendar)


def weather_on_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join state weather onto each released series-day, flagging whether it has a match."""
    tables = RetailTables(spark, data_dir)
    released_df = release.get_released_series(
        tables.series, tables.calendar, tables.prices
    )
    days_df = series.explode_days(released_df, release.released_days())
    joined_df = join_weather(days_df, tables.weather, "left")
    return joined_df.select(*DAY_KEY, "state_id", "has_weather", *WEATHER_FEATURES)


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of sales by item, department and category."""
    return encodings.compute_target_encodings(
        load_released_sales(RetailTables(spark, data_dir))
    )


def holdout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target encodings from sales through the holdout cutoff to prevent leakage."""
    cutoff = DEFAULT_CONFIG.holdout_cutoff
    sales = load_released_sales(RetailTables(spark, data_dir), last_day=cutoff)
    return encodings.compute_target_encodings(sales, cutoff=cutoff)


def identity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode items, departments and categories for the models."""
    tables = RetailTables(spark, data_dir)
    released_df = release.get_released_series(
        tables.series, tables.calendar, tables.prices
    )
    return encodings.build_product_codes(released_df)


def build_feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full grid: ID columns, sales and all 65 features per modelled series-day."""
    return load_feature_grid(RetailTables(spark, data_dir)).rows()


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows for the store models, with validation days flagged."""
    train_df = load_feature_grid(RetailTables(spark, data_dir)).training_rows()
    return splits.select_features(
        train_df, DEFAULT_CONFIG.features, [*DAY_KEY, "sales", "is_valid"]
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the grid rows by day into a training fold and a later holdout fold."""
    tables = RetailTables(spark, data_dir)
    config = DEFAULT_CONFIG
    sales = load_released_sales(
        tables, config.train_start - config.warmup_days, config.holdout_end
    )
    daily_df = series.daily_sales(
        sales, sales_features.complete_history_days(through=config.holdout_end)
    )
    return splits.label_holdout_folds(
        join_weather(daily_df, tables.weather).select(*DAY_KEY, "sales")
    )


def grid_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series-days dropped per store at each stage of building the grid."""
    tables = RetailTables(spark, data_dir)
    return grid.count_dropped_grid_rows(
        tables.sales, tables.calendar, tables.prices, tables.weather
    )
