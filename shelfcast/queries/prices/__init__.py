"""Queries for weekly price features."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PRICE_MOMENTUM, WEEK_KEY
from shelfcast.operators import prices, sketches
from shelfcast.sources.tables import RetailTables


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly price with its series' max, min, mean and standard deviation."""
    return prices.price_statistics(
        prices.deduplicate_prices(RetailTables(spark, data_dir).prices)
    )


def price_point_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items per store and price point across all weeks."""
    return prices.price_point_items(RetailTables(spark, data_dir).prices)


def approx_price_point_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``price_point_items`` with sketches, in one shuffle of bounded-size rows."""
    return sketches.approx_price_point_items(RetailTables(spark, data_dir).prices)


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly price relative to the previous price and its monthly and yearly means."""
    tables = RetailTables(spark, data_dir)
    momentum_df = prices.price_momentum(
        prices.deduplicate_prices(tables.prices), tables.calendar
    )
    return momentum_df.select(*WEEK_KEY, "month", "year", "sell_price", *PRICE_MOMENTUM)


def daily_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released series-day with the eleven price features for its week."""
    tables = RetailTables(spark, data_dir)
    return prices.build_daily_price_features(
        tables.series, tables.calendar, tables.prices
    )
