"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.settings import DEFAULT_BOOSTING_SETTINGS, BoostingSettings
from shelfcast.queries.common import load_feature_grid, create_work_folder
from shelfcast.sources.tables import POSTINGS, PRICE_CHANGES, REQUESTS, RetailTables
from shelfcast.streaming.prices import PriceStatistics
from shelfcast.streaming.sales import DailySales, ForecastError, HierarchyRevenue


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed till postings into sales per series and day."""
    tables = RetailTables(spark, data_dir)
    job = DailySales(create_work_folder(spark), tables.series, tables.calendar)
    return job.catch_up(tables.stream(POSTINGS))


def stream_hierarchy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed till postings into daily units and revenue at all 12 hierarchy levels."""
    tables = RetailTables(spark, data_dir)
    job = HierarchyRevenue(
        create_work_folder(spark), tables.series, tables.calendar, tables.prices
    )
    return job.catch_up(tables.stream(POSTINGS))


def stream_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' release week and price statistics from streamed price changes."""
    tables = RetailTables(spark, data_dir)
    return PriceStatistics(create_work_folder(spark), tables.prices).catch_up(
        tables.stream(PRICE_CHANGES)
    )
