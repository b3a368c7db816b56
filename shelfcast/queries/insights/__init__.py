"""Exploratory reports on demand and model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.config import DEFAULT_CONFIG
from shelfcast.operators import profiles, sketches
from shelfcast.operators.demand_index import demand_index
from shelfcast.queries.common import load_feature_grid, load_released_sales
from shelfcast.sources.tables import RetailTables


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values and range per store, for training vs. horizon rows."""
    grid = load_feature_grid(RetailTables(spark, data_dir))
    train = grid.packed_training_rows().with_column("period", lit("train"))
    horizon = grid.packed_rows(grid.config.last_day + 1).with_column(
        "period", lit("horizon")
    )
    group_columns = ["store_id", "period"]
    return profiles.feature_profile(
        train.union(horizon), group_columns, grid.config.features
    )


def feature_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with sales per category."""
    train_df = load_feature_grid(RetailTables(spark, data_dir)).training_rows()
    return profiles.sales_correlation(train_df, ["cat_id"], DEFAULT_CONFIG.features)


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 100 equal-frequency bins per feature and store."""
    packed_rows = load_feature_grid(
        RetailTables(spark, data_dir)
    ).packed_training_rows()
    return profiles.compute_bin_edges(
        packed_rows, ["store_id"], DEFAULT_CONFIG.features
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of series-day sales per store and department."""
    return sketches.approx_sales_quantiles(
        load_released_sales(RetailTables(spark, data_dir))
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for at least 1% of a store's till postings."""
    return sketches.approx_frequent_items(RetailTables(spark, data_dir).postings)


def like_for_like_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly demand index per department, controlling for newly released items."""
    tables = RetailTables(spark, data_dir)
    return demand_index(load_released_sales(tables), tables.calendar)
