"""Forecast evaluation: baselines, error metrics, and the weighted error over the hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import NODE_KEY
from shelfcast.config import DEFAULT_CONFIG
from shelfcast.operators import accuracy, runs
from shelfcast.queries.common import load_released_sales, compute_weights_and_scales
from shelfcast.sources.tables import RetailTables


def forecast_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of 28 forecast values per past run and series."""
    return runs.pivot_forecasts_by_step(RetailTables(spark, data_dir).past_forecasts)


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, R squared and Tweedie deviance of each past run."""
    _, pairs = _load_forecasts_with_actuals(RetailTables(spark, data_dir))
    return accuracy.error_metrics(pairs)


def best_run_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate past run for each store and origin."""
    past_runs, pairs = _load_forecasts_with_actuals(RetailTables(spark, data_dir))
    return accuracy.select_best_run_per_store(pairs, past_runs.runs)


def error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past run's error and bias by forecast step."""
    _, pairs = _load_forecasts_with_actuals(RetailTables(spark, data_dir))
    return accuracy.error_by_step(pairs)


def hierarchy_weights_and_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's revenue weight and error scale for scoring the upcoming horizon."""
    return compute_weights_and_scales(
        RetailTables(spark, data_dir), [DEFAULT_CONFIG.last_day]
    ).drop("origin")


def _load_forecasts_with_actuals(
    tables: RetailTables,
) -> tuple[runs.ForecastRuns, DataFrame]:
    past_runs = runs.ForecastRuns(tables.past_forecasts)
    return past_runs, past_runs.matched_pairs(tables.sales_spans(*past_runs.days))
