"""Incremental updates after the input snapshot: till postings, price changes and forecast runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.columns import DAY_KEY
from shelfcast.plans.publishing import LatestForecasts
from shelfcast.queries.common import load_released_sales, create_work_folder
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RetailTables


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest run, then the older runs, keeping the latest forecast per series-day."""
    latest_forecasts = LatestForecasts(spark, create_work_folder(spark))
    forecasts_df = RetailTables(spark, data_dir).past_forecasts
    is_latest_run = col("run_id") == forecasts_df.agg(F.max("run_id")).first()[0]
    latest_forecasts.publish(forecasts_df.filter(is_latest_run))
    latest_forecasts.publish(forecasts_df.filter(~is_latest_run))
    return latest_forecasts.table.read()
