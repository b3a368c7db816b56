"""Streaming jobs that consume till postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.columns import DAY_KEY, NODE_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.keys import period_start
from shelfcast.operators.accuracy import error_aggregates
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.postings import (
    daily_totals_with_lateness,
    hierarchy_revenue,
    is_countable,
)
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.job import ExactlyOnceJob

DAYS_PER_PARTITION = 7


class PostingTotals(ExactlyOnceJob):
    """Maintains totals by day ``d``; each batch rewrites only the affected weekly partitions."""

    def __init__(self, spark: SparkSession, path: str, config: ForecastConfig) -> None:
        self.week = period_start(col("d"), DAYS_PER_PARTITION)
        super().__init__(spark, path, "posting_id", self.week)
        self.config = config
        self.totals = VersionedTable(spark, f"{path}/totals", self.week)

    def process(self, batch: DataFrame) -> None:
        super().process(batch.filter(is_countable(self.config)))

    def read(self) -> DataFrame:
        return self.totals.read()


class DailySales(PostingTotals):
    """Maintains sales per series and day, with total and late posting counts."""

    def __init__(
        self,
        path: str,
        series: DataFrame,
        calendar: DataFrame,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        super().__init__(series.sparkSession, path, config)
        self.series = series
        self.calendar = calendar

    def take_in(self, new_postings: DataFrame) -> None:
        totals = daily_totals_with_lateness(
            new_postings, self.series, self.calendar, self.config
        )
        self.add_totals(self.totals, totals, DAY_KEY)


class HierarchyRevenue(PostingTotals):
    """Maintains daily units and revenue for every node in the hierarchy."""

    def __init__(
        self,
        path: str,
        series: DataFrame,
        calendar: DataFrame,
        prices: DataFrame,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        super().__init__(series.sparkSession, path, config)
        self.series = series
        self.calendar = calendar
        self.prices = prices

    def take_in(self, new_postings: DataFrame) -> None:
        totals = hierarchy_revenue(
            new_postings, self.series, self.calendar, self.prices, self.config
        )
        self.add_totals(self.totals, totals, [*NODE_KEY, "d"])


class ForecastError(PostingTotals):
    """Maintains the error of stored forecasts per store and day, recomputed when sales change."""

    def __init__(
        self, path: str, forecasts: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(forecasts.sparkSession, path, config)
        self.errors = VersionedTable(self.spark, f"{path}/errors", self.week)
        self.standing = VersionedTable(self.spark, f"{path}/forecasts", self.week)
        self.standing.create(forecasts.select(*DAY_KEY, "forecast").dropna())

    def take_in(self, new_postings: DataFrame) -> None:
        sales = new_postings.groupBy(*DAY_KEY).agg(F.sum("units").alias("sales"))
        self.add_totals(self.totals, sales, DAY_KEY)
        weeks = (
            self.totals.partitions_of(new_postings) if self.errors.exists() else None
        )
        joined_df = shuffle_join(
            self.standing.read(weeks), self.totals.read(weeks), DAY_KEY, "left"
        )
        self.errors.overwrite(
            joined_df.fillna(0, ["sales"])
            .groupBy("store_id", "d")
            .agg(
                count("*").alias("n_series"),
                F.sum("sales").alias("sales"),
                F.sum("forecast").alias("forecast"),
                *error_aggregates("rmse"),
            )
        )

    def read(self) -> DataFrame:
        return self.errors.read()
