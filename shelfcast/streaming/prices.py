"""Streaming jobs that consume price changes."""

from pyspark.sql import DataFrame

from shelfcast.operators.prices import summarize_prices
from shelfcast.plans.prices import PriceTable
from shelfcast.sources.versioned import SERIES_BUCKETS, SeriesTable
from shelfcast.streaming.job import StreamJob


class PriceStatistics(StreamJob):
    """Maintains current prices and each series' release week and price statistics.

    Applying a change is idempotent, so this job needs no deduplication state.
    """

    def __init__(
        self, path: str, prices: DataFrame, num_buckets: int = SERIES_BUCKETS
    ) -> None:
        super().__init__(prices.sparkSession, path)
        self.prices = PriceTable(self.spark, f"{path}/prices", num_buckets)
        self.statistics = SeriesTable(self.spark, f"{path}/statistics", num_buckets)
        self.prices.create(prices)

    def process(self, batch: DataFrame) -> None:
        self.prices.apply(batch)
        affected_partitions = (
            self.statistics.partitions_of(batch) if self.statistics.exists() else None
        )
        self.statistics.overwrite(
            summarize_prices(self.prices.read(affected_partitions)),
            affected_partitions or (),
        )

    def read(self) -> DataFrame:
        return self.statistics.read()
