"""Publish forecasts from overlapping runs to a single lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.keys import period_start
from shelfcast.operators.runs import RUN_COLUMNS, get_latest_forecasts
from shelfcast.sources.versioned import VersionedTable

DAYS_PER_PARTITION = 7


class LatestForecasts:
    """A versioned table holding the latest forecast for each series and day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, period_start(col("d"), DAYS_PER_PARTITION)
        )

    def publish(self, runs: DataFrame) -> None:
        """Upsert one or more runs, in any order; an older run never overwrites a newer forecast."""
        self.table.merge(
            runs.select(*RUN_COLUMNS),
            lambda existing, updates: get_latest_forecasts(
                existing.unionByName(updates)
            ),
        )
