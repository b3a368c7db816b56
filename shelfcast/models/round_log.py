"""Checkpoints of completed boosting rounds, used to resume interrupted training."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, floor

from shelfcast.models.growth import Model
from shelfcast.models.trees import TREE_SCHEMA
from shelfcast.sources.versioned import VersionedTable

ROUNDS_PER_PARTITION = 500


class RoundLog:
    """Stores trees by fit key. Rounds are committed atomically along with each fit's progress."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        round_bucket = floor(col("round_no") / ROUNDS_PER_PARTITION)
        self._table = VersionedTable(spark, path, concat_ws(".", "fit", round_bucket))

    def last_rounds(self) -> dict[str, int]:
        """Return the last saved round of each fit that has a checkpoint."""
        return self._table.version().notes

    def add(self, trees: DataFrame, last_rounds: dict[str, int]) -> None:
        """Append ``trees`` and record the last completed round of each given fit."""
        self._table.append(trees, last_rounds)

    def read(self, models: Iterable[Model]) -> DataFrame:
        """Read the saved trees of ``models``, listing files only in their partitions."""
        if not self._table.exists():
            return self._table.spark.createDataFrame(TREE_SCHEMA.empty_table())
        fit_keys = {model.fit.key for model in models}
        partitions = self._table.version().folders
        return self._table.read(
            name for name in partitions if name.partition(".")[0] in fit_keys
        )
