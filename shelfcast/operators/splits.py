"""Time-based splits of the feature grid. Models predict future days, so splits are never random."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.columns import SERIES_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig

HISTORY = "history"
HORIZON = "horizon"


def split_name(config: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Return ``history`` through the last observed day and ``horizon`` after it."""
    return when(col("d") <= config.last_day, HISTORY).otherwise(HORIZON)


def forecast_step(config: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Return the number of days from the last observed day to day ``d``."""
    return (col("d") - config.last_day).alias("step")


def select_features(
    grid: DataFrame, features: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns``, followed by ``features`` in the given order."""
    return grid.select(
        *(name for name in keep_columns if name not in features), *features
    )


def select_series(grid: DataFrame, store_id: str, item_id: str) -> DataFrame:
    """Filter the grid to one item in one store."""
    return grid.filter((col("store_id") == store_id) & (col("item_id") == item_id))


def select_training_window(
    grid: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the training rows; ``is_valid`` flags the final days, which are still trained on."""
    rows = grid.filter(col("d").between(config.train_start, config.last_day))
    return rows.withColumn("is_valid", col("d") > config.last_day - config.valid_days)


def split_holdout_folds(
    grid: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Split the grid into a training fold and a later validation fold."""
    day = col("d")
    return (
        grid.filter(day.between(config.train_start, config.holdout_cutoff)),
        grid.filter(day.between(config.holdout_cutoff + 1, config.holdout_end)),
    )


def label_holdout_folds(
    grid: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return both folds labelled by ``fold``; ``is_new`` flags series absent from training."""
    day = col("d")
    first_day = F.min(day).over(Window.partitionBy(*SERIES_KEY))
    return grid.filter(day.between(config.train_start, config.holdout_end)).withColumns(
        {
            "fold": when(day <= config.holdout_cutoff, "train").otherwise("valid"),
            "is_new": first_day > config.holdout_cutoff,
        }
    )
