"""Forecast accuracy reports, computed from rows with both ``sales`` and ``forecast``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from shelfcast.columns import DAY_KEY
from shelfcast.functions import metrics
from shelfcast.operators.joins import lookup_join

# Deviances are rounded to this many decimals so that summation order does not affect ties.
DEVIANCE_DECIMALS = 9


def error_aggregates(*names: str) -> list[Column]:
    """Build aggregate expressions for the named metrics: ``rmse``, ``r2`` or ``deviance``."""
    metric_fns = {
        "rmse": metrics.rmse,
        "r2": metrics.r2,
        "deviance": metrics.tweedie_deviance,
    }
    return [
        metric_fns[name](col("sales"), col("forecast")).alias(name) for name in names
    ]


def mark_best(
    candidates: DataFrame,
    group_cols: Sequence[str],
    tie_break: str,
    loss: Column | None = None,
) -> DataFrame:
    """Flag each group's row with the lowest ``loss`` (default: rounded deviance) as ``is_best``."""
    loss = F.round("deviance", DEVIANCE_DECIMALS) if loss is None else loss
    rank_window = Window.partitionBy(*group_cols).orderBy(
        loss.asc_nulls_last(), tie_break
    )
    return candidates.withColumn("is_best", row_number().over(rank_window) == 1)


def error_metrics(pairs: DataFrame) -> DataFrame:
    """Compute each run's error metrics per store and overall."""
    by_scope = pairs.groupingSets(
        [["run_id", "store_id"], ["run_id"]], "run_id", "store_id"
    ).agg(
        count("*").alias("n_pairs"),
        count_if(col("forecast") > 0).alias("n_positive"),
        *error_aggregates("rmse", "r2", "deviance"),
    )
    return by_scope.select(
        "run_id",
        when(col("store_id").isNull(), "all").otherwise("store").alias("scope"),
        coalesce("store_id", lit("all")).alias("store_id"),
        *by_scope.drop("run_id", "store_id").columns,
    )


def error_by_step(pairs: DataFrame) -> DataFrame:
    """Compute each run's RMSE and bias per department and forecast step (days ahead)."""
    return pairs.groupBy("run_id", "dept_id", "step").agg(
        count("*").alias("n_pairs"),
        F.sum("sales").alias("sales"),
        F.sum("forecast").alias("forecast"),
        *error_aggregates("rmse"),
        avg(col("forecast") - col("sales")).alias("bias"),
    )


def select_best_run_per_store(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Select the run with the lowest deviance for each forecast origin and store.

    Runs are compared only on rows where all of them have a positive forecast, so that none can
    rank first by skipping series that are hard to forecast.
    """
    run_counts = runs.groupBy("origin").agg(count("*").alias("n_runs"))
    positive_pairs = lookup_join(
        pairs.filter(col("forecast") > 0), run_counts, ["origin"], spread_by="item_id"
    )
    n_positive_runs = count("*").over(Window.partitionBy(*DAY_KEY, "origin"))
    scores = (
        positive_pairs.withColumn("entrants", n_positive_runs)
        .filter(col("entrants") == col("n_runs"))
        .groupBy("origin", "store_id", "n_runs", "run_id")
        .agg(count("*").alias("n_pairs"), *error_aggregates("deviance"))
    )
    best_runs = mark_best(scores, ["origin", "store_id"], "run_id").filter("is_best")
    return best_runs.select(
        "origin", "store_id", "n_runs", "n_pairs", "run_id", "deviance"
    )
