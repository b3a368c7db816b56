"""Batch prediction and feature importance for boosted models."""

import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.columns import DAY_KEY
from shelfcast.functions.keys import int_array
from shelfcast.functions.statistics import total
from shelfcast.models.blocks import ROWS_IN_MEMORY, assemble_features, feature_matrix
from shelfcast.models.trees import tree_from_arrow, tree_scores


def predict(
    rows: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    keep: Sequence[str],
    group: str = "store_id",
    trial_ids: Iterable[int] = (0,),
) -> DataFrame:
    """Return each row's ``keep`` columns with a ``forecast`` for each ``trial_id`` of its group.

    The forecast is null where no matching model exists. Full-size models are too large to
    broadcast, so each group's rows are split into shards of bounded size, and a task holds one
    shard and one model at a time. Sharding counts ``rows``, so it should be cheap to read twice.
    """
    max_group_size = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 1
    n_shards = math.ceil(max_group_size / ROWS_IN_MEMORY)
    sharded = rows.select(
        *keep,
        col(group).alias("group"),
        explode(int_array(trial_ids)).alias("trial_id"),
        pmod(xxhash64(*DAY_KEY), lit(n_shards)).cast("int").alias("shard"),
        assemble_features(features),
    )
    all_shards = explode(sequence(lit(0), lit(n_shards - 1))).alias("shard")
    replicated_trees = trees.select(
        "group", "trial_id", "round_no", "nodes", all_shards
    )
    passthrough = sharded.select(*keep, "trial_id")
    schema = StructType([*passthrough.schema, StructField("forecast", DoubleType())])
    cogroup_key = ["group", "trial_id", "shard"]
    return (
        sharded.groupBy(*cogroup_key)
        .cogroup(replicated_trees.groupBy(*cogroup_key))
        .applyInArrow(partial(_score_shard, passthrough.columns), schema)
    )


def _score_shard(keep: list[str], rows: pa.Table, trees: pa.Table) -> pa.Table:
    forecast = pa.nulls(rows.num_rows, pa.float64())
    if rows.num_rows and trees.num_rows:
        matrix = feature_matrix(rows["features"].combine_chunks())
        # Sum the trees in a fixed order so that floating-point results are deterministic.
        sorted_trees = map(tree_from_arrow, trees.sort_by("round_no")["nodes"])
        forecast = pa.array(
            np.exp(sum(tree_scores(tree, matrix) for tree in sorted_trees))
        )
    return rows.select(keep).append_column("forecast", forecast)


def feature_importance(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute split count, gain (deviance reduction), gain share and rank per model and feature."""
    model_key = ["group", "trial_id"]
    splits = trees.select(*model_key, inline("nodes")).filter(col("gain") > 0)
    all_features = explode(sequence(lit(0), lit(len(features) - 1))).alias("feature")
    model_features = trees.filter(col("round_no") == 0).select(*model_key, all_features)
    model_window = Window.partitionBy(*model_key)
    rank_window = model_window.orderBy(desc("gain"), "feature")
    return (
        splits.unionByName(model_features, allowMissingColumns=True)
        .groupBy(*model_key, get(lit(list(features)), "feature").alias("feature"))
        .agg(count("gain").alias("n_splits"), total("gain").alias("gain"))
        .withColumn(
            "gain_share",
            zeroifnull(try_divide("gain", F.sum("gain").over(model_window))),
        )
        .withColumn("importance_rank", row_number().over(rank_window))
    )
