"""Shared classifier utilities: bounded sampling of labelled data and boosted trees as SQL."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.operators.joins import shuffle_join
from shelfcast.sources.scratch import materialize

ROWS_PER_TRAINING_TASK = 20_000


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest seeded hash of the unique ``key`` column."""
    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53

    # Pre-filter rows whose hash is far above the expected cutoff to avoid shuffling them.
    candidates = df.filter(hash_fraction < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(hash_fraction, key).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` documents, deduplicated by text.

    Labels other than 0 and 1 are ignored, and conflicts resolve to 1. Null text becomes empty.
    """
    valid = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    valid = materialize(
        shuffle_join(valid, docs.select("doc_id"), ["doc_id"], "left_semi")
    )
    sampled_labels = bounded_sample(valid, "doc_id", max_rows, seed)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_texts.groupBy("text").agg(F.max("label").cast("int").alias("label"))


def prepare_training_data(examples: DataFrame) -> DataFrame:
    """Convert feature arrays to vectors, with deterministic partitioning and row order.

    ``examples`` should be materialized, with ``features`` and ``label`` columns.
    """
    n_tasks = 1 + examples.count() // ROWS_PER_TRAINING_TASK
    df = (
        examples.select("features", "label")
        .repartition(n_tasks, "features")
        .coalesce(n_tasks)
    )
    sorted_df = df.sortWithinPartitions("features", "label")
    return materialize(sorted_df.withColumn("features", array_to_vector("features")))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters and the maximum number of training rows."""

    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 2
    max_rows: int = 40_000
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees, each a SQL expression over the feature array ``x``."""

    trees: tuple[str, ...]

    @classmethod
    def fit(cls, examples: DataFrame, settings: TreeSettings) -> "BoostedTrees":
        """Fit with logistic loss on materialized rows of ``features`` arrays and a 0/1 ``label``.

        If ``examples`` is empty, the model always predicts class 0.
        """
        if examples.isEmpty():
            return cls(("-10D",))
        model = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=64,
            seed=settings.seed,
        ).fit(prepare_training_data(examples))

        # Spark's GBT outputs sum to half the log odds, so double the weights.
        return cls(
            tuple(
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), 2 * weight)
                for tree, weight in zip(model.trees, model.treeWeights)
            )
        )

    def log_odds(self, features_col: str) -> Column:
        """Return the log odds of class 1 for the feature arrays in ``features_col``."""
        leaves_sql = f"transform(array(`{features_col}`), x -> array({', '.join(self.trees)}))[0]"
        return expr(f"aggregate({leaves_sql}, 0D, (total, leaf) -> total + leaf)")


def _tree_to_sql(lines: Iterator[str], scale: float) -> str:
    """Recursively convert the next subtree in ``toDebugString`` output to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{scale * float(line.removeprefix('Predict:'))!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, scale)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines, scale)})"
