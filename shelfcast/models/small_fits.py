"""Training of models with small row counts, one model per Spark task.

For these models, the overhead of a Spark job per tree level would far exceed the computation.
Instead, a single job trains many rounds of every model and produces the same trees.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.models import histograms
from shelfcast.models.blocks import (
    Batches,
    Block,
    concat_blocks,
    read_blocks,
    row_hashes,
)
from shelfcast.models.growth import GrowingTree, Model, siblings
from shelfcast.models.matrix import TrainingMatrix
from shelfcast.models.round_log import RoundLog
from shelfcast.models.trees import TREE_SCHEMA, descend, tree_scores
from shelfcast.sources.schemas import create_small_df

ROUNDS_PER_SAVE = 250


def fit_in_tasks(
    matrix: TrainingMatrix, models: Sequence[Model], round_log: RoundLog
) -> None:
    """Train all pending rounds, checkpointing to ``round_log`` after each job."""
    spark = matrix.blocks.sparkSession
    while pending := [model for model in models if model.is_due()]:
        work = [
            (m, range(m.next_round, m.last_round + 1)[:ROUNDS_PER_SAVE])
            for m in pending
        ]
        task_rows = [
            (task_id, model.fit.group, model.fit.key)
            for task_id, model in enumerate(pending)
        ]
        tasks = broadcast(
            create_small_df(spark, task_rows, "task int, group string, fit string")
        )
        blocks = matrix.blocks.join(tasks.drop("fit"), "group")
        saved_trees = (
            round_log.read(pending)
            .join(tasks, "fit")
            .select("task", "round_no", "nodes")
        )
        trees = (
            blocks.unionByName(saved_trees, allowMissingColumns=True)
            .repartitionById(len(pending), "task")
            .mapInArrow(
                partial(_fit_rounds, matrix.bins, work), from_arrow_schema(TREE_SCHEMA)
            )
        )
        round_log.add(trees, {model.fit.key: rounds[-1] for model, rounds in work})
        for model, rounds in work:
            model.next_round = rounds.stop


def _fit_rounds(
    bins: int, work: Sequence[tuple[Model, range]], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Resume training one model from a partition holding its saved trees and training blocks."""
    partition = pa.Table.from_batches(list(batches))
    model, rounds = work[partition["task"][0].as_py()]
    is_block = partition["round_no"].is_null()
    block = concat_blocks(
        read_blocks(partition.filter(is_block).to_batches(), np.uint8)
    )
    # Sort the rows so that floating-point sums are deterministic regardless of input order.
    block = block.take(np.argsort(row_hashes(block.rows["series"], block.rows["d"])))
    scores = np.zeros(len(block.rows))
    power = model.fit.settings.power
    for nodes in (
        partition.select(["round_no", "nodes"]).drop_null().sort_by("round_no")["nodes"]
    ):
        scores += tree_scores(model.binned_tree(nodes), block.matrix)

    trees, errors = [], []
    for round_no in rounds:
        terms = histograms.tweedie_terms(block.rows["sales"], scores, power)
        tree, leaves = _grow_tree(model.plant(round_no), block, terms, bins)
        trees.append(tree)
        scores += tree["value"].take(leaves)
        errors.append(histograms.compute_error_sums(block, scores, power))
    yield from model.tree_rows(rounds.start, trees, pd.DataFrame(errors)).to_batches()


def _grow_tree(
    tree: GrowingTree, block: Block, terms: np.ndarray, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree, routing rows down level by level, and return it with each row's final node ID."""
    node_ids = np.zeros(len(block.rows), np.intp)
    matrix = block.matrix[tree.request.features]
    last_level: dict[int, np.ndarray] = {}
    while tree.can_grow():
        request = tree.request
        nodes = request.summed
        rows = histograms.select_histogram_rows(block, node_ids, request)
        sums = histograms.build_histograms(
            matrix.take(rows, axis=1), node_ids[rows], terms[rows], bins, request
        )
        if last_level:
            parent_sums = np.stack([last_level[parent] for parent in request.parents])
            nodes = np.concatenate([nodes, siblings(nodes)])
            sums = np.concatenate(
                [sums, histograms.subtract_histograms(parent_sums, sums)]
            )
        last_level = dict(zip(nodes, sums, strict=True))

        flat_sums = sums.reshape(-1, *sums.shape[2:])
        splits = histograms.find_best_splits(
            flat_sums, request.min_leaf_rows, request.power
        )
        best_feature_idx = splits["gain"].reshape(len(nodes), -1).argmax(axis=1)
        best_split_idx = (
            np.arange(len(nodes)) * len(request.features) + best_feature_idx
        )
        best_splits = {name: values[best_split_idx] for name, values in splits.items()}
        best_splits |= {"node": nodes, "feature": request.features[best_feature_idx]}
        tree.split(
            np.rec.fromarrays(best_splits.values(), names=list(best_splits)).view(
                np.ndarray
            )
        )
        node_ids = descend(tree.request.tree, block.matrix, node_ids, levels=1)
    return tree.request.tree, node_ids
