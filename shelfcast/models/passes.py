"""Spark jobs that aggregate training data for models too large for one task, many models per job."""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, size, struct

from shelfcast.models import histograms
from shelfcast.models.blocks import (
    BLOCK_SCHEMA,
    ROWS_IN_MEMORY,
    Batches,
    Block,
    read_blocks,
)
from shelfcast.models.growth import siblings
from shelfcast.models.histograms import NO_PARENT, HISTOGRAM_STATS, SplitRequest
from shelfcast.models.trees import find_leaves, prune_to_nodes, tree_scores

# A task flushes its buffered histograms once they exceed this size.
HISTOGRAM_BUFFER_BYTES = 256 << 20
# With fewer histograms than this, launching a task takes longer than the split search itself.
MIN_HISTOGRAMS_PER_TASK = 128

_HISTOGRAM_KEY = ["model", "node", "feature"]
_HISTOGRAM_SCHEMA = (
    "model long, node long, feature long, bins array<short>, sums array<double>"
)
_SPLIT_SCHEMA = (
    "bin bigint, has_missing boolean, missing_right boolean, gain float, "
    + ", ".join(
        f"{side}_{name} double"
        for side in ("left", "right")
        for name in HISTOGRAM_STATS
    )
)
_ERROR_SCHEMA = (
    "model bigint, tree bigint, deviance double, n_valid bigint, squared_error double"
)

# Split requests for the trees being grown, keyed by model index.
SplitRequests = Mapping[int, SplitRequest]


class TrainingState(NamedTuple):
    """The state that a task needs for a model in training.

    Attributes:
        group: The group whose rows the model is trained on.
        score_row: The model's row index in the score matrix of that group's blocks.
        recent_trees: Completed trees not yet included in those scores.
        power: The Tweedie variance power.
    """

    group: str
    score_row: int
    recent_trees: list[np.ndarray]
    power: float

    def staged_scores(
        self, block: Block, rows: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield log forecasts for ``rows`` (default: all) before the recent trees and after each."""
        scores = (
            block.scores[self.score_row]
            if len(block.scores)
            else np.zeros(len(block.rows))
        )
        scores = scores if rows is None else scores.take(rows)
        yield scores
        for tree in self.recent_trees:
            scores = scores + tree_scores(tree, block.matrix, rows)
            yield scores

    def scores(self, block: Block, rows: np.ndarray | None = None) -> np.ndarray:
        """Return log forecasts for ``rows`` (default: all) using every completed tree."""
        return deque(self.staged_scores(block, rows), maxlen=1).pop()


def task_histograms(
    blocks: DataFrame,
    bins: int,
    models: Sequence[TrainingState],
    requests: SplitRequests,
) -> DataFrame:
    """Build each task's sparse partial histograms for the requested leaves, keyed by parent node."""
    return blocks.mapInArrow(
        partial(_build_partial_histograms, bins, models, requests), _HISTOGRAM_SCHEMA
    )


def next_level(
    summed: DataFrame, last_level: DataFrame | None, bins: int, requests: SplitRequests
) -> DataFrame:
    """Merge partial histograms and find the best split for each new leaf and feature.

    Histograms are shuffled by leaf and feature, so no task has to hold all of a leaf's histograms.
    Each larger child's histogram is derived by subtraction from its parent's in ``last_level``.
    """
    n_histograms = sum(
        len(request.summed) * len(request.features) for request in requests.values()
    )
    cores = summed.sparkSession.sparkContext.defaultParallelism
    partials = summed.withColumn("of_parent", lit(0))
    if last_level is not None:
        partials = partials.union(
            last_level.where(size("bins") > 0).select(*summed.columns, lit(1))
        )
    return (
        partials.repartition(
            min(n_histograms // MIN_HISTOGRAMS_PER_TASK + 1, cores), *_HISTOGRAM_KEY
        )
        .sortWithinPartitions(*_HISTOGRAM_KEY)
        .mapInArrow(
            partial(_find_child_splits, bins, requests),
            f"{_HISTOGRAM_SCHEMA}, {_SPLIT_SCHEMA}",
        )
    )


def best_splits(level: DataFrame) -> np.ndarray:
    """Return the highest-gain split for each leaf, breaking ties by the lowest feature index.

    A cached level has few enough leaves to compare its splits on the driver, avoiding a shuffle.
    """
    if level.is_cached:
        splits = level.drop("bins", "sums").toArrow().to_pandas()
        ranked_splits = splits.sort_values(["gain", "feature"], ascending=[False, True])
        return ranked_splits.drop_duplicates(["model", "node"]).to_records(index=False)
    split = struct(*level.drop("model", "node", "bins", "sums").columns)
    best_split = max_by(split, struct("gain", -col("feature"))).alias("best")
    best_per_leaf = (
        level.groupBy("model", "node").agg(best_split).select("model", "node", "best.*")
    )
    return best_per_leaf.toArrow().to_pandas().to_records(index=False)


def staged_errors(blocks: DataFrame, models: Sequence[TrainingState]) -> pd.DataFrame:
    """Return the error totals after each recent tree, by ``model`` index and ``tree`` position."""
    errors = blocks.mapInArrow(partial(_sum_errors, models), _ERROR_SCHEMA)
    totals = errors.groupBy("model", "tree").sum("deviance", "n_valid", "squared_error")
    return (
        totals.toDF(*errors.columns)
        .toArrow()
        .to_pandas()
        .sort_values(["model", "tree"])
    )


def update_scores(blocks: DataFrame, models: Sequence[TrainingState]) -> DataFrame:
    """Return the blocks with each model's recent trees added to their scores."""

    def apply_recent_trees(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, np.uint8):
            scores = [
                model.scores(block) for model in models if model.group == block.group
            ]
            if scores:
                yield block._replace(scores=np.stack(scores)).to_batch()

    return blocks.mapInArrow(apply_recent_trees, BLOCK_SCHEMA)


def _to_sparse_histograms(keys: np.ndarray, sums: np.ndarray) -> dict[str, pa.Array]:
    """Convert dense histograms to ``_HISTOGRAM_SCHEMA`` columns, dropping empty bins."""
    histogram_idx, bin_idx = np.nonzero(sums[:, 0])
    offsets = np.searchsorted(histogram_idx, np.arange(len(sums) + 1)).astype(np.int32)
    return {
        **dict(zip(_HISTOGRAM_KEY, map(pa.array, keys.T), strict=True)),
        "bins": pa.ListArray.from_arrays(offsets, bin_idx.astype(np.int16)),
        "sums": pa.ListArray.from_arrays(
            offsets * len(HISTOGRAM_STATS), sums[histogram_idx, :, bin_idx].ravel()
        ),
    }


def _build_partial_histograms(
    bins: int,
    models: Sequence[TrainingState],
    requests: SplitRequests,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            model_idx, sums = buffer.popitem()
            request = requests[model_idx]
            leaf, feature = np.nonzero(sums[:, :, 0].any(axis=2))
            keys = [
                np.full(len(leaf), model_idx),
                request.parents[leaf],
                request.features[feature],
            ]
            yield pa.record_batch(
                _to_sparse_histograms(np.column_stack(keys), sums[leaf, feature])
            )

    for model_idx, rows in _batch_histogram_rows(models, requests, batches):
        buffer[model_idx] = buffer.get(model_idx, 0) + histograms.build_histograms(
            *rows, bins, requests[model_idx]
        )
        if sum(sums.nbytes for sums in buffer.values()) > HISTOGRAM_BUFFER_BYTES:
            yield from flush()
    yield from flush()


def _batch_histogram_rows(
    models: Sequence[TrainingState], requests: SplitRequests, batches: Batches
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Select each model's histogram input rows from the blocks and yield them in bounded batches."""
    buffer: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
    row_counts: Counter[int] = Counter()
    requests = {
        i: request._replace(tree=prune_to_nodes(request.tree, request.summed))
        for i, request in requests.items()
    }

    def flush(max_buffered_rows: int) -> Iterator[tuple[int, list[np.ndarray]]]:
        while row_counts.total() > max_buffered_rows:
            [(model_idx, _)] = row_counts.most_common(1)
            del row_counts[model_idx]
            yield model_idx, [
                np.hstack(chunks) for chunks in zip(*buffer.pop(model_idx), strict=True)
            ]

    for block in read_blocks(batches, np.uint8):
        for model_idx, request in requests.items():
            if models[model_idx].group == block.group:
                matrix, node_ids, terms = _select_and_score_rows(
                    block, models[model_idx], request
                )
                buffer[model_idx].append((matrix, node_ids, terms))
                row_counts[model_idx] += len(node_ids)
                yield from flush(ROWS_IN_MEMORY)
    yield from flush(0)


def _select_and_score_rows(
    block: Block, model: TrainingState, request: SplitRequest
) -> tuple[np.ndarray, ...]:
    """Return the features, node IDs and Tweedie terms of the rows needed for the histograms.

    Below the root, at most half of the rows are needed, and only those are scored and copied.
    """
    node_ids = find_leaves(request.tree, block.matrix)
    rows = histograms.select_histogram_rows(block, node_ids, request)
    sales = block.rows["sales"].take(rows)
    scores = model.scores(block, rows)
    terms = histograms.tweedie_terms(sales, scores, request.power)
    # All indices are in range; mode="wrap" is only used to skip the slower bounds check.
    return (
        block.matrix[request.features].take(rows, axis=1, mode="wrap"),
        node_ids.take(rows),
        terms,
    )


def _merge_histograms(
    width: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge partial histograms into child and parent totals per key. Input must be sorted by key."""
    shape = (2, len(HISTOGRAM_STATS), width)
    keys = np.empty((0, len(_HISTOGRAM_KEY)), np.int64)
    sums = np.empty((0, *shape))
    for batch in batches:
        combined_keys = np.vstack(
            [keys, np.column_stack([batch[name] for name in _HISTOGRAM_KEY])]
        )
        is_new_key = np.diff(combined_keys, axis=0, prepend=-2).any(axis=1)
        key_idx = (np.cumsum(is_new_key) - 1)[len(keys) :]
        keys = combined_keys[is_new_key]
        sums = np.concatenate([sums, np.zeros((len(keys) - len(sums), *shape))])

        row_idx = batch["bins"].value_parent_indices().to_numpy()
        is_parent = np.asarray(batch["of_parent"])[row_idx]
        bin_idx = np.asarray(batch["bins"].flatten())
        for stat_idx, values in enumerate(
            np.asarray(batch["sums"].flatten()).reshape(-1, len(HISTOGRAM_STATS)).T
        ):
            flat_idx = np.ravel_multi_index(
                (key_idx[row_idx], is_parent, stat_idx, bin_idx), sums.shape
            )
            np.add.at(sums.ravel(), flat_idx, values)
        yield keys[:-1], sums[:-1]
        keys, sums = keys[-1:], sums[-1:]
    yield keys, sums


def _find_child_splits(
    bins: int, requests: SplitRequests, batches: Batches
) -> Iterator[pa.RecordBatch]:
    smaller_children = {
        (model_idx, parent): child
        for model_idx, request in requests.items()
        for parent, child in zip(request.parents, request.summed, strict=True)
    }
    for keys, sums in _merge_histograms(bins + 1, batches):
        children = np.array(
            [smaller_children.get((m, n), -1) for m, n, _ in keys.tolist()], int
        )
        has_smaller = children >= 0
        has_larger = has_smaller & (keys[:, 1] != NO_PARENT)
        keys = np.vstack([keys[has_smaller], keys[has_larger]])
        keys[:, 1] = np.concatenate(
            [children[has_smaller], siblings(children[has_larger])]
        )
        larger_sums = histograms.subtract_histograms(
            sums[has_larger, 1], sums[has_larger, 0]
        )
        sums = np.concatenate([sums[has_smaller, 0], larger_sums])

        key_requests = [requests[model_idx] for model_idx in keys[:, 0]]
        min_rows = np.array([request.min_leaf_rows for request in key_requests])
        powers = np.array([request.power for request in key_requests])
        splits = histograms.find_best_splits(sums, min_rows, powers)
        # Keep a histogram only if a child of its leaf could be large enough to split.
        sums[sums[:, 0].sum(axis=1) < 3 * min_rows] = 0
        yield pa.record_batch(_to_sparse_histograms(keys, sums) | splits)


def _sum_errors(
    models: Sequence[TrainingState], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches, np.uint8):
        errors = [
            {
                "model": model_idx,
                "tree": stage,
                **histograms.compute_error_sums(block, scores, model.power),
            }
            for model_idx, model in enumerate(models)
            if model.group == block.group
            for stage, scores in enumerate(model.staged_scores(block))
            if stage
        ]
        if errors:
            yield pa.RecordBatch.from_pylist(errors)
