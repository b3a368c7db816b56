"""Model state and tree growth, shared by single-task and distributed training."""

# Models are serialized to executors; evaluated annotations would pull in the matrix's Spark code.
from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.models.histograms import (
    NO_PARENT,
    SMOOTHING_PRIOR,
    HISTOGRAM_STATS,
    SplitRequest,
)
from shelfcast.models.matrix import TrainingMatrix
from shelfcast.models.settings import BoostingSettings
from shelfcast.models.trees import (
    TREE_SCHEMA,
    create_leaves,
    tree_from_arrow,
    trees_to_arrow,
)


class FitSpec(NamedTuple):
    """Specification of a model to train.

    Attributes:
        group: The group whose rows are used for training.
        settings: Boosting hyperparameters.
        trial_id: Identifies the model within its group.
        withheld: Features to exclude from training.
        stamp: Identifies the training data, so checkpoints from other data are never resumed.
    """

    group: str
    settings: BoostingSettings
    trial_id: int = 0
    withheld: tuple[str, ...] = ()
    stamp: str = ""

    @property
    def key(self) -> str:
        """A deterministic hash that identifies this spec."""
        fields = tuple(self._replace(settings=self.settings.to_json()))
        return sha256(repr(fields).encode()).hexdigest()[:24]


class Model:
    """A model being trained. Round 0 is a single leaf that holds the initial prediction."""

    def __init__(
        self, fit: FitSpec, matrix: TrainingMatrix, next_round: int, last_round: int
    ) -> None:
        self.fit = fit
        self.next_round = next_round
        self.last_round = last_round
        self.n_rows = matrix.n_rows[fit.group]
        self._bin_starts = matrix.bin_starts[fit.group]
        self._features = np.flatnonzero(
            [name not in fit.withheld for name in matrix.features]
        )
        log_mean = _log_factor(matrix.mean_sales[fit.group] * self.n_rows, self.n_rows)
        self._start = log_mean if fit.settings.start_from_mean else 0.0

    def is_due(self) -> bool:
        """Return whether any boosting rounds remain."""
        return self.next_round <= self.last_round

    def plant(self, round_no: int) -> GrowingTree:
        """Initialize a round's tree with its row and feature subsamples."""
        settings = self.fit.settings
        features = np.random.default_rng([settings.seed, 0, round_no]).permutation(
            self._features
        )
        n_resamples = max(round_no - 1, 0) // settings.redraw_every
        row_rng = np.random.default_rng([settings.seed, 1, n_resamples])
        request = SplitRequest(
            tree=create_leaves(0, 0, [0.0 if round_no else self._start]),
            parents=np.array([NO_PARENT]),
            summed=np.array([0] if round_no else []),
            features=np.sort(
                features[: math.ceil(settings.feature_share * len(features))]
            ),
            # Any odd multiplier permutes the row hashes, so sampling is independent of partitioning.
            row_draw=row_rng.integers(2**64, dtype=np.uint64) | np.uint64(1),
            row_share=settings.row_share,
            min_leaf_rows=settings.min_leaf_rows,
            power=settings.power,
        )
        return GrowingTree(request, settings)

    def tree_rows(
        self, first_round: int, trees: Sequence[np.ndarray], error_sums: pd.DataFrame
    ) -> pa.Table:
        """Convert consecutive trees to table rows, mapping bin thresholds to feature values."""
        trees = [tree.copy() for tree in trees]
        for tree in trees:
            is_internal = ~np.isnan(tree["threshold"])
            bin_index = tree["threshold"][is_internal].astype(int) - 1
            tree["threshold"][is_internal] = self._bin_starts[
                tree["feature"][is_internal], bin_index
            ]
        columns = {
            "fit": [self.fit.key] * len(trees),
            "group": [self.fit.group] * len(trees),
            "trial_id": [self.fit.trial_id] * len(trees),
            "round_no": first_round + np.arange(len(trees)),
            "nodes": trees_to_arrow(trees),
            "n_train": [self.n_rows] * len(trees),
            "train_deviance": error_sums["deviance"] / self.n_rows,
            "valid_rmse": np.sqrt(error_sums["squared_error"] / error_sums["n_valid"]),
        }
        return pa.table(columns, TREE_SCHEMA)

    def binned_tree(self, nodes: pa.ListScalar) -> np.ndarray:
        """Deserialize a saved tree and map its thresholds back to bin indices."""
        tree = tree_from_arrow(nodes)
        is_internal = ~np.isnan(tree["threshold"])
        at_or_below_threshold = (
            self._bin_starts[tree["feature"][is_internal]]
            <= tree["threshold"][is_internal, None]
        )
        tree["threshold"][is_internal] = at_or_below_threshold.sum(axis=1)
        return tree


class GrowingTree:
    """A tree that is grown one level at a time."""

    def __init__(self, request: SplitRequest, settings: BoostingSettings) -> None:
        self.request = request
        self._settings = settings
        self._depth = 0

    def can_grow(self) -> bool:
        """Return whether any leaf is eligible for splitting at the next level."""
        within_limits = (
            self._spare_leaves() > 0 and self._depth != self._settings.max_depth
        )
        return within_limits and len(self.request.summed) > 0

    def split(self, best_splits: np.ndarray) -> None:
        """Given each leaf's best split, apply those with the highest gain, up to the leaf limit."""
        tree, settings = self.request.tree, self._settings
        best_splits = best_splits[
            np.lexsort(
                (best_splits["node"], best_splits["feature"], -best_splits["gain"])
            )
        ]
        row_counts, observed, expected = (
            np.column_stack([best_splits[f"left_{name}"], best_splits[f"right_{name}"]])
            for name in HISTOGRAM_STATS
        )
        if self._depth == 0:
            tree["value"] = settings.learning_rate * _log_factor(
                observed.sum(), expected.sum()
            )
        self._depth += 1

        n_splits = min(self._spare_leaves(), (best_splits["gain"] > 0).sum())
        selected = best_splits[:n_splits]
        row_counts = row_counts[:n_splits]
        leaf_values = settings.learning_rate * _log_factor(
            observed[:n_splits], expected[:n_splits]
        )
        children = create_leaves(len(tree), self._depth, leaf_values.ravel())
        parents = selected["node"]
        left = children["left"][::2]
        tree["feature"][parents] = selected["feature"]
        tree["threshold"][parents] = selected["bin"]
        tree["gain"][parents] = selected["gain"]
        tree["left"][parents] = left
        default_child = left + selected["missing_right"]
        tree["if_missing"][parents] = np.where(
            selected["has_missing"], default_child, parents
        )

        is_splittable = row_counts.max(axis=1) >= 2 * settings.min_leaf_rows
        self.request = self.request._replace(
            tree=np.concatenate([tree, children]),
            parents=parents[is_splittable],
            summed=(left + row_counts.argmin(axis=1))[is_splittable],
        )

    def _spare_leaves(self) -> int:
        return self._settings.num_leaves - (len(self.request.tree) + 1) // 2


def siblings(nodes: np.ndarray) -> np.ndarray:
    """Return the index of each node's sibling. Left children have odd indices."""
    return nodes + np.where(nodes % 2, 1, -1)


def _log_factor(
    observed: np.ndarray | float, expected: np.ndarray | float
) -> np.ndarray:
    return np.log((observed + SMOOTHING_PRIOR) / (expected + SMOOTHING_PRIOR))
