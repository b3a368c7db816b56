"""Histogram aggregation by leaf, feature and bin, and histogram-based split finding.

Under Tweedie loss with power p, a set of rows with sales y and predictions m is summarized by two
sums: *observed*, of ``y * m ** (1 - p)``, and *expected*, of ``m ** (2 - p)``. Their ratio is the
optimal multiplier for the predictions, and the remaining loss is proportional to
``observed ** (2 - p) * expected ** (p - 1)`` (Yang, Qian and Zou, "Insurance premium prediction via
gradient tree-boosted Tweedie compound Poisson models", 2018). Partial sums can be merged across
tasks, so distributed training produces exactly the same trees as local training. Histograms can
also be subtracted, so only the smaller child of a split is aggregated from rows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.models.blocks import Block, row_hashes
from shelfcast.models.matrix import MISSING_BIN

# Added to both sums of every leaf, so a leaf with no sales still predicts a positive value.
SMOOTHING_PRIOR = 1.0
HISTOGRAM_STATS = ("rows", "observed", "expected")
NO_PARENT = -1

# A joint histogram is faster on large inputs if it has far fewer cells than rows and fits in the
# CPU cache.
_MIN_JOINT_ROWS = 5000
_ROWS_PER_JOINT_CELL = 4
_MAX_JOINT_CELLS = 24_000


class SplitRequest(NamedTuple):
    """The nodes, row sample and features used to find splits for a tree's next level.

    ``summed`` holds the smaller child of each node in ``parents``, or the root of a new tree.
    """

    tree: np.ndarray
    parents: np.ndarray
    summed: np.ndarray
    features: np.ndarray
    row_draw: np.uint64
    row_share: float
    min_leaf_rows: int
    power: float


def tweedie_terms(sales: np.ndarray, scores: np.ndarray, power: float) -> np.ndarray:
    """Return each row's observed and expected terms as a complex number, to sum both at once."""
    terms = np.empty(len(scores), complex)
    terms.real = sales * np.exp((1 - power) * scores)
    terms.imag = np.exp((2 - power) * scores)
    return terms


def select_histogram_rows(
    block: Block, node_ids: np.ndarray, request: SplitRequest
) -> np.ndarray:
    """Return the indices of sampled rows whose entry in ``node_ids`` is in ``request.summed``."""
    is_summed = np.zeros(len(request.tree), bool)
    is_summed[request.summed] = True
    indices = np.flatnonzero(is_summed.take(node_ids))
    hashes = row_hashes(
        block.rows["series"].take(indices), block.rows["d"].take(indices)
    )
    return indices.compress(hashes * request.row_draw / 2.0**64 <= request.row_share)


def build_histograms(
    matrix: np.ndarray,
    node_ids: np.ndarray,
    terms: np.ndarray,
    n_bins: int,
    request: SplitRequest,
) -> np.ndarray:
    """Aggregate the rows from ``select_histogram_rows`` by leaf, feature, statistic and bin.

    ``matrix`` contains only the requested features. Bundled features share one pass over the rows
    to build a joint histogram, whose marginals are the per-feature histograms.
    """
    n_leaves = len(request.summed)
    node_to_leaf = np.zeros(len(request.tree), np.uint32)
    node_to_leaf[request.summed] = np.arange(n_leaves)
    leaf_indices = node_to_leaf.take(node_ids)
    bins_per_feature = [
        max_bin + 1 for max_bin in matrix.max(axis=1, initial=0).tolist()
    ]
    max_cells = min(len(node_ids) // _ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS) // n_leaves
    histograms = np.zeros((n_leaves, len(matrix), len(HISTOGRAM_STATS), n_bins + 1))
    for bundle in _bundle_features(
        bins_per_feature, max_cells if len(node_ids) >= _MIN_JOINT_ROWS else 0
    ):
        cell_indices = leaf_indices
        for feature in bundle:
            cell_indices = cell_indices * bins_per_feature[feature]
            cell_indices += matrix[feature]
        cell_indices = cell_indices.astype(np.intp)
        totals = np.zeros(
            n_leaves * math.prod(bins_per_feature[feature] for feature in bundle),
            complex,
        )
        np.add.at(totals, cell_indices, terms)
        joint = np.stack(
            [np.bincount(cell_indices, minlength=len(totals)), totals.real, totals.imag]
        )
        *leading_features, last_feature = bundle
        for feature in leading_features:
            joint = joint.reshape(
                len(HISTOGRAM_STATS), n_leaves, bins_per_feature[feature], -1
            )
            histograms[:, feature, :, : bins_per_feature[feature]] = np.einsum(
                "slbo->lsb", joint
            )
            joint = np.einsum("slbo->slo", joint)
        histograms[:, last_feature, :, : bins_per_feature[last_feature]] = (
            joint.reshape(len(HISTOGRAM_STATS), n_leaves, -1).swapaxes(0, 1)
        )
    return histograms


def _bundle_features(
    bins_per_feature: list[int], max_cells: int
) -> Iterator[list[int]]:
    """Yield bundles of feature indices whose joint histogram has at most ``max_cells`` cells.

    A feature that exceeds the limit by itself gets its own bundle.
    """
    remaining = sorted(
        range(len(bins_per_feature)), key=bins_per_feature.__getitem__, reverse=True
    )
    while remaining:
        bundle, n_cells = remaining[:1], bins_per_feature[remaining[0]]
        for feature in remaining[1:]:
            if n_cells * bins_per_feature[feature] <= max_cells:
                bundle.append(feature)
                n_cells *= bins_per_feature[feature]
        remaining = [feature for feature in remaining if feature not in bundle]
        yield bundle


def subtract_histograms(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Return the sibling's histograms, zeroing empty bins to remove rounding errors."""
    sibling = parent - child
    return np.where(sibling[..., :1, :] > 0, sibling, 0.0)


def find_best_splits(
    histograms: np.ndarray, min_leaf_rows: np.ndarray | int, power: np.ndarray | float
) -> dict[str, np.ndarray]:
    """Find each histogram's best split, trying missing values on both sides of every threshold.

    Loss is only computed for non-duplicate splits with at least ``min_leaf_rows`` rows per child.
    """
    cumulative = histograms.cumsum(axis=2)
    totals = cumulative[..., -1]
    missing = histograms[..., MISSING_BIN]
    all_hist_idx = np.arange(len(histograms))
    powers = np.broadcast_to(power, len(histograms))

    def get_child_stats(
        hist_idx: np.ndarray, split_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        missing_right, last_left_bin = np.divmod(split_idx, histograms.shape[2] - 1)
        left = (
            cumulative[hist_idx, :, last_left_bin]
            - missing_right[:, None] * missing[hist_idx]
        )
        return left, totals[hist_idx] - left

    def compute_loss(stats: np.ndarray, power: np.ndarray) -> np.ndarray:
        return (stats[:, 1] + SMOOTHING_PRIOR) ** (2 - power) * (
            stats[:, 2] + SMOOTHING_PRIOR
        ) ** (power - 1) - SMOOTHING_PRIOR

    cumulative_counts = cumulative[:, 0, :-1]
    is_nonempty = histograms[:, 0, :-1] > 0
    n_left = np.hstack([cumulative_counts, cumulative_counts - missing[:, :1]])
    has_min_rows = np.minimum(n_left, totals[:, :1] - n_left) >= np.reshape(
        min_leaf_rows, (-1, 1)
    )
    hist_idx, split_idx = np.nonzero(
        has_min_rows & np.hstack([is_nonempty, is_nonempty & (missing[:, :1] > 0)])
    )
    (left, right), power = get_child_stats(hist_idx, split_idx), powers[hist_idx]
    loss_reduction = (
        compute_loss(totals, powers)[hist_idx]
        - compute_loss(left, power)
        - compute_loss(right, power)
    )
    # Use single precision so that summation order does not break ties between equal-gain splits.
    gains = np.full(n_left.shape, -np.inf, np.float32)
    gains[hist_idx, split_idx] = loss_reduction * 2 / ((power - 1) * (2 - power))

    best_split_idx = gains.argmax(axis=1)
    left, right = get_child_stats(all_hist_idx, best_split_idx)
    missing_right, last_left_bin = np.divmod(best_split_idx, cumulative_counts.shape[1])
    return {
        "bin": last_left_bin + 1,
        "has_missing": missing[:, 0] > 0,
        "missing_right": missing_right == 1,
        "gain": gains[all_hist_idx, best_split_idx],
        **{
            f"left_{name}": left[:, stat_idx]
            for stat_idx, name in enumerate(HISTOGRAM_STATS)
        },
        **{
            f"right_{name}": right[:, stat_idx]
            for stat_idx, name in enumerate(HISTOGRAM_STATS)
        },
    }


def compute_error_sums(
    block: Block, scores: np.ndarray, power: float
) -> dict[str, float]:
    """Return the total deviance of all rows, and the count and squared error of validation rows."""
    sales = block.rows["sales"]
    validation_mask = block.rows["is_valid"]
    terms = tweedie_terms(sales, scores, power)
    one_minus_p = 1 - power
    two_minus_p = 2 - power
    return {
        "deviance": 2
        * (
            sales**two_minus_p / (one_minus_p * two_minus_p)
            - terms.real / one_minus_p
            + terms.imag / two_minus_p
        ).sum(),
        "n_valid": validation_mask.sum(),
        "squared_error": (
            (np.exp(scores[validation_mask]) - sales[validation_mask]) ** 2
        ).sum(),
    }
