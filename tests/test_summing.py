"""Tests for vectorized tree traversal and histograms against row-by-row reference results."""

import numpy as np
import pytest

from shelfcast.models import histograms, trees
from shelfcast.models.histograms import SplitRequest
from shelfcast.models.matrix import MISSING_BIN


def make_random_tree(rng: np.random.Generator, n_splits: int) -> np.ndarray:
    tree = trees.create_leaves(0, 0, [0.0])
    for _ in range(n_splits):
        node = rng.choice(np.flatnonzero(np.isnan(tree["threshold"])))
        left = len(tree)
        tree["feature"][node], tree["threshold"][node] = rng.integers(4), rng.integers(
            1, 9
        )
        tree["left"][node], tree["if_missing"][node] = left, rng.choice(
            [node, left, left + 1]
        )
        tree = np.concatenate(
            [tree, trees.create_leaves(left, tree["depth"][node] + 1, [0.0, 0.0])]
        )
    return tree


def find_leaf(tree: np.ndarray, bins: np.ndarray, node: int = 0) -> int:
    feature, threshold, left, if_missing, *_ = tree[node].tolist()
    bin_index = bins[feature]
    child = (
        if_missing if bin_index == MISSING_BIN else left + int(bin_index >= threshold)
    )
    return node if child == node else find_leaf(tree, bins, child)


@pytest.mark.parametrize("n_splits", [0, 15, 127, 128])
def test_find_leaves_matches_recursive_traversal(n_splits):
    rng = np.random.default_rng(n_splits)
    tree = make_random_tree(rng, n_splits)
    binned = rng.integers(0, 9, (4, 500), np.uint8)
    expected = np.array([find_leaf(tree, bins) for bins in binned.T])
    row_indices = np.arange(0, 500, 7)
    for matrix in (
        binned,
        np.where(binned == MISSING_BIN, np.nan, binned).astype(np.float32),
    ):
        np.testing.assert_array_equal(trees.find_leaves(tree, matrix), expected)
        np.testing.assert_array_equal(
            trees.find_leaves(tree, matrix, row_indices), expected[row_indices]
        )


@pytest.mark.parametrize("n_rows, most_passes", [(0, 6), (5, 6), (40_000, 2)])
def test_histograms_match_reference_and_batch_features_for_large_inputs(
    n_rows, most_passes, monkeypatch
):
    rng = np.random.default_rng(0)
    bins_per_feature = [2, 256, 1, 8, 100, 13]
    matrix = np.stack(
        [rng.integers(0, n_bins, n_rows, np.uint8) for n_bins in bins_per_feature]
    )
    node_ids = rng.integers(1, 3, n_rows)
    terms = rng.random(n_rows) + 1j * rng.random(n_rows)
    expected = np.zeros((2, len(bins_per_feature), 3, 256))
    for feature, bins in enumerate(matrix):
        for stat_index, values in enumerate([1, terms.real, terms.imag]):
            np.add.at(expected, (2 - node_ids, feature, stat_index, bins), values)

    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: calls.append(1) or original_bincount(*args, **kwargs),
    )
    request = SplitRequest(
        make_random_tree(rng, 1), [0, 0], [2, 1], range(6), 1, 1.0, 1, 1.1
    )
    np.testing.assert_allclose(
        histograms.build_histograms(matrix, node_ids, terms, 255, request),
        expected,
        1e-12,
    )
    assert len(calls) <= most_passes
