"""Tests that deep tree traversal only processes rows that are still on a path to a target node."""

import numpy as np

from shelfcast.models import trees
from tests.test_summing import make_random_tree, find_leaf


def test_rows_skip_remaining_levels_after_reaching_a_leaf(monkeypatch):
    rng = np.random.default_rng(0)
    tree = make_random_tree(rng, 600)
    binned = rng.integers(0, 9, (4, 2000), np.uint8)
    step_counts, original_descend = [], trees.descend

    def spy_descend(tree, matrix, nodes, levels, rows):
        step_counts.append(len(nodes) * levels)
        return original_descend(tree, matrix, nodes, levels, rows)

    monkeypatch.setattr(trees, "descend", spy_descend)
    expected = [find_leaf(tree, row_bins) for row_bins in binned.T]
    np.testing.assert_array_equal(trees.find_leaves(tree, binned), expected)
    assert 0 < sum(step_counts) < len(expected) * tree["depth"].max() / 3


def test_pruning_preserves_target_leaf_assignments_and_stops_other_rows_early():
    rng = np.random.default_rng(1)
    tree = make_random_tree(rng, 600)
    binned = rng.integers(0, 9, (4, 2000), np.uint8)
    end_nodes = np.array([find_leaf(tree, row_bins) for row_bins in binned.T])
    targets = np.unique(end_nodes[np.isnan(tree["threshold"][end_nodes])])[::5]
    pruned_end_nodes = trees.find_leaves(trees.prune_to_nodes(tree, targets), binned)
    np.testing.assert_array_equal(
        pruned_end_nodes[:, None] == targets, end_nodes[:, None] == targets
    )
    assert tree["depth"][pruned_end_nodes].sum() < tree["depth"][end_nodes].sum()
