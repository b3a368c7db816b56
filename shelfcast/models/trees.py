"""Regression trees, stored as table rows and evaluated as NumPy arrays inside a task.

A model is a set of ``TREE_SCHEMA`` rows. Its forecast for an input row is the exponential of the
sum, over its trees, of the ``value`` of the row's final node. Round 0 is a single leaf
that holds the initial forecast.
"""

import numpy as np
import pyarrow as pa

from shelfcast.models.matrix import MISSING_BIN

# A row is routed to ``left``, to ``left + 1`` if its feature is at or above the threshold, or to
# ``if_missing``. If a node saw no missing values in training, a row with one (e.g. a new item)
# stops there, since that node's value is the best estimate for it. A leaf points to itself and
# has no threshold. ``gain`` is the deviance reduction from a split.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f4"),
        ("left", "i4"),
        ("if_missing", "i4"),
        ("depth", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
_NODE_STRUCT = pa.struct(
    {name: pa.from_numpy_dtype(NODE_DTYPE[name]) for name in NODE_DTYPE.names}
)
TREE_SCHEMA = pa.schema(
    {
        "fit": pa.string(),
        "group": pa.string(),
        "trial_id": pa.int32(),
        "round_no": pa.int32(),
        "nodes": pa.list_(_NODE_STRUCT),
        "n_train": pa.int64(),
        "train_deviance": pa.float64(),
        "valid_rmse": pa.float64(),
    }
)

# Node IDs fit in one byte for trees up to this size.
_SMALL_TREE_NODES = 255
# In larger trees, splits leading to node IDs below this limit are evaluated on all rows.
_MAX_FULL_SCAN_NODES = 63
# Deeper levels are traversed this many at a time, dropping finished rows after each stride.
_LEVELS_PER_STRIDE = 3


def create_leaves(
    first: int, depth: int, values: np.ndarray | list[float]
) -> np.ndarray:
    """Create leaf nodes with consecutive IDs starting at ``first``."""
    leaves = np.zeros(len(values), NODE_DTYPE)
    leaves["threshold"] = np.nan
    leaves["left"] = leaves["if_missing"] = first + np.arange(len(values))
    leaves["depth"] = depth
    leaves["value"] = values
    return leaves


def find_leaves(
    tree: np.ndarray, matrix: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the final node ID for each row index in ``rows`` (default: all rows).

    The thresholds and ``matrix`` must both hold bin indices or both hold raw feature values.
    """
    if len(tree) <= _SMALL_TREE_NODES:
        node_ids = _find_leaves_by_scan(tree, matrix)
        return node_ids if rows is None else node_ids.take(rows)
    if rows is None:
        top_nodes = tree[:_MAX_FULL_SCAN_NODES]
        node_ids = _find_leaves_by_scan(
            _retain_splits(top_nodes, top_nodes["left"] < _MAX_FULL_SCAN_NODES), matrix
        ).astype(np.intp)
    else:
        node_ids = np.zeros(len(rows), np.intp)
    is_split = tree["left"] != np.arange(len(tree))
    active = np.flatnonzero(is_split.take(node_ids))
    while len(active):
        start_nodes = node_ids.take(active)
        row_idx = active if rows is None else rows.take(active)
        node_ids[active] = end_nodes = descend(
            tree, matrix, start_nodes, _LEVELS_PER_STRIDE, row_idx
        )
        active = active.compress(is_split.take(end_nodes) & (end_nodes != start_nodes))
    return node_ids


def prune_to_nodes(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Prune the tree to the splits leading to ``nodes``, so traversal ends early for other rows."""
    splits = np.flatnonzero(tree["left"] != np.arange(len(tree)))
    parents = np.zeros(len(tree), np.intp)
    is_ancestor = np.zeros(len(tree), bool)
    parents[tree["left"][splits]] = parents[tree["left"][splits] + 1] = splits
    while len(nodes := nodes[nodes > 0]):
        nodes = parents.take(nodes)
        is_ancestor[nodes] = True
    return _retain_splits(tree, is_ancestor)


def _retain_splits(tree: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Return a copy with the nodes outside ``keep_mask`` turned into leaves, preserving node IDs."""
    pruned = tree.copy()
    pruned["left"][~keep_mask] = pruned["if_missing"][~keep_mask] = np.flatnonzero(
        ~keep_mask
    )
    pruned["threshold"][~keep_mask] = np.nan
    return pruned


def _find_leaves_by_scan(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Evaluate each split on all rows, which is much faster than per-row lookups for small trees."""
    node_ids = np.zeros(matrix.shape[1], np.uint8)
    for node, (feature, threshold, left, if_missing, *_) in enumerate(tree.tolist()):
        if left != node:
            values = matrix[feature]
            delta = (values >= values.dtype.type(threshold)).view(np.uint8) + (
                left - node
            )
            if if_missing != left:
                # uint8 wraps around, so this also cancels the delta for rows that stop at this node.
                delta += _is_missing(values).view(np.uint8) * (
                    (if_missing - left) % 256
                )
            delta *= (node_ids == node).view(np.uint8)
            node_ids += delta
    return node_ids


def descend(
    tree: np.ndarray,
    matrix: np.ndarray,
    node: np.ndarray,
    levels: int,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Return the node IDs of ``rows`` (default: all) after descending ``levels`` from ``node``."""
    n_rows = matrix.shape[1]
    flat_matrix = matrix.ravel()
    rows = np.arange(n_rows) if rows is None else rows
    offsets = tree["feature"].astype(np.intp) * n_rows
    left = tree["left"].astype(np.intp)
    for _ in range(levels):
        values = flat_matrix.take(offsets.take(node) + rows)
        missing = np.flatnonzero(_is_missing(values))
        child = left.take(node) + (values >= tree["threshold"].take(node))
        child[missing] = tree["if_missing"].take(node[missing])
        node = child
    return node


def _is_missing(values: np.ndarray) -> np.ndarray:
    return values == MISSING_BIN if values.dtype == np.uint8 else np.isnan(values)


def tree_scores(
    tree: np.ndarray, matrix: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the tree's contribution to the log forecast for ``rows`` (default: all)."""
    return tree["value"].take(find_leaves(tree, matrix, rows))


def trees_to_arrow(trees: list[np.ndarray]) -> pa.Array:
    """Convert trees to an Arrow array for the ``nodes`` column."""
    nodes = np.concatenate(trees)
    fields = [np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names]
    offsets = np.cumsum([0, *map(len, trees)])
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, NODE_DTYPE.names)
    )


def tree_from_arrow(nodes: pa.ListScalar) -> np.ndarray:
    """Convert one value of the ``nodes`` column to a tree array."""
    fields = [np.asarray(nodes.values.field(name)) for name in NODE_DTYPE.names]
    return np.rec.fromarrays(fields, dtype=NODE_DTYPE)
