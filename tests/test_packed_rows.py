"""Tests that rows packed by series produce the same training matrix as the exploded grid."""

import numpy as np
import pytest

from shelfcast.models import matrix
from shelfcast.models.blocks import Block, concat_blocks, read_blocks
from shelfcast.models.matrix import TrainingMatrix
from shelfcast.queries.common import load_feature_grid
from tests.helpers import rows


def sort_by_series_and_day(training_matrix: TrainingMatrix) -> Block:
    block = concat_blocks(
        read_blocks(training_matrix.blocks.toArrow().to_batches(), np.uint8)
    )
    return block.take(np.lexsort((block.rows["d"], block.rows["series"])))


def test_packed_rows_match_exploded_rows_and_are_saved_only_after_binning(
    tables, monkeypatch
):
    grid = load_feature_grid(tables)
    saved_paths = []
    original_save = matrix.save_blocks
    features = grid.config.features
    with TrainingMatrix(grid.training_rows(), features, 100) as expected:
        monkeypatch.setattr(
            matrix,
            "save_blocks",
            lambda *args: saved_paths.append(args[1].path) or original_save(*args),
        )
        with TrainingMatrix(grid.packed_training_rows(), features, 100) as packed:
            assert len(saved_paths) == 1 and "/binned-" in saved_paths[0]
            assert packed.n_rows == expected.n_rows
            assert packed.mean_sales == pytest.approx(expected.mean_sales, rel=1e-12)
            np.testing.assert_equal(packed.bin_starts, expected.bin_starts)
            np.testing.assert_equal(
                sort_by_series_and_day(packed)[1:], sort_by_series_and_day(expected)[1:]
            )
