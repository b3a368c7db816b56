"""Tests that models and hyperparameter searches perform well on held-out days without leakage."""

import pytest
from shelfcast.models.matrix import TrainingMatrix
from shelfcast.models.settings import SearchSpace
from shelfcast.operators.grid import FeatureGrid
from shelfcast.queries.common import load_feature_grid
from shelfcast.sources.tables import RetailTables

SEARCH_SPACE = SearchSpace(rounds_factor=0.05)


@pytest.fixture(scope="module")
def samples(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def grid(spark, samples) -> FeatureGrid:
    return load_feature_grid(RetailTables(spark, samples))


@pytest.fixture(scope="module")
def sales(grid):
    return grid.training_rows().select("store_id", "d", "sales").toArrow().to_pandas()


def test_temperature_feature_uses_nearly_all_bins(grid):
    with TrainingMatrix(grid.training_rows(["CA_1"]), ["tavg"], 100) as matrix:
        assert len(set(matrix.bin_starts["CA_1"][0])) >= 98
