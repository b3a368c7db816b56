"""Tests that batched feature profiling returns the correct statistics for each feature."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.operators import profiles
from tests.helpers import get_executed_plan, session_settings

FEATURES = [f"f{index}" for index in range(7)]


@pytest.fixture(scope="module")
def days() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    values = pd.DataFrame(rng.normal(size=(50, len(FEATURES))), columns=FEATURES)
    return values.mask(values > 1).assign(
        store_id="s", sales=rng.poisson(3, len(values))
    )


def describe_by_feature(spark, stats_fn, days: pd.DataFrame) -> pd.DataFrame:
    result = stats_fn(spark.createDataFrame(pa.table(days)), ["store_id"], FEATURES)
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        assert (
            1
            < len(re.findall(r"partial_min\(", get_executed_plan(result)))
            < len(FEATURES)
        )
    stats = result.toArrow().to_pandas().set_index("feature").sort_index()
    assert list(stats.index) == FEATURES
    return stats


def test_batched_correlations_match_pandas(spark, days):
    actual = describe_by_feature(spark, profiles.sales_correlation, days)
    np.testing.assert_array_equal(actual["n_pairs"], days[FEATURES].count())
    np.testing.assert_allclose(
        actual["correlation"], days[FEATURES].corrwith(days["sales"]), 1e-9
    )


def test_batched_profiles_match_pandas(spark, days):
    actual = describe_by_feature(spark, profiles.feature_profile, days)
    np.testing.assert_array_equal(actual["n_null"], days[FEATURES].isna().sum())
    for stat in ("min", "max", "mean", "std"):
        np.testing.assert_allclose(
            actual[f"{stat}_value"], days[FEATURES].agg(stat), 1e-9
        )
