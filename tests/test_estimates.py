"""Tests that sketches stay within their error bounds and the demand index matches a daily fit."""

from functools import partial

import numpy as np
import pytest
from shelfcast.operators import sketches
from shelfcast.queries import insights, prices
from tests.helpers import run_concurrently

QUERIES = [
    insights.feature_bin_edges,
    insights.like_for_like_demand_index,
    insights.approx_sales_quantiles,
    insights.approx_frequent_items,
    prices.approx_price_point_items,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    yield from run_concurrently(
        {q.__name__: partial(q, spark, data_dir) for q in QUERIES}
    )


def exact_quantile(values, probabilities):
    return np.quantile(values, probabilities, method="inverted_cdf")


def test_sales_quantile_rank_error_is_within_half_a_percent(results, expected):
    actual = results["approx_sales_quantiles"].result().to_pandas()
    groups = (
        expected("observed_sales").to_pandas().groupby(["store_id", "dept_id"])["sales"]
    )
    assert len(actual) == groups.ngroups
    for row in actual.itertuples():
        values = groups.get_group((row.store_id, row.dept_id))
        assert row.n_values == len(values)
        for estimate, prob in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in values.to_numpy()
            assert (
                exact_quantile(values, prob - 0.005)
                <= estimate
                <= exact_quantile(values, prob + 0.005)
            )


def test_frequent_items_are_exact_for_small_stores(results, tables):
    postings = (
        tables.postings.toPandas()
        .drop_duplicates("posting_id")
        .dropna(subset="item_id")
    )
    totals = postings.groupby("store_id").size()
    expected_rows = {
        (store, item, count, totals[store])
        for (store, item), count in postings.groupby(["store_id", "item_id"])
        .size()
        .items()
        if 100 * count >= totals[store]
    }
    actual_rows = results["approx_frequent_items"].result().to_pylist()
    assert {tuple(row.values()) for row in actual_rows} == expected_rows


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    postings_df = spark.range(200_000).selectExpr(
        "id AS posting_id",
        "'store' AS store_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'just in' "
        "WHEN id % 300 = 2 THEN 'out' ELSE string(id) END AS item_id",
    )
    actual_df = sketches.approx_frequent_items(postings_df).select(
        "item_id", "posting_estimate"
    )
    assert dict(actual_df.collect()) == pytest.approx(
        {"hot": 66_667, "just in": 2021}, abs=200
    )


def test_low_cardinality_price_point_counts_are_exact(results, expected):
    actual_rows = results["approx_price_point_items"].result().to_pylist()
    expected_rows = expected("price_point_items").to_pylist()
    assert {tuple(row.values()) for row in actual_rows} == {
        tuple(row.values()) for row in expected_rows
    }


def test_high_cardinality_price_point_estimate_is_within_five_percent(spark):
    prices_df = spark.range(300_000).selectExpr(
        "'store' AS store_id", "string(id % 100000) AS item_id", "0.99D AS sell_price"
    )
    estimate = sketches.approx_price_point_items(prices_df).first()["item_estimate"]
    assert estimate == pytest.approx(100_000, rel=0.05)


def test_demand_index_matches_reference_fit_on_daily_rows(results, expected):
    series_key = ["store_id", "item_id"]
    week_key = ["dept_id", "wm_yr_wk"]
    pdf = expected("observed_sales").to_pandas().astype({"sales": float})

    def sum_by(values, key):
        return values.groupby([pdf[name] for name in key]).transform("sum")

    pdf = pdf[
        (sum_by(pdf["sales"], series_key) > 0) & (sum_by(pdf["sales"], week_key) > 0)
    ]
    sales, index = pdf["sales"], pdf["sales"] * 0 + 1
    for _ in range(10):
        level = sum_by(sales * index**-0.1, series_key) / sum_by(index**0.9, series_key)
        index = sum_by(sales * level**-0.1, week_key) / sum_by(level**0.9, week_key)
    reference = (
        pdf.assign(index=index).groupby(week_key)["index"].agg(["size", "first"])
    )

    actual = (
        results["like_for_like_demand_index"]
        .result()
        .to_pandas()
        .set_index(week_key)
        .sort_index()
    )
    assert actual["n_rows"].to_dict() == reference["size"].to_dict()
    normalized_index = reference["first"] / reference["first"].groupby(
        "dept_id"
    ).transform("mean")
    np.testing.assert_allclose(actual["demand_index"], normalized_index, rtol=1e-9)
