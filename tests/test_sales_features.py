"""Tests for sales reshaping, lag features, rolling statistics and encodings."""

from statistics import mean, stdev

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators import encodings, splits
from shelfcast.operators.release import released_days
from shelfcast.operators.sales_features import drop_warmup, sales_features
from shelfcast.operators.series import (
    parse_day_columns,
    pack_long,
    pack_wide,
    unpivot_sales,
)
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import SALES
from tests.helpers import assert_tables_equal, rows, session_settings

PACKED_SCHEMA = (
    "store_id string, item_id string, dept_id string, cat_id string, "
    "first_d int, history array<int>"
)
SALES_VALUES = [None, 0, 0, 0, 1, 2, 3, 5, 8, 70_000]
RAMP_CONFIG = ForecastConfig(last_day=100)


def make_packed_sales(spark, *histories, first_d=1):
    series = [
        ("s", str(item), "dept", "cat", first_d, sales)
        for item, sales in enumerate(histories)
    ]
    return create_small_df(spark, series, PACKED_SCHEMA)


def test_default_config_has_65_distinct_features():
    assert len(set(DEFAULT_CONFIG.features)) == len(DEFAULT_CONFIG.features) == 65


@pytest.mark.parametrize("fields", [{"lags": (27, 28)}, {"shift": 7}, {"horizon": 29}])
def test_config_rejects_features_that_leak_horizon_sales(fields):
    with pytest.raises(ValueError, match="does not reach known sales"):
        ForecastConfig(**fields)


def test_day_columns_are_sorted_numerically_and_must_be_consecutive():
    assert list(parse_day_columns(["d_10", "id", "d_9", "dept_id"]).items()) == [
        (9, "d_9"),
        (10, "d_10"),
    ]
    with pytest.raises(ValueError, match="no column for day 2"):
        parse_day_columns(["d_1", "d_3"])


def test_reading_in_spans_matches_packed_wide_table(tables):
    assert rows(tables.sales) == rows(pack_wide(tables.as_stored(SALES)))


def test_pack_long_handles_unordered_rows_and_missing_days(tables):
    spans = tables.sales_spans(880, 920)
    long_df = (
        unpivot_sales(spans)
        .filter("sales IS NOT NULL OR d IN (880, 920)")
        .repartition(5)
    )
    assert_tables_equal(unpivot_sales(pack_long(long_df)), unpivot_sales(spans))


def test_lag_and_rolling_features_for_linearly_increasing_sales(spark):
    features = sales_features(
        make_packed_sales(spark, range(1, 101)), released_days(RAMP_CONFIG), RAMP_CONFIG
    )
    rolling_cols = [
        "rolling_mean_7",
        "rolling_std_7",
        "rolling_mean_60",
        "rolling_std_60",
    ]
    assert rows(
        features.filter("d IN (87, 88, 128)"), "lag_28", "lag_42", *rolling_cols
    ) == [
        pytest.approx((59, 45, 56, 2.160247, None, None)),
        pytest.approx((60, 46, 57, 2.160247, 30.5, 17.464249)),
        pytest.approx((100, 86, 97, 2.160247, 70.5, 17.464249)),
    ]


def test_drop_warmup_removes_first_87_days(spark):
    actual = drop_warmup(make_packed_sales(spark, range(1, 101)), RAMP_CONFIG)
    assert rows(actual, "d") == [(day,) for day in range(88, 129)]


def test_constant_sales_have_exactly_zero_rolling_std_after_large_outlier(spark):
    history = [2_000_000_000, *[40_001] * 99]
    features = sales_features(
        make_packed_sales(spark, history), released_days(RAMP_CONFIG), RAMP_CONFIG
    ).filter("d > 88")
    assert set(rows(features, "rolling_std_7", "rolling_std_30", "rolling_std_60")) == {
        (0, 0, 0)
    }


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    history=st.lists(st.sampled_from(SALES_VALUES), min_size=1, max_size=45),
    first_d=st.integers(1, 9),
    lags=st.sets(st.integers(2, 20), min_size=1, max_size=3).map(tuple),
    windows=st.sets(st.integers(2, 13), min_size=1, max_size=3).map(tuple),
    shift=st.integers(2, 4),
)
def test_lag_and_rolling_features_match_reference(
    spark, history, first_d, lags, windows, shift
):
    sales = dict(enumerate(history, first_d))
    config = ForecastConfig(
        max(sales), horizon=2, lags=lags, windows=windows, shift=shift
    )
    expected = []
    for day in range(first_d, config.end_day + 1):
        values = [sales.get(day - lag) for lag in lags]
        for window_size in windows:
            window_sales = [
                sales.get(day - shift - offset) for offset in range(window_size)
            ]
            values += (
                [None] * 2
                if None in window_sales
                else [mean(window_sales), stdev(window_sales)]
            )
        expected.append((day, *values))

    series = make_packed_sales(spark, history, first_d=first_d)
    actual = rows(
        sales_features(series, released_days(config), config),
        "d",
        *config.sales_features,
    )
    assert actual == [pytest.approx(row) for row in expected]
    expected_days = [
        (d,)
        for d, *values in expected
        if d not in sales or None not in (sales[d], *values)
    ]
    assert rows(drop_warmup(series, config), "d") == expected_days


def test_target_encodings_exclude_warmup_and_days_after_cutoff(spark):
    config = ForecastConfig(last_day=6, horizon=1, lags=(1,), windows=(2,), shift=1)
    series = make_packed_sales(
        spark, [99, 99, 0, 2, 4, 99], [5, 5, None, None, None, 5]
    )
    actual = encodings.compute_target_encodings(series, config, cutoff=5)
    columns = [
        "item_id",
        "enc_cat_id_mean",
        "enc_cat_id_std",
        "enc_item_id_mean",
        "enc_item_id_std",
    ]
    assert rows(actual, *columns) == [("0", 2, 2, 2, 2), ("1", 2, 2, None, None)]


def test_product_codes_are_dense_and_sorted_across_partitions(spark):
    series = spark.range(3000).selectExpr(
        "md5(string(id % 1000)) AS item_id",
        "string(id % 250) AS dept_id",
        "'one' AS cat_id",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        codes = encodings.build_product_codes(series)
    assert codes.rdd.getNumPartitions() > 1
    assert [code for _, _, code in rows(codes)] == [0, *range(250), *range(1000)]


def test_training_and_holdout_windows(spark):
    grid = spark.range(1, 1970).selectExpr("int(id) AS d")
    train_df = splits.select_training_window(grid)
    assert (train_df.count(), train_df.filter("is_valid").count()) == (1232, 28)
    assert [fold.count() for fold in splits.split_holdout_folds(grid)] == [841, 29]
