"""Tests for price, release and calendar features against hand-computed values."""

import pytest
from pyspark.sql.functions import col

from shelfcast.columns import DATE_PARTS, PRICE_MOMENTUM
from shelfcast.functions import metrics
from shelfcast.operators.calendar import build_calendar_features, get_calendar_weeks
from shelfcast.operators.prices import summarize_prices, build_weekly_price_features
from shelfcast.operators.release import release_weeks
from shelfcast.sources import schemas
from shelfcast.sources.schemas import to_ddl, create_small_df
from tests.helpers import rows


def make_calendar(spark, dates, weeks=None, events=None):
    records = [
        {
            "d": f"d_{index + 1}",
            "date": date,
            "wm_yr_wk": weeks[index] if weeks else index + 1,
            "month": int(date[5:7]),
            "year": int(date[:4]),
            "event_name_1": events[index] if events else None,
        }
        for index, date in enumerate(dates)
    ]
    return create_small_df(spark, reversed(records), to_ddl(schemas.CALENDAR))


def make_prices(spark, *prices):
    return create_small_df(
        spark, [("store", *price) for price in prices], to_ddl(schemas.PRICES)
    )


def test_price_features(spark):
    calendar = make_calendar(spark, ["2011-01-29", "2011-02-05", "2012-01-07"])
    prices = make_prices(
        spark, ("A", 3, 4), ("A", 1, 2), ("A", 2, 4), ("A", 1, 2), ("B", 1, 4)
    )
    stat_cols = [
        "price_mean",
        "price_std",
        "price_norm",
        "price_nunique",
        "item_nunique",
    ]
    features = build_weekly_price_features(prices, calendar)
    assert rows(features, "item_id", "wm_yr_wk", *stat_cols, *PRICE_MOMENTUM) == [
        pytest.approx(("A", 1, 10 / 3, 1.154701, 0.5, 2, 1, None, 2 / 3, 2 / 3)),
        pytest.approx(("A", 2, 10 / 3, 1.154701, 1, 2, 2, 2, 1, 4 / 3)),
        pytest.approx(("A", 3, 10 / 3, 1.154701, 1, 2, 2, 1, 4 / 3, 1)),
        pytest.approx(("B", 1, 4, None, 1, 1, 2, None, 1, 1)),
    ]


def test_constant_price_has_zero_std_regardless_of_partitioning(spark):
    prices = make_prices(spark, *(("A", week, 0.1) for week in range(277))).repartition(
        7
    )
    assert rows(summarize_prices(prices), "n_weeks", "price_std", "price_nunique") == [
        (277, 0, 1)
    ]


def test_release_day_is_first_calendar_day_in_or_after_release_week(spark):
    calendar = make_calendar(
        spark, ["2012-01-26", "2012-01-27", "2012-01-28"], [11152, 11152, 11201]
    )
    price_rows = [("a", 11201, 1), ("b", 11160, 1), ("c", 11201, 1), ("d", 11202, 1)]
    prices = make_prices(spark, ("a", 11001, None), *price_rows)
    assert rows(
        release_weeks(prices, calendar), "item_id", "release_week", "first_d"
    ) == [
        ("a", 11001, 1),
        ("b", 11160, 3),
        ("c", 11201, 3),
        ("d", 11202, None),
    ]


def test_week_is_assigned_to_month_of_its_first_day(spark):
    calendar = make_calendar(
        spark, ["2011-12-31", "2012-01-01", "2012-01-02"], [7, 7, 7]
    )
    assert rows(get_calendar_weeks(calendar)) == [(7, 1, 12, 2011)]


def test_date_parts(spark):
    calendar = make_calendar(
        spark, ["2011-01-29", "2012-02-29", "2016-01-01", "2016-06-19"]
    )
    assert rows(build_calendar_features(calendar), "d", *DATE_PARTS) == [
        (1, 29, 4, 1, 0, 5, 5, 1),
        (2, 29, 9, 2, 1, 5, 2, 0),
        (3, 1, 53, 1, 5, 1, 4, 0),
        (4, 19, 24, 6, 5, 3, 6, 1),
    ]


def test_events_are_label_encoded_in_sorted_order_with_nulls_last(spark):
    calendar = make_calendar(
        spark, ["2011-01-29"] * 5, events=["b", "a", "B", None, "b"]
    )
    encoded = rows(
        build_calendar_features(calendar), "d", "event_name_1_code", "event_name_2_code"
    )
    assert [codes for _, *codes in encoded] == [[2, 0], [1, 0], [0, 0], [3, 0], [2, 0]]


@pytest.mark.parametrize(
    ("pairs", "wanted"),
    [
        ([(0, 0.5), (1, 1), (3, 2)], (0.645497, 0.732143, 0.529696)),
        ([(2, 0), (2, -2)], (10**0.5, None, None)),
    ],
)
def test_evaluation_metrics(spark, pairs, wanted):
    metric_fns = (metrics.rmse, metrics.r2, metrics.tweedie_deviance)
    predictions = create_small_df(spark, pairs, "sales int, forecast double")
    actual = predictions.agg(
        *(metric(col("sales"), col("forecast")) for metric in metric_fns)
    )
    assert tuple(actual.first()) == pytest.approx(wanted, abs=1e-6)
