"""Tests that price features packed per series match the weekly window function results."""

from pyspark.sql.functions import col, posexplode

from shelfcast.columns import PRICE_FEATURES, SERIES_KEY
from shelfcast.operators import prices
from tests.helpers import assert_tables_equal, get_executed_plan, rows


def test_packing_avoids_window_and_handles_gaps_nulls_and_weeks_outside_calendar(spark):
    calendar_df = spark.range(1, 31).selectExpr(
        "concat('d_', id) AS d",
        "'2020-01-01' AS date",
        "int(100 + id) AS wm_yr_wk",
        "int(id % 4 + 1) AS month",
        "int(2020 + id DIV 12) AS year",
    )
    price_by_week = {
        99: 9.0,
        102: 2.0,
        103: None,
        104: 0.0,
        105: 3.0,
        109: 2.0,
        129: 2.5,
        140: 1.0,
    }
    price_rows = [("s", "varied", *entry) for entry in price_by_week.items()]
    price_rows += [
        ("s", "blank", 101, None),
        ("s", "late", 150, 2.0),
        ("s", "once", 130, 2.0),
    ]
    schema = "store_id string, item_id string, wm_yr_wk int, sell_price double"
    prices_df = spark.createDataFrame(price_rows * 2, schema)

    series_df = prices_df.select(*SERIES_KEY).distinct()
    packed_df = prices.join_packed_prices(
        series_df, calendar_df, prices.compress_prices(prices_df)
    )
    assert "Window" not in get_executed_plan(packed_df)
    assert rows(packed_df.filter("weekly_prices IS NULL"), "item_id") == [("late",)]
    week_col = (100 + col("first_week_no") + col("pos")).alias("wm_yr_wk")
    weekly_df = (
        packed_df.select("*", posexplode("weekly_prices"))
        .filter("col IS NOT NULL")
        .select(*SERIES_KEY, week_col, *(f"col.{name}" for name in PRICE_FEATURES))
    )
    assert_tables_equal(
        weekly_df, prices.build_weekly_price_features(prices_df, calendar_df)
    )
