"""Tests that single-batch, incremental, repeated and resumed updates produce the same tables."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from shelfcast.operators.release import released_days
from shelfcast.operators.sales_features import sales_features
from shelfcast.plans.publishing import LatestForecasts
from tests.helpers import assert_tables_equal, rows


def test_publish_is_order_independent_and_idempotent(spark, tables, expected, tmp_path):
    latest_forecasts = LatestForecasts(spark, str(tmp_path))
    run_ids = [
        run_id for (run_id,) in rows(tables.past_forecasts.select("run_id").distinct())
    ]
    for batch in (run_ids[1::2], run_ids[::2], run_ids[-1:]):
        latest_forecasts.publish(
            tables.past_forecasts.filter(col("run_id").isin(batch))
        )
    assert_tables_equal(
        latest_forecasts.table.read(), expected("publish_latest_forecasts")
    )
