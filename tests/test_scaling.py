"""Tests for the query plan properties that jobs need to scale to 1000x the data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from shelfcast.operators import joins
from shelfcast.operators.demand_index import refit_index
from shelfcast.queries import features
from shelfcast.queries.common import load_feature_grid
from tests.helpers import assert_tables_equal, get_executed_plan, session_settings

# The JVM does not JIT-compile methods larger than this, so they always run interpreted.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def grid(tables):
    return load_feature_grid(tables)


def find_shuffles_after_explode(df) -> list[str]:
    """Return the names of the shuffle, sort and window nodes downstream of the last explode."""
    node = df._jdf.queryExecution().executedPlan().initialPlan()
    node_names = []
    while node.nodeName() != "Generate":
        node_names.append(node.nodeName())
        node = node.children().head()
    return [name for name in node_names if name in ("Exchange", "Sort", "Window")]


@pytest.mark.parametrize("query", [features.sales_lags, features.rolling_sales_stats])
def test_sales_features_avoid_shuffle_after_explode(spark, data_dir, query):
    assert find_shuffles_after_explode(query(spark, data_dir)) == []


def test_grid_avoids_python_udfs_and_shuffle_after_explode(grid):
    assert find_shuffles_after_explode(grid.rows()) == []
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(grid.horizon_rows())
    )


def test_grid_codegen_stays_below_jit_method_size_limit(spark, grid, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        grid.rows().explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_scan_prunes_unused_day_columns(tables):
    plan = (
        tables.sales_spans(1900, 1902)
        .select("history")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "ReadSchema: struct<d_1900:int,d_1901:int,d_1902:int>" in plan.toString()


def test_grid_scans_prices_once(tables, monkeypatch):
    plans = []
    original_checkpoint = type(tables.prices).checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(tables.prices), "checkpoint", checkpoint_spy)
    plans.append(
        load_feature_grid(tables).rows()._jdf.queryExecution().executedPlan().toString()
    )
    assert len(re.findall("FileScan parquet [^ ]*sell_price", "".join(plans))) == 1


def test_demand_index_iteration_does_not_shuffle_by_series(spark):
    week_expr = "named_struct('week_no', 1, 'units', id + 1, 'n_days', 7)"
    series = spark.range(9).selectExpr(
        "id AS item_id", "id % 2 dept_id", f"array({week_expr}) AS weeks"
    )
    index = spark.range(2).selectExpr("id AS dept_id", "1 AS week_no", "1D AS index")
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)", get_executed_plan(refit_index(series, index, 1.1))
    )
    assert set(shuffle_keys) == {"dept_id"}


@pytest.fixture
def hot_join(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    return lambda: joins.lookup_join(skewed_df, lookup_df, ["key"], spread_by="id")


def test_lookup_table_is_broadcast_only_below_size_threshold(hot_join, monkeypatch):
    broadcast_result = hot_join()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 900 * 16)
    assert "SortMergeJoin" not in get_executed_plan(
        broadcast_result
    ) and "SortMergeJoin" in get_executed_plan(hot_join())
    assert_tables_equal(hot_join(), broadcast_result)


def test_hot_key_is_split_across_partitions(spark, hot_join, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        max_partition_rows = (
            hot_join()
            .groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 30_000 / 10


def test_lookup_table_with_few_rows_but_large_arrays_is_not_broadcast(spark):
    lookup_df = spark.range(30).selectExpr(
        "id", "array_repeat(struct(id, 'x'), 50000) AS values"
    )
    joined_df = joins.lookup_join(spark.range(5), lookup_df, ["id"], spread_by="id")
    assert "Broadcast" not in get_executed_plan(joined_df.select(size("values")))


def test_salted_join_replicates_only_hot_keys(hot_join, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "shuffle_join", lambda df, lookup_df, on, how: lookup_df)
    key_counts = dict(hot_join().groupBy("key").count().collect())
    assert (
        key_counts.pop(0) > 1
        and set(key_counts.values()) == {1}
        and len(key_counts) == 899
    )


def test_duplicate_join_key_error_reports_table_and_key(spark):
    df = spark.range(5)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (3, "b"), (3, "b")], "id long, value string"
    )
    with pytest.raises(joins.DuplicateKeyError, match="weather has 2 rows.*'id': 3"):
        joins.lookup_join(
            df, lookup_df, ["id"], spread_by="id", check_keys_of="weather"
        )
    deduped_df = lookup_df.distinct()
    assert (
        joins.lookup_join(
            df, deduped_df, ["id"], spread_by="id", check_keys_of="x"
        ).count()
        == 5
    )


def test_group_aggregates_match_window_aggregates(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 100) AS key", "id")
    actual = joins.with_group_aggregates(
        df, ["key"], spread_by="id", total=(F.sum, "id"), least=(F.min, "id")
    )
    window_exprs = [
        "sum(id) OVER (PARTITION BY key) total",
        "min(id) OVER (PARTITION BY key) least",
    ]
    assert_tables_equal(actual, df.selectExpr("*", *window_exprs))
