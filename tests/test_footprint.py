"""Tests that disk usage and per-task memory stay low as input tables grow."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from shelfcast.operators import joins, series, sketches
from shelfcast.operators.lookup_keys import build_duplicate_key_report
from shelfcast.operators.runs import ForecastRuns
from shelfcast.queries.common import load_feature_grid
from shelfcast.session import MAX_FILE_WRITERS_SETTING
from shelfcast.sources.versioned import VersionedTable
from tests.helpers import rows, session_settings


@pytest.fixture
def many_tasks(spark) -> int:
    """Return a task count above the session's shuffle partitions and default parallelism."""
    return (
        max(joins.get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        + 3
    )


def get_shuffle_partition_counts(df, key: str) -> list[int]:
    """Return the partition count of each planned shuffle whose first key is ``key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(n) for n in re.findall(rf"Exchange \w+\({key}#.*, (\d+)\), [A-Z]", plan)
    ]


@pytest.mark.parametrize("open_files", ["0", "5"])
def test_partitioned_write_always_uses_concurrent_writers(
    spark, tmp_path, monkeypatch, open_files
):
    df = spark.range(10)
    writer_limits = []
    original_parquet = type(df.write).parquet

    def spy_parquet(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_parquet(writer, path)

    monkeypatch.setattr(type(df.write), "parquet", spy_parquet)
    table = VersionedTable(spark, str(tmp_path), col("id") % 3)
    with session_settings(spark, {MAX_FILE_WRITERS_SETTING: open_files}):
        table.overwrite(df)
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == open_files
    assert writer_limits[0] > 3 and table.read().count() == 10


def test_tables_use_zstd_regardless_of_session_config(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), lit("all")).overwrite(
        spark.range(10).coalesce(1)
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_grid_partitions_scale_with_series_count(tables, many_tasks, monkeypatch):
    monkeypatch.setattr(series, "SERIES_PER_TASK", tables.series.count() / many_tasks)
    assert (
        max(get_shuffle_partition_counts(load_feature_grid(tables).rows(), "store_id"))
        >= many_tasks
    )


def test_duplicate_key_report_partitions_scale_with_key_count(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4)
    source_df = spark.range(4 * many_tasks).selectExpr(
        "id DIV 4 AS shop", "int(id % 2 + 1) AS d"
    )
    shops_df = spark.range(many_tasks + 1).toDF("shop")
    calendar_df = spark.range(1, 4).selectExpr(
        "concat('d_', id) AS d", "'2020-01-01' AS date"
    )
    report_df = build_duplicate_key_report(
        "source", source_df, ["shop"], "d", shops_df, calendar_df
    )
    assert max(get_shuffle_partition_counts(report_df, "shop")) == many_tasks
    n_keys = 2 * many_tasks
    assert rows(report_df) == [
        ("source", n_keys, n_keys, 0, "copies", many_tasks + 3, n_keys)
    ]


def test_forecast_partitions_scale_without_extra_shuffles(
    tables, many_tasks, monkeypatch
):
    monkeypatch.setattr(
        joins, "ROWS_PER_TASK", tables.past_forecasts.count() // many_tasks
    )
    past_runs = ForecastRuns(tables.past_forecasts)
    pairs_df = past_runs.all_pairs(tables.sales_spans(*past_runs.days))
    left_partitions, right_partitions = get_shuffle_partition_counts(pairs_df, r"\w+")
    assert left_partitions == right_partitions >= many_tasks


def test_frequent_items_partitions_scale_with_posting_count(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    columns = ["id DIV 2 AS posting_id", "'s' AS store_id", "'i' AS item_id"]
    frequent_df = sketches.approx_frequent_items(
        spark.range(2 * many_tasks).selectExpr(*columns)
    )
    assert get_shuffle_partition_counts(frequent_df, "posting_id") == [many_tasks]
    assert rows(frequent_df) == [("s", "i", many_tasks, many_tasks)]
