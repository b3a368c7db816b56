"""Tests for CSV loading, numeric downcasting and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.operators.column_stats import (
    compute_control_totals,
    downcast_numeric_columns,
)
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import CSV_DIALECT, read_csv, read_sources
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_checkpoint_folder,
)
from tests.helpers import rows

INPUTS = ["sales", "calendar", "prices", "weather"]


@pytest.mark.parametrize("wrong", INPUTS)
def test_non_csv_path_is_rejected_before_reading(spark, wrong):
    paths = {
        name: f"/absent/{name}.{'txt' if name == wrong else 'csv'}" for name in INPUTS
    }
    with pytest.raises(ValueError, match=f"not a .csv input: {wrong} "):
        read_sources(spark, **paths)


@pytest.mark.parametrize("text", [' a, "b" \\ Ölmühle ', "two\nlines"])
def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path, text):
    path = str(tmp_path / "prices.csv")
    input_rows = [
        ("s", text, 40_000, 16.01),
        ("s", None, None, None),
        ("s", "", 1, 0.0),
    ]
    create_small_df(spark, input_rows, schemas.to_ddl(schemas.PRICES)).write.csv(
        path, **CSV_DIALECT
    )
    loaded_df = read_csv(spark, path, schemas.PRICES)
    assert rows(loaded_df) == [
        ("s", None, None, None),
        ("s", None, 1, 0.0),
        input_rows[0],
    ]


def test_columns_are_matched_by_name_ignoring_order_and_case(spark, tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text("TAVG,STATION,d,PRCP,AWND,state_id\n51.5,x,d_1,,4,CA\n")
    loaded_df = read_csv(spark, str(path), schemas.WEATHER)
    assert rows(loaded_df, *schemas.WEATHER) == [("CA", "d_1", 4.0, None, 51.5)]


def test_missing_column_error_reports_column_name(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("store_id,item_id,wm_yr_wk\ns,i,1\n")
    with pytest.raises(ValueError, match="lacks the columns sell_price"):
        read_csv(spark, str(path), schemas.PRICES)


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    path = tmp_path / "prices.csv"
    # The malformed price is synthetic test data.
    path.write_text("store_id,item_id,wm_yr_wk,sell_price\ns,i,1,cheap\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(path), schemas.PRICES).collect()


def test_downcasting_does_not_overflow(spark):
    input_rows = [(-32_768, 32_768, None, 2**40, 7, 0.5, -1e39, "x")]
    schema = (
        "a int, b bigint, c int, d bigint, `e e` tinyint, f double, g double, h string"
    )
    downcast_df = downcast_numeric_columns(create_small_df(spark, input_rows, schema))
    assert downcast_df.dtypes == [
        ("a", "smallint"),
        ("b", "int"),
        ("c", "smallint"),
        ("d", "bigint"),
        ("e e", "tinyint"),
        ("f", "float"),
        ("g", "double"),
        ("h", "string"),
    ]
    assert rows(downcast_df) == input_rows


def test_control_totals_include_all_columns_of_empty_table(spark):
    totals = compute_control_totals(create_small_df(spark, [], "a int, b string"))
    assert rows(totals) == [("a", 0, 0, None), ("b", 0, 0, None)]


def test_scratch_folders_are_unique_and_removed_independently(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert Path(first.path).parent == Path(get_checkpoint_folder(spark))
    first.remove()
    assert not first.is_folder() and second.is_folder()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
