"""End-to-end CLI tests, from the input tables to a single item's forecast."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.cli import main
from tests.helpers import assert_tables_equal, connect_duckdb

STUMP_ARGS = ["--settings", '{"rounds": 1, "num_leaves": 2, "min_leaf_rows": 100}']


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory) -> str:
    run_dir = tmp_path_factory.mktemp("cli")
    main(["export-grids", "--data", data_dir, "--grids", f"{run_dir}/grids"])
    main(
        [
            "train",
            "--grids",
            f"{run_dir}/grids",
            "--models",
            f"{run_dir}/models",
            *STUMP_ARGS,
        ]
    )
    main(["forecast", "--data", data_dir, "--run", str(run_dir), *STUMP_ARGS])
    return str(run_dir)


@pytest.fixture
def output(spark, tmp_path):
    def run_and_read_output(*argv: str):
        main([*argv, "--out", str(tmp_path / "out")])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_and_read_output


def test_lookup_returns_single_series(run, expected, output):
    days = (
        expected("grid_rows")
        .to_pandas()
        .query("store_id == 'CA_1' and item_id == 'gaps'")["d"]
    )
    actual = output("lookup", "CA_1", "gaps", "--run", run).toPandas()
    assert (
        sorted(actual["d"]) == sorted(days[days > 1941])
        and (actual["forecast"] > 0).all()
    )


@pytest.mark.parametrize(
    ("store", "message"),
    [("nowhere", "unknown store: nowhere"), ("CA_1", "no forecast for absent")],
)
def test_lookup_reports_unknown_store_or_item(run, store, message):
    with pytest.raises(SystemExit, match=message):
        main(["lookup", store, "absent", "--run", run])


@pytest.mark.parametrize(
    ("command", "definition"),
    [
        (["publish"], "publish_latest_forecasts"),
        (["stream", "daily-sales"], "stream_daily_sales"),
    ],
)
def test_command_updates_target_table(
    data_dir, expected, output, tmp_path, command, definition
):
    actual_df = output(*command, "--data", data_dir, "--table", str(tmp_path / "table"))
    assert_tables_equal(actual_df, expected(definition))


def test_narrow_downcasts_counts_losslessly(data_dir, output, tmp_path):
    report_df = output("narrow", "--data", data_dir, "--to", str(tmp_path))
    before = pq.read_table(f"{data_dir}/sales_wide.parquet").sort_by("id")
    after = pq.read_table(f"{tmp_path}/sales_wide.parquet").sort_by("id")
    smallint_df = report_df.where("source = 'sales_wide' AND narrow_type = 'smallint'")
    assert after.schema.types.count("int16") == smallint_df.count() > 0
    assert after.cast(before.schema).equals(before)


def test_queries_are_resolved_by_name(data_dir, expected, output):
    weeks_df = output("query", "features.release_weeks", "--data", data_dir)
    assert_tables_equal(weeks_df, expected("release_weeks"))
    with pytest.raises(SystemExit, match="unknown query: absent"):
        main(["query", "absent", "--data", data_dir])
