"""Test helpers for running queries and comparing their results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.settings import BoostingSettings
from shelfcast.queries.definitions import build_reference_sql
from shelfcast.sources.tables import SCHEMAS

FAST_BOOSTING_SETTINGS = BoostingSettings(
    rounds=5, learning_rate=0.7, num_leaves=16, min_leaf_rows=100
)
TEST_SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def make_reference_sql_runner(data_dir) -> Callable[[str], pa.Table]:
    """Return a function that runs a reference SQL query by name and caches the result."""
    connection = connect_duckdb(data_dir)
    return cache(lambda name: pa.table(connection.sql(build_reference_sql(name))))


def run_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> Iterator[dict[str, Future]]:
    """Run a fixture's small jobs in a thread pool, since each mostly waits on query planning."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job=job: job().toArrow()) for name, job in jobs.items()
    }
    pool.shutdown(cancel_futures=True)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def deviance(sales, forecast, power: float = 1.1) -> float:
    """Compute the mean Tweedie deviance directly from its formula."""
    y = np.asarray(sales, float)
    m = np.asarray(forecast, float)
    p = power
    half_deviances = (
        y ** (2 - p) / (1 - p) / (2 - p)
        - y * m ** (1 - p) / (1 - p)
        + m ** (2 - p) / (2 - p)
    )
    return 2 * half_deviances.mean()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def fail_on_nth_call(monkeypatch, target, name: str, call_number: int) -> None:
    """Patch a function to raise ``SimulatedCrash`` only on call ``call_number`` (1-based)."""
    original = getattr(target, name)
    call_counter = iter(range(1, 1000))

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)
