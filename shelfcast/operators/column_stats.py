"""Per-column statistics and numeric type downcasting."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfcast.sources.schemas import COLUMNS_PER_SCAN, quoted, create_small_df

# For each numeric type, the narrower types to try in order, with their value ranges.
_SMALLINT = ("smallint", -(2**15), 2**15 - 1)
_INT = ("int", -(2**31), 2**31 - 1)
_FLOAT = ("float", -3.4e38, 3.4e38)
DOWNCAST_CANDIDATES = {
    "tinyint": [],
    "smallint": [],
    "int": [_SMALLINT],
    "bigint": [_SMALLINT, _INT],
    "float": [],
    "double": [_FLOAT],
}


class ColumnRange(NamedTuple):
    """The value range of a numeric column and the narrowest type that can hold it."""

    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def _unpivot_cells(
    df: DataFrame, value_exprs: Sequence[str], start_idx: int = 0
) -> DataFrame:
    """Unpivot SQL expressions into one row per cell, with its ``value`` and column index ``at``.

    Thousands of columns would otherwise need thousands of aggregates, which take longer to
    compile than to run.
    """
    cells = df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (at, value)")
    return cells.withColumn("at", col("at") + start_idx)


def _aggregate_column_stats(cells: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute each column's row count, null count, sum, min and max from unpivoted cells."""
    value = col("value").cast("double")
    summary = cells.groupBy("at").agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_null"),
        F.sum(value).alias("total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    names = create_small_df(
        cells.sparkSession, enumerate(columns), "at int, column_name string"
    )
    return names.join(summary, "at", "left").fillna(0, ["n_rows", "n_null"]).drop("at")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and control total (sum of values or lengths)."""
    value_exprs = [
        quoted(name) if dtype in DOWNCAST_CANDIDATES else f"length({quoted(name)})"
        for name, dtype in df.dtypes
    ]
    summary = _aggregate_column_stats(_unpivot_cells(df, value_exprs), df.columns)
    return summary.select("column_name", "n_rows", "n_null", "total")


def compute_numeric_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute each numeric column's range; empty or all-null columns get the narrowest type."""
    dtypes = {name: dtype for name, dtype in df.dtypes if dtype in DOWNCAST_CANDIDATES}
    scans = [
        _unpivot_cells(df, names, scan_idx * COLUMNS_PER_SCAN)
        for scan_idx, names in enumerate(batched(map(quoted, dtypes), COLUMNS_PER_SCAN))
    ]
    if not scans:
        return []
    summary = _aggregate_column_stats(reduce(DataFrame.union, scans), dtypes)
    ranges = []
    for name, min_value, max_value in summary.select(
        "column_name", "min_value", "max_value"
    ).collect():
        eligible_types = (
            dtype
            for dtype, type_min, type_max in DOWNCAST_CANDIDATES[dtypes[name]]
            if min_value is None or type_min <= min_value <= max_value <= type_max
        )
        ranges.append(
            ColumnRange(name, min_value, max_value, next(eligible_types, dtypes[name]))
        )
    return ranges


def downcast_numeric_columns(
    df: DataFrame, ranges: list[ColumnRange] | None = None
) -> DataFrame:
    """Cast each numeric column to the narrowest type that holds its values without overflow."""
    ranges = compute_numeric_ranges(df) if ranges is None else ranges
    target_types = {column.column_name: column.narrow_type for column in ranges}
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(name)} AS {target_types[name]})"
                if name in target_types
                else quoted(name)
            )
            for name in df.columns
        )
    )
