"""The packed sales format and conversions between packed, wide and long sales.

A packed row holds a series' ID columns, a start day ``first_d`` and an array ``history`` of
consecutive daily sales from that day. The array size is bounded by the calendar, regardless of
data volume. Joins and shuffles operate on these compact rows. Days are exploded last and read
their values by array index, so series-days are never shuffled or sorted.

*Spans* are packed rows that each cover a different day range; a series may have several.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfcast.columns import ID_COLUMNS, SERIES_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arrays import collect_dense
from shelfcast.functions.keys import DAY_PREFIX, day_label, day_range
from shelfcast.operators.joins import lookup_join

# This many series explode to a few million rows.
SERIES_PER_TASK = 2000

_DAY_COLUMN_PATTERN = re.compile(rf"{DAY_PREFIX}(\d+)")


def parse_day_columns(names: Iterable[str]) -> dict[int, str]:
    """Map ascending day numbers to the day columns in ``names``; the days must be contiguous."""
    columns_by_day = {
        int(match[1]): match[0]
        for match in map(_DAY_COLUMN_PATTERN.fullmatch, names)
        if match
    }
    if not columns_by_day:
        raise ValueError(f"the sales have no day column such as {DAY_PREFIX}1")
    days = range(min(columns_by_day), max(columns_by_day) + 1)
    if len(columns_by_day) < len(days):
        raise ValueError(
            f"the sales have no column for day {min(set(days) - set(columns_by_day))}"
        )
    return {day: columns_by_day[day] for day in days}


def pack_wide(wide_sales: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Pack wide sales (one column per day), using all day columns or only those in ``columns``."""
    columns_by_day = parse_day_columns(
        wide_sales.columns if columns is None else columns
    )
    columns_sql = ", ".join(columns_by_day.values())
    return wide_sales.selectExpr(
        *ID_COLUMNS,
        f"{min(columns_by_day)} AS first_d",
        f"array({columns_sql}) AS history",
    )


def pack_long(long_sales: DataFrame) -> DataFrame:
    """Pack long sales (one row per series and day ``d``), filling missing days with null."""
    return (
        repartition_by_series(long_sales)
        .groupBy(*(name for name in ID_COLUMNS if name in long_sales.columns))
        .agg(F.min("d").alias("first_d"), collect_dense("d", "sales").alias("history"))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each series' contiguous spans into one packed row."""
    sorted_spans = sort_array(collect_list(struct("first_d", "history")))
    return (
        repartition_by_series(spans)
        .groupBy(*ID_COLUMNS)
        .agg(
            F.min("first_d").alias("first_d"),
            flatten(sorted_spans["history"]).alias("history"),
        )
    )


def get_series_partition_count(spark: SparkSession, n_series: int = 0) -> int:
    """Return the partition count for per-series processing, scaled to ``n_series`` if given."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = math.ceil(n_series / SERIES_PER_TASK)
    return max(
        min_partitions, shuffle_partitions, spark.sparkContext.defaultParallelism
    )


def repartition_by_series(rows: DataFrame, n_series: int = 0) -> DataFrame:
    """Repartition by the series key to prepare for joins on it.

    The partition count is explicit because adaptive query execution would coalesce partitions by
    size, without accounting for each row later exploding into thousands.
    """
    return rows.repartition(
        get_series_partition_count(rows.sparkSession, n_series), *SERIES_KEY
    )


def distinct_stores(series: DataFrame) -> DataFrame:
    """Return the distinct store IDs in ``series``."""
    return series.select("store_id").distinct()


def with_known_flags(
    rows: DataFrame, stores: DataFrame, series: DataFrame, *, spread_by: str
) -> DataFrame:
    """Add ``store_known`` and ``series_known`` flags for matches in ``stores`` and ``series``."""
    keys_by_flag = {
        "store_known": distinct_stores(stores),
        "series_known": series.select(*SERIES_KEY),
    }
    for flag, known_keys in keys_by_flag.items():
        lookup = known_keys.withColumn(flag, lit(True))
        rows = lookup_join(
            rows, lookup, known_keys.columns, spread_by=spread_by
        ).fillna(False, [flag])
    return rows


def trim_sales_before_day(sales: DataFrame, day: Column | int) -> DataFrame:
    """Drop sales before ``day`` to exclude them from feature computation."""
    first_d = greatest("first_d", lit(day))
    trimmed_history = F.slice("history", first_d - col("first_d") + 1, size("history"))
    return sales.withColumns({"first_d": first_d, "history": trimmed_history})


def last_packed_day() -> Column:
    """Return the day of the last element in a packed row's ``history``."""
    return col("first_d") + size("history") - 1


def sales_on(day: Column) -> Column:
    """Return a packed row's sales on ``day``, or null if missing or out of range."""
    return get("history", day - col("first_d"))


def explode_days(series: DataFrame, days: Column) -> DataFrame:
    """Explode each row into one row per day ``d`` in the array ``days``."""
    # With a plain explode, the optimizer infers a filter that evaluates ``days`` a second time.
    exploded = series.withColumn("_days", days).withColumn("d", explode_outer("_days"))
    return exploded.filter(col("d").isNotNull()).drop("_days")


def daily_sales(sales: DataFrame, days: Column) -> DataFrame:
    """Return one row per series and day ``d`` in ``days``; ``sales`` is null for future days."""
    return explode_days(sales, days).withColumn("sales", sales_on(col("d")))


def unpivot_sales(spans: DataFrame) -> DataFrame:
    """Unpivot spans to daily rows of the ID columns, ``d`` and ``sales``; keep zeros and nulls."""
    exploded = spans.select(
        *ID_COLUMNS, "first_d", posexplode("history").alias("position", "sales")
    )
    return exploded.select(
        *ID_COLUMNS, (col("first_d") + col("position")).alias("d"), "sales"
    )


def unpivot_reported_sales(spans: DataFrame) -> DataFrame:
    """Unpivot spans to daily rows, dropping null sales."""
    return unpivot_sales(spans).filter(col("sales").isNotNull())


def build_horizon_rows(
    series: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the rows to forecast: one per series and horizon day."""
    day = col("d")
    rows = explode_days(
        series.select(*ID_COLUMNS), day_range(config.last_day + 1, config.end_day)
    )
    return rows.withColumns(
        {"day_label": day_label(day), "step": day - config.last_day}
    )
