"""Queries for input validation and numeric downcasting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.keys import parse_day
from shelfcast.operators import validation
from shelfcast.operators.column_stats import (
    downcast_numeric_columns,
    compute_numeric_ranges,
)
from shelfcast.operators.lookup_keys import build_duplicate_key_report
from shelfcast.queries.common import create_work_folder
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import (
    CALENDAR,
    FORECAST_INPUTS,
    PAST_FORECASTS,
    PRICE_CHANGES,
    PRICES,
    SALES,
    WEATHER,
    RetailTables,
)

DOWNCAST_REPORT_SCHEMA = "source string, column_name string, min_value double, max_value double, narrow_type string"


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, gaps and mismatches in the sales, calendar, price and weather tables."""
    tables = RetailTables(spark, data_dir)
    return validation.validate_sources(
        tables.sales_spans(),
        tables.series,
        tables.calendar,
        tables.prices,
        tables.weather,
    )


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lookup table's duplicate join keys and the series-day fan-out they cause."""
    tables = RetailTables(spark, data_dir)
    sources = {
        CALENDAR: (tables.calendar.withColumn("d", parse_day("d")), [], "d"),
        WEATHER: (
            tables.as_stored(WEATHER).withColumn("d", parse_day("d")),
            ["state_id"],
            "d",
        ),
        PRICES: (tables.prices, SERIES_KEY, "wm_yr_wk"),
        PRICE_CHANGES: (tables.price_changes, SERIES_KEY, "wm_yr_wk"),
        PAST_FORECASTS: (tables.past_forecasts, SERIES_KEY, "d"),
    }
    reports = (
        build_duplicate_key_report(name, *spec, tables.series, tables.calendar)
        for name, spec in sources.items()
    )
    return reduce(DataFrame.union, reports)


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the four inputs to ``out``, downcast to the smallest safe types; report the types."""
    tables = RetailTables(spark, data_dir)
    out = out or create_work_folder(spark)
    report = []
    for name in FORECAST_INPUTS:
        source_df = tables.as_stored(name)
        ranges = compute_numeric_ranges(source_df)
        df = _ensure_parallelism(source_df) if name == SALES else source_df
        downcast_numeric_columns(df, ranges).write.parquet(f"{out}/{name}.parquet")
        report += [(name, *column_range) for column_range in ranges]
    return create_small_df(spark, report, DOWNCAST_REPORT_SCHEMA)


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions, as casting thousands of columns is slow."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.select().rdd.getNumPartitions() < parallelism
        else df
    )
