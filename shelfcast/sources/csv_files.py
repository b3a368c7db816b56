"""Readers for the four forecasting inputs, delivered as CSV with headers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace

from shelfcast.operators.series import parse_day_columns
from shelfcast.sources import schemas

# Standard CSV: quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SourceTables(NamedTuple):
    """The loaded inputs; ``sales`` has one column per day."""

    sales: DataFrame
    calendar: DataFrame
    prices: DataFrame
    weather: DataFrame


def read_sources(
    spark: SparkSession,
    sales: str,
    calendar: str,
    prices: str,
    weather: str,
    single_line: bool = False,
) -> SourceTables:
    """Validate the four paths, then read each CSV file or folder with its declared schema.

    Set ``single_line`` if sales and prices have no multiline records, to skip a scan of both.

    Raises:
        ValueError: If a path does not end in ``.csv``, or a header lacks a declared column.
    """
    paths = {"sales": sales, "calendar": calendar, "prices": prices, "weather": weather}
    invalid_paths = [
        f"{name} ({path})" for name, path in paths.items() if not path.endswith(".csv")
    ]
    if invalid_paths:
        raise ValueError(f"not a .csv input: {', '.join(invalid_paths)}")
    day_columns = parse_day_columns(_read_header(spark, sales)).values()
    return SourceTables(
        sales=read_csv(
            spark, sales, schemas.wide_sales_schema(day_columns), single_line
        ),
        calendar=read_csv(spark, calendar, schemas.CALENDAR),
        prices=read_csv(spark, prices, schemas.PRICES, single_line),
        weather=read_csv(spark, weather, schemas.WEATHER),
    )


def read_csv(
    spark: SparkSession, path: str, schema: schemas.Schema, single_line: bool = False
) -> DataFrame:
    """Read one CSV input, matching columns by name regardless of order or case.

    Columns not in ``schema`` are read as strings. A value that cannot be parsed as its declared
    type fails the job instead of becoming null.
    """
    header = _read_header(spark, path)
    missing_columns = sorted(set(schema) - set(header))
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.csv(
        path,
        schema=schemas.to_ddl({name: schema.get(name, "string") for name in header}),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=not single_line and _has_quoted_line_breaks(spark, path),
        **CSV_DIALECT,
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return [name.lower() for name in spark.read.csv(path, **CSV_DIALECT).columns]


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check for multiline records, which require each file to be parsed by a single task."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count.bitwiseAND(1) == 1).isEmpty()
