"""Schemas for the input tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import (
    SNAP_COLUMNS_BY_STATE,
    EVENT_COLUMNS,
    ID_COLUMNS,
    WEATHER_FEATURES,
)

Schema = Mapping[str, str]

# Assembling rows from thousands of Parquet columns at once is slow, so wide tables are read in
# column batches. Each column is still read once, and a file's batches are scanned in parallel.
COLUMNS_PER_SCAN = 252

SERIES: Schema = dict.fromkeys(ID_COLUMNS, "string")
CALENDAR: Schema = {
    "d": "string",
    "date": "string",
    "wm_yr_wk": "int",
    "weekday": "string",
    "wday": "int",
    "month": "int",
    "year": "int",
    **dict.fromkeys(EVENT_COLUMNS, "string"),
    **dict.fromkeys(SNAP_COLUMNS_BY_STATE.values(), "int"),
}
PRICES: Schema = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}
WEATHER: Schema = {
    "state_id": "string",
    "d": "string",
    **dict.fromkeys(WEATHER_FEATURES, "double"),
}
POSTINGS: Schema = {
    "posting_id": "bigint",
    "store_id": "string",
    "item_id": "string",
    "d": "int",
    "units": "int",
    "posted_at": "timestamp_ntz",
}
PRICE_CHANGES: Schema = {
    "change_id": "bigint",
    **PRICES,
    "removed": "boolean",
    "changed_at": "timestamp_ntz",
}
REQUESTS: Schema = {
    "request_id": "bigint",
    "store_id": "string",
    "item_id": "string",
    "requested_at": "timestamp_ntz",
}
PAST_FORECASTS: Schema = {
    "run_id": "bigint",
    "store_id": "string",
    "item_id": "string",
    "d": "int",
    "step": "int",
    "forecast": "double",
}


def wide_sales_schema(day_columns: Iterable[str]) -> Schema:
    """Return the wide sales schema: the ID columns followed by one integer column per day."""
    return {**SERIES, **dict.fromkeys(day_columns, "int")}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
