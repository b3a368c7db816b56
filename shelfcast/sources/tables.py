"""Readers for the retail tables, stored in one folder as Parquet files or datasets."""

from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.series import parse_day_columns, merge_spans, pack_wide
from shelfcast.sources import schemas
from shelfcast.sources.files import Location

SALES = "sales_wide"
CALENDAR = "retail_calendar"
PRICES = "weekly_prices"
WEATHER = "state_weather"
POSTINGS = "till_postings"
PRICE_CHANGES = "price_changes"
REQUESTS = "forecast_requests"
PAST_FORECASTS = "past_forecasts"
FORECAST_INPUTS = [SALES, CALENDAR, PRICES, WEATHER]

SCHEMAS = {
    SALES: schemas.SERIES,
    CALENDAR: schemas.CALENDAR,
    PRICES: schemas.PRICES,
    WEATHER: schemas.WEATHER,
    POSTINGS: schemas.POSTINGS,
    PRICE_CHANGES: schemas.PRICE_CHANGES,
    REQUESTS: schemas.REQUESTS,
    PAST_FORECASTS: schemas.PAST_FORECASTS,
}


class RetailTables:
    """Typed access to the tables at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    @cached_property
    def series(self) -> DataFrame:
        """The ID columns of every series, read without scanning the sales columns."""
        return self._read(SALES)

    @cached_property
    def sales(self) -> DataFrame:
        """Packed sales: one row per series with its full history."""
        return merge_spans(self.sales_spans())

    def sales_spans(self, first_day: int = 1, last_day: int | None = None) -> DataFrame:
        """Read packed sales as multiple rows per series, without a shuffle.

        Only the day columns from ``first_day`` through ``last_day`` are read.
        """
        selected_columns = [
            name
            for day, name in self._day_columns.items()
            if day >= first_day and (last_day is None or day <= last_day)
        ]
        if not selected_columns:
            raise ValueError(
                f"{SALES} has no column for the days {first_day} to {last_day}"
            )
        scans = [
            pack_wide(
                self._read(SALES, schemas.wide_sales_schema(column_batch)), column_batch
            )
            for column_batch in batched(selected_columns, schemas.COLUMNS_PER_SCAN)
        ]
        return reduce(DataFrame.union, scans)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per day in the history and forecast horizon."""
        return self._read(CALENDAR)

    @cached_property
    def prices(self) -> DataFrame:
        """Shelf prices per series and week."""
        return self._read(PRICES)

    @cached_property
    def weather(self) -> DataFrame:
        """Weather per state and day."""
        return self._read(WEATHER)

    @cached_property
    def postings(self) -> DataFrame:
        """Till (point-of-sale) postings received after the sales snapshot."""
        return self._read(POSTINGS)

    @cached_property
    def price_changes(self) -> DataFrame:
        """Price changes received after the price snapshot."""
        return self._read(PRICE_CHANGES)

    @cached_property
    def requests(self) -> DataFrame:
        """Forecast requests, each for a store and item."""
        return self._read(REQUESTS)

    @cached_property
    def past_forecasts(self) -> DataFrame:
        """Forecasts from previous planning runs."""
        return self._read(PAST_FORECASTS)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self._location(name).path)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(schemas.to_ddl(SCHEMAS[name]))
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        location = self._location(name)
        if location.is_folder():
            return reader.parquet(location.path)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(
            self.folder.path
        )

    @cached_property
    def _day_columns(self) -> dict[int, str]:
        return parse_day_columns(self.as_stored(SALES).columns)

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def _read(self, name: str, schema: schemas.Schema | None = None) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(schema or SCHEMAS[name]))
        return reader.parquet(self._location(name).path)
