"""Loading and setup helpers shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import NODE_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators.grid import FeatureGrid
from shelfcast.operators.hierarchy import LEVELS, Level
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.release import get_released_sales
from shelfcast.operators.scaled_error import node_scales, node_weights, revenue_days
from shelfcast.operators.series import merge_spans
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import RetailTables


def load_released_sales(
    tables: RetailTables, first_day: int = 1, last_day: int | None = None
) -> DataFrame:
    """Load packed sales for the given day range, trimmed to each series' release day."""
    sales = merge_spans(tables.sales_spans(first_day, last_day))
    return get_released_sales(sales, tables.calendar, tables.prices)


def load_feature_grid(
    tables: RetailTables, config: ForecastConfig = DEFAULT_CONFIG
) -> FeatureGrid:
    """Build the feature grid from the sales, calendar, price and weather tables."""
    return FeatureGrid(
        tables.sales, tables.calendar, tables.prices, tables.weather, config
    )


def compute_weights_and_scales(
    tables: RetailTables, origins: Sequence[int], levels: Sequence[Level] = LEVELS
) -> DataFrame:
    """Compute the scaled error's weight and scale per origin and node from historical sales."""
    first_day, last_day = revenue_days(origins)
    recent_spans = tables.sales_spans(first_day, last_day)
    weights = node_weights(
        recent_spans, tables.calendar, tables.prices, origins, levels
    )
    scales = node_scales(tables.sales_spans(last_day=last_day), origins, levels)
    return shuffle_join(weights, scales, ["origin", *NODE_KEY])


def create_work_folder(spark: SparkSession) -> str:
    """Create a scratch folder for a query's output and return its path."""
    return create_scratch_folder(spark, "query").path
