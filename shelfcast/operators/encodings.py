"""Label encodings and target encodings for items, departments and categories.

Both are stored in *label tables*, with one row per ``column_name`` and ``label``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    transform,
    try_divide,
    when,
)

from shelfcast.columns import PRODUCT_COLUMNS, SALES_ENCODINGS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arrays import array_sum
from shelfcast.functions.statistics import std_from_sums
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sales_features import complete_history_days
from shelfcast.operators.series import sales_on
from shelfcast.sources.scratch import materialize

LABEL_KEY = ["column_name", "label"]

_FEATURE_NAMES = {"code": "{}_code", "mean": "enc_{}_mean", "std": "enc_{}_std"}


def unpivot_product_labels(
    series: DataFrame, id_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Unpivot each series into three rows: its item, department and category labels."""
    return series.unpivot(list(id_columns), PRODUCT_COLUMNS, *LABEL_KEY)


def with_label_codes(labels: DataFrame) -> DataFrame:
    """Add ``code``, the zero-based index of each label among its column's sorted labels.

    Labels are range-partitioned and numbered within each partition. Global indices are derived
    from the partition sizes alone, which avoids moving all items to a single task.
    """
    sorted_labels = labels.repartitionByRange(*LABEL_KEY).sortWithinPartitions(
        *LABEL_KEY
    )
    index_columns = {
        "range_no": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_labels.withColumns(index_columns))

    # Row IDs are consecutive within a partition, so one offset per partition maps them to codes.
    row_count = count("*")
    start_code = (
        F.sum(row_count).over(Window.partitionBy("column_name").orderBy("range_no"))
        - row_count
    )
    offsets = indexed.groupBy("column_name", "range_no").agg(
        (start_code - F.min("row_id")).alias("offset")
    )
    code = (col("row_id") + col("offset")).cast("int").alias("code")
    with_offsets = indexed.join(broadcast(offsets), ["column_name", "range_no"])
    return with_offsets.select(*labels.columns, code)


def build_product_codes(series: DataFrame) -> DataFrame:
    """Assign a label code to every item, department and category in ``series``."""
    return with_label_codes(unpivot_product_labels(series).distinct())


def compute_label_sales_stats(
    released_series: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
    cutoff: int | None = None,
) -> DataFrame:
    """Compute the ``mean`` and sample ``std`` of sales per label, across all stores.

    Only complete history days are used. Sales after ``cutoff``, if given, are excluded to prevent
    target leakage into a model evaluated on them. Each series is pre-aggregated to a count, sum
    and sum of squares before the shuffle.
    """
    daily_sales = transform(complete_history_days(config, cutoff), sales_on)
    moments = released_series.withColumn("values", daily_sales).select(
        *PRODUCT_COLUMNS,
        size("values").cast("double").alias("n"),
        array_sum("values").alias("total"),
        array_sum("values", power=2).alias("squares"),
    )
    n = F.sum("n")
    total = F.sum("total")
    sum_squares = F.sum("squares")
    return (
        unpivot_product_labels(moments, ("n", "total", "squares"))
        .groupBy(*LABEL_KEY)
        .agg(
            try_divide(total, n).alias("mean"),
            when(n > 1, std_from_sums(n, total, sum_squares)).alias("std"),
        )
    )


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join item, department and category features from a materialized label table."""
    spread_by = "id" if "id" in df.columns else "item_id"
    for product_column in PRODUCT_COLUMNS:
        features = [
            col(source_column).alias(template.format(product_column))
            for source_column, template in _FEATURE_NAMES.items()
            if source_column in labels.columns
        ]
        column_labels = labels.filter(col("column_name") == product_column)
        lookup = column_labels.select(col("label").alias(product_column), *features)
        df = lookup_join(df, lookup, [product_column], spread_by=spread_by)
    return df


def compute_target_encodings(
    released_series: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
    cutoff: int | None = None,
) -> DataFrame:
    """Return one row per item with its category, department and item target encodings."""
    released_series = materialize(released_series)
    labels = materialize(compute_label_sales_stats(released_series, config, cutoff))
    items = released_series.select(*PRODUCT_COLUMNS).distinct()
    return join_labels(items, labels).select(*PRODUCT_COLUMNS, *SALES_ENCODINGS)


def replace_encodings(
    grid: DataFrame, encodings: DataFrame, spread_by: str = "d"
) -> DataFrame:
    """Replace a grid's target encodings with a materialized ``compute_target_encodings`` result."""
    lookup = encodings.select("item_id", *SALES_ENCODINGS)
    return lookup_join(
        grid.drop(*SALES_ENCODINGS), lookup, ["item_id"], spread_by=spread_by
    )
