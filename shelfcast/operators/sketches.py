"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    percentile_approx,
    xxhash64,
)

from shelfcast.operators.joins import repartition_by_row_count
from shelfcast.operators.prices import PRICE_POINT_KEY
from shelfcast.operators.series import unpivot_reported_sales

# 2**14 HyperLogLog registers give a standard error of 0.8%; small sets are counted exactly.
DISTINCT_REGISTER_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SALES_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Counts are never underestimated, and are overestimated by at most 0.04% of the total count.
TRACKED_ITEMS = 10_000


def approx_price_point_items(prices: DataFrame) -> DataFrame:
    """Estimate the number of distinct items per store and price point."""
    # Hash the item ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("item_id"), DISTINCT_REGISTER_BITS)
    return (
        prices.filter(col("sell_price").isNotNull())
        .groupBy(*PRICE_POINT_KEY)
        .agg(hll_sketch_estimate(sketch).alias("item_estimate"))
    )


def approx_sales_quantiles(released: DataFrame) -> DataFrame:
    """Estimate quantiles of per-series daily sales for each store and department."""
    quantiles = percentile_approx(
        "sales", list(SALES_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        unpivot_reported_sales(released)
        .groupBy("store_id", "dept_id")
        .agg(
            count("*").alias("n_values"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SALES_QUANTILES)
            ),
        )
    )


def approx_frequent_items(postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the items estimated to account for at least ``min_share`` of a store's postings."""
    # Upper bound on the number of items that can reach ``min_share``.
    top_k = min(int(1 / min_share) * 2, TRACKED_ITEMS)
    return (
        repartition_by_row_count(
            postings.select("posting_id", "store_id", "item_id"), ["posting_id"]
        )
        .filter(col("item_id").isNotNull())
        .distinct()
        .groupBy("store_id")
        .agg(
            count("*").alias("store_postings"),
            expr(f"approx_top_k(item_id, {top_k}, {TRACKED_ITEMS})").alias("top"),
        )
        .select(
            "store_id",
            inline("top").alias("item_id", "posting_estimate"),
            "store_postings",
        )
        .filter(col("posting_estimate") / col("store_postings") >= min_share)
    )
