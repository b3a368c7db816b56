"""Summary statistics of the model features, for data quality checks before using a forecast.

Each profile scans the grid once and pre-aggregates within each task, so only one summary per group
and feature is shuffled.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.statistics import exact_when_constant
from shelfcast.operators.packed_rows import Chunk, PackedRows, count_values

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A standard deviation below this threshold is treated as floating-point noise.
NEGLIGIBLE_STD = 1e-9
# A quantile sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000
# Features in the same row share one grouping key lookup. A much larger batch makes the aggregate
# too wide for efficient code generation.
FEATURES_PER_ROW = 5


def _aggregate_per_feature(
    grid: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    build_aggregates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Compute the aggregates returned by ``build_aggregates`` for each group and ``feature``."""
    feature_batches = batched(
        (f"double({name})" for name in features), FEATURES_PER_ROW
    )
    batch_arrays = array(
        *(expr(f"array({', '.join(batch)})") for batch in feature_batches)
    )
    feature_names = lit(list(features))

    def build_stats_struct(index: int) -> Column:
        name = get(feature_names, col("part_no") * FEATURES_PER_ROW + index)
        fields = {"feature": name, **build_aggregates(get("part", index))}
        return struct(*(value.alias(field) for field, value in fields.items()))

    return (
        grid.withColumn("parts", batch_arrays)
        .select(*by, "sales", posexplode_outer("parts").alias("part_no", "part"))
        .groupBy(*by, "part_no")
        .agg(
            array(*map(build_stats_struct, range(FEATURES_PER_ROW))).alias("described")
        )
        .select(*by, inline_outer("described"))
        .where(col("feature").isNotNull())
    )


def _profile_aggregates(value: Column) -> dict[str, Column]:
    std = exact_when_constant(stddev_samp(value), F.min(value), F.max(value))
    return {
        "n_rows": count("*"),
        "n_null": count("*") - count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "std_value": when(std < NEGLIGIBLE_STD, 0.0).otherwise(std),
    }


def _summarize_value_counts(
    grid: PackedRows,
    by: Sequence[str],
    features: Sequence[str],
    summarize: Callable[[np.ndarray, np.ndarray], dict],
    summary_ddl: str,
) -> DataFrame:
    """Summarize the value counts for each group, ``feature`` and batch of ``n_rows`` rows."""
    key_ddl = grid.series.select(*by).schema.toDDL()
    ddl = f"{key_ddl}, feature string, n_rows bigint, {summary_ddl}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def summarize_chunks(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
        for key, n_rows, value_counts in count_values(chunks, features):
            group = dict(zip(by, key, strict=True), n_rows=n_rows)
            by_feature = zip(features, value_counts, strict=True)
            rows = [
                {**group, "feature": name, **summarize(*counts)}
                for name, counts in by_feature
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return grid.map_chunks(by, summarize_chunks, ddl)


def _compute_moments(values: np.ndarray, counts: np.ndarray) -> dict:
    if not len(values):
        return {"n": 0}
    mean = np.average(values, weights=counts)
    m2 = (counts * (values - mean) ** 2).sum()
    return {
        "n": counts.sum(),
        "low": values[0],
        "high": values[-1],
        "mean": mean,
        "spread": m2,
    }


def _profile_packed_grid(
    grid: PackedRows, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    summary_ddl = "n bigint, low double, high double, mean double, spread double"
    n = col("n")
    mean = col("mean")
    window = Window.partitionBy(*by, "feature")
    overall_mean = try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    m2 = F.sum(col("spread") + n * F.pow(mean - col("overall"), 2))
    std = when(F.sum(n) > 1, sqrt(m2 / (F.sum(n) - 1)))
    std = exact_when_constant(std, F.min("low"), F.max("high"))
    return (
        _summarize_value_counts(grid, by, features, _compute_moments, summary_ddl)
        .withColumn("overall", overall_mean)
        .groupBy(*by, "feature")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - n).alias("n_null"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.max("overall").alias("mean_value"),
            when(std < NEGLIGIBLE_STD, 0.0).otherwise(std).alias("std_value"),
        )
    )


def feature_profile(
    grid: DataFrame | PackedRows, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute row and null counts, min, max, mean and standard deviation per group and feature."""
    if isinstance(grid, PackedRows):
        return _profile_packed_grid(grid, by, features)
    return _aggregate_per_feature(grid, by, features, _profile_aggregates)


def _correlation_aggregates(value: Column) -> dict[str, Column]:
    sales = col("sales")
    n_pairs = regr_count(sales, value)
    sxx = regr_sxx(sales, value)
    syy = regr_syy(sales, value)
    above_tolerance = least(sxx, syy) >= NEGLIGIBLE_STD**2 * (n_pairs - 1)
    has_variance = above_tolerance & (F.min(value) < F.max(value))
    pearson = try_divide(regr_sxy(sales, value), sqrt(sxx * syy))
    return {"n_pairs": n_pairs, "correlation": when(has_variance, pearson)}


def sales_correlation(
    grid: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each feature's Pearson correlation with sales; null if either is constant."""
    return _aggregate_per_feature(grid, by, features, _correlation_aggregates)


def _build_quantile_sketch(values: np.ndarray, counts: np.ndarray) -> dict:
    """Sample values at evenly spaced ranks, weighted by the row count since the previous sample."""
    cumulative_counts = counts.cumsum()
    if len(values) > QUANTILE_SKETCH_SIZE:
        ranks = np.linspace(0, cumulative_counts[-1], QUANTILE_SKETCH_SIZE)
        sample_indices = np.unique(np.searchsorted(cumulative_counts, ranks))
        values = values[sample_indices]
        cumulative_counts = cumulative_counts[sample_indices]
    return {"edge": values, "n": np.diff(cumulative_counts, prepend=0)}


def _compute_packed_bin_edges(
    grid: PackedRows, by: Sequence[str], features: Sequence[str], bins: int
) -> DataFrame:
    """Compute bin edges by merging the per-task quantile sketches.

    Every row is counted, and the rank error is at most one quantile step of those sketches.
    """
    edge_window = Window.partitionBy(*by, "feature").orderBy("edge")
    full_window = edge_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = edge_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_edge_no = expr(f"int((through - n) * {bins} DIV total) + 1")
    last_edge_no = expr(f"least(int(through * {bins} DIV total), {bins - 1})")
    return (
        _summarize_value_counts(
            grid,
            by,
            features,
            _build_quantile_sketch,
            "edge array<double>, n array<bigint>",
        )
        .repartition(*by, "feature")
        .select(*by, "feature", inline(arrays_zip("edge", "n")))
        .withColumns(
            {
                "through": F.sum("n").over(running_window),
                "total": F.sum("n").over(full_window),
            }
        )
        .where(first_edge_no <= last_edge_no)
        .select(
            *by,
            "feature",
            explode(sequence(first_edge_no, last_edge_no)).alias("edge_no"),
            "edge",
        )
    )


def compute_bin_edges(
    grid: DataFrame | PackedRows,
    by: Sequence[str],
    features: Sequence[str],
    bins: int = 100,
) -> DataFrame:
    """Compute the edges of ``bins`` approximately equal-frequency bins per group and feature."""
    if isinstance(grid, PackedRows):
        return _compute_packed_bin_edges(grid, by, features, bins)
    sketch_exprs = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n_values, "
        f"kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE}) AS sketch)"
        for name in features
    )
    # Avoid grouping by feature: with many groups, Spark uses sort-based aggregation for sketches.
    group_sketches = grid.groupBy(*by).agg(
        expr(f"array({sketch_exprs})").alias("sketches")
    )
    probabilities = lit([edge_no / bins for edge_no in range(1, bins)])
    edges = posexplode(kll_sketch_get_quantile_double("sketch", probabilities)).alias(
        "index", "edge"
    )
    return (
        group_sketches.select(*by, inline("sketches"))
        .where(col("n_values") > 0)
        .select(*by, "feature", edges)
        .select(*by, "feature", (col("index") + 1).alias("edge_no"), "edge")
    )
