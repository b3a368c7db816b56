"""Features derived from weekly shelf prices.

Prices are deduplicated first, so a window over a series contains at most one row per week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    getbit,
    lag,
    map_from_arrays,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.columns import (
    DAY_KEY,
    PRICE_FEATURES,
    PRICE_STATISTICS,
    SERIES_KEY,
    WEEK_KEY,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arrays import array_sum, fill_gaps
from shelfcast.functions.hints import let
from shelfcast.functions.keys import int_array
from shelfcast.functions.statistics import exact_when_constant
from shelfcast.operators.calendar import get_calendar_weeks, get_week_numbers
from shelfcast.operators.joins import lookup_join, shuffle_join
from shelfcast.operators.release import released_days, get_released_series
from shelfcast.operators.series import explode_days, repartition_by_series
from shelfcast.sources.scratch import materialize

PRICE_POINT_KEY = ["store_id", "sell_price"]

_WEEKS_PER_MASK = 64


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Drop duplicate rows, leaving one per series and week, partitioned by series."""
    return _decode_week_masks(_encode_week_masks(prices))


def compress_prices(prices: DataFrame) -> DataFrame:
    """Materialize a compressed form of ``prices``, so all price features share one source scan.

    ``wm_yr_wk`` is each row's earliest week, which is enough to find each series' release week.
    """
    return materialize(_encode_week_masks(prices))


def _encode_week_masks(prices: DataFrame) -> DataFrame:
    """Encode the weeks in which a series had the same price as bitmasks.

    Prices rarely change, so this greatly reduces the number of rows to shuffle. It also removes
    duplicate rows, since they set the same bit.
    """
    bit_index = f"pmod(wm_yr_wk, {_WEEKS_PER_MASK})"
    return prices.groupBy(
        *SERIES_KEY, "sell_price", F.expr(f"wm_yr_wk - {bit_index} AS week_0")
    ).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS week_mask"),
        F.min("wm_yr_wk").alias("wm_yr_wk"),
    )


def _decode_week_masks(compressed_prices: DataFrame) -> DataFrame:
    value_columns = compressed_prices.drop(
        *SERIES_KEY, "week_0", "week_mask", "wm_yr_wk"
    ).columns
    return (
        repartition_by_series(compressed_prices)
        # Pre-sort the few compressed rows so that later sorts of the exploded rows are cheap.
        .sortWithinPartitions(*WEEK_KEY)
        .withColumn("bit", explode(int_array(range(_WEEKS_PER_MASK))))
        .filter(getbit("week_mask", "bit") == 1)
        .select(
            *SERIES_KEY, (col("week_0") + col("bit")).alias("wm_yr_wk"), *value_columns
        )
    )


def filter_to_weeks(weekly_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``weekly_df`` to the weeks in ``reference_df``, which must all be in the calendar.

    The weeks are collected into an ``isin`` filter, so predicate pushdown can skip other files.
    """
    weeks = sorted(
        week
        for (week,) in reference_df.select("wm_yr_wk").dropna().distinct().collect()
    )
    return weekly_df.filter(col("wm_yr_wk").isin(weeks))


def get_prices_for_weeks(prices: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return one price per series and week, for the calendar weeks in ``reference_df``."""
    return (
        filter_to_weeks(prices, reference_df).select(*WEEK_KEY, "sell_price").distinct()
    )


def _price_aggregates() -> dict[str, Column]:
    return {
        "price_min": F.min("sell_price"),
        "price_max": F.max("sell_price"),
        "price_mean": avg("sell_price"),
        "price_std": stddev_samp("sell_price"),
        "price_set": collect_set("sell_price"),
    }


def _finalize_price_stats(aggregated: DataFrame) -> DataFrame:
    std = exact_when_constant(col("price_std"), col("price_min"), col("price_max"))
    stats = aggregated.withColumns(
        {"price_std": std, "price_nunique": size("price_set")}
    )
    return stats.drop("price_set")


def price_statistics(weekly_prices: DataFrame) -> DataFrame:
    """Add per-series price statistics, computed over all weeks, and ``price_norm``."""
    series_window = Window.partitionBy(*SERIES_KEY)
    aggregates = {
        name: expr.over(series_window) for name, expr in _price_aggregates().items()
    }
    return (
        _finalize_price_stats(weekly_prices.withColumns(aggregates))
        .withColumn("price_norm", try_divide("sell_price", "price_max"))
        .select(*weekly_prices.columns, *PRICE_STATISTICS)
    )


def summarize_prices(weekly_prices: DataFrame) -> DataFrame:
    """Return one row per series with its price statistics, week count and release week."""
    aggregated = weekly_prices.groupBy(*SERIES_KEY).agg(
        count("*").cast("int").alias("n_weeks"),
        F.min("wm_yr_wk").alias("release_week"),
        *(expr.alias(name) for name, expr in _price_aggregates().items()),
    )
    return _finalize_price_stats(aggregated)


def price_momentum(weekly_prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ratios of each price to the previous price and to its monthly and yearly means.

    Weeks outside the calendar are dropped first. A week belongs to the month and year of its first
    day, and monthly means are computed across all years.
    """
    periods = get_calendar_weeks(calendar).select("wm_yr_wk", "month", "year")
    price = col("sell_price")
    baselines = {
        "price_momentum": lag(price).over(
            Window.partitionBy(*SERIES_KEY).orderBy("wm_yr_wk")
        ),
        "price_momentum_m": avg(price).over(Window.partitionBy(*SERIES_KEY, "month")),
        "price_momentum_y": avg(price).over(Window.partitionBy(*SERIES_KEY, "year")),
    }
    return weekly_prices.join(broadcast(periods), "wm_yr_wk").withColumns(
        {name: try_divide(price, baseline) for name, baseline in baselines.items()}
    )


def price_point_items(prices: DataFrame) -> DataFrame:
    """Count distinct items per store and exact price, across all weeks, as ``item_nunique``."""
    return (
        prices.filter(col("sell_price").isNotNull())
        .groupBy(*PRICE_POINT_KEY)
        .agg(count_distinct("item_id").cast("int").alias("item_nunique"))
    )


def join_price_point_items(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Join ``item_nunique``, computed from ``prices``, to ``df`` on store and price."""
    item_counts = materialize(price_point_items(prices))
    return lookup_join(df, item_counts, PRICE_POINT_KEY, spread_by="item_id")


def with_series_price_features(
    weekly_prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the price features that depend only on each series' own prices."""
    return price_momentum(price_statistics(weekly_prices), calendar).drop(
        "month", "year"
    )


def build_weekly_price_features(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build all eleven price features for every series and priced calendar week."""
    return _build_features_from_compressed(compress_prices(prices), calendar)


def _build_features_from_compressed(
    compressed_prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    weekly_prices = _decode_week_masks(
        join_price_point_items(compressed_prices, compressed_prices)
    )
    return with_series_price_features(weekly_prices, calendar).select(
        *WEEK_KEY, *PRICE_FEATURES
    )


def join_packed_prices(
    series: DataFrame, calendar: DataFrame, compressed_prices: DataFrame
) -> DataFrame:
    """Join each series to an array of its weekly price features, starting at ``first_week_no``.

    ``compressed_prices`` is the output of ``compress_prices``. The features match those of
    ``build_weekly_price_features``, whose window functions sort all series-weeks four times. Here
    each series' weeks are collected once and the features are computed within that array.
    """
    periods = get_calendar_weeks(calendar).select("wm_yr_wk", "month", "year")
    weeks = (
        get_week_numbers(calendar)
        .drop("d")
        .distinct()
        .join(broadcast(periods), "wm_yr_wk")
    )
    week_struct = struct("week_no", "month", "year", "sell_price", "item_nunique")
    aggregated = (
        _decode_week_masks(join_price_point_items(compressed_prices, compressed_prices))
        .join(broadcast(weeks), "wm_yr_wk", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("week_no").alias("first_week_no"),
            sort_array(
                collect_list(when(col("week_no").isNotNull(), week_struct))
            ).alias("weeks"),
            *(expr.alias(name) for name, expr in _price_aggregates().items()),
        )
        .filter(col("first_week_no").isNotNull())
    )
    features = let(
        struct(_mean_price_by_period("month"), _mean_price_by_period("year")),
        _week_features,
    )
    packed = _finalize_price_stats(aggregated).select(
        *SERIES_KEY, "first_week_no", let(features, fill_gaps).alias("weekly_prices")
    )
    return shuffle_join(series, packed, SERIES_KEY, "left")


def _mean_price_by_period(period: str) -> Column:
    """Build a map from each month or year in a series' ``weeks`` to its mean price."""

    def mean_price(key: Column) -> Column:
        prices = array_compact(
            F.filter("weeks", lambda week: week[period] == key)["sell_price"]
        )
        return let(prices, lambda values: try_divide(array_sum(values), size(values)))

    keys = array_compact(array_distinct(col("weeks")[period]))
    return map_from_arrays(keys, transform(keys, mean_price)).alias(period)


def _week_features(means: Column) -> Column:
    """Compute the price features for each of a series' ``weeks``, as entries for ``fill_gaps``."""

    def build_entry(week: Column, index: Column) -> Column:
        price = week["sell_price"]
        baselines = {
            "price_norm": col("price_max"),
            "price_momentum": get("weeks", index - 1)["sell_price"],
            "price_momentum_m": means["month"][week["month"]],
            "price_momentum_y": means["year"][week["year"]],
        }
        features = {
            name: try_divide(price, baseline) for name, baseline in baselines.items()
        }
        features |= {"sell_price": price, "item_nunique": week["item_nunique"]}
        value = struct(
            *(features.get(name, col(name)).alias(name) for name in PRICE_FEATURES)
        )
        return struct(week["week_no"].alias("position"), value.alias("value"))

    return transform("weeks", build_entry)


def unpack_prices(series_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Extract each series-day's ``price_features`` from ``weekly_prices``; null if unpriced."""
    return unpack_prices_by_week_no(
        series_days.join(broadcast(get_week_numbers(calendar)), "d")
    )


def unpack_prices_by_week_no(series_days: DataFrame) -> DataFrame:
    """Extract the ``price_features`` struct for series-days that already have a ``week_no``."""
    features = get("weekly_prices", col("week_no") - col("first_week_no"))
    with_prices = series_days.withColumn("price_features", features)
    return with_prices.drop("weekly_prices", "week_no", "first_week_no")


def build_daily_price_features(
    series: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build price features for every series and day since release, without forward-filling."""
    compressed_prices = compress_prices(prices)
    with_prices = join_packed_prices(
        get_released_series(series, calendar, compressed_prices),
        calendar,
        compressed_prices,
    )
    series_days = explode_days(with_prices, released_days(config))
    return unpack_prices(series_days, calendar).select(*DAY_KEY, "price_features.*")
