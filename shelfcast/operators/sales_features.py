"""Lag and rolling sales features, and the days on which all of them are available.

Window functions would shuffle and sort every series-day and recompute the sum for each frame.
These features are instead read from arrays computed once per packed series.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_repeat,
    col,
    concat,
    expr,
    flatten,
    greatest,
    least,
    lit,
    transform,
    when,
)

from shelfcast.columns import DAY_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.keys import day_range, int_array
from shelfcast.functions.statistics import std_from_sums
from shelfcast.operators.release import released_days
from shelfcast.operators.series import daily_sales, last_packed_day

_WINDOW_TOTALS = ("sums", "squares")


def explode_with_lookback(
    sales: DataFrame, days: Column, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Explode to one row per series and day ``d`` in ``days``, with ``sales`` and lookback columns.

    The lookback columns are the array ``lagged``, ordered from longest to shortest lag, and the
    totals ``sums_n`` and ``squares_n`` of each rolling window. ``lag_columns`` and
    ``rolling_columns`` turn them into features. Unused columns are pruned and never computed.
    """
    max_lag = max(config.lags)
    n_lagged = max(config.lags) - min(config.lags) + 1
    padded = concat(array_repeat(lit(None), max_lag), "history")
    daily = daily_sales(
        _with_window_sums(sales, config.windows).withColumn("padded", padded), days
    )
    return daily.selectExpr(
        *sales.drop("history").columns,
        "d",
        "sales",
        f"slice(padded, d - first_d + 1, {n_lagged}) AS lagged",
        *(
            f"get({prefix}_{length}, d - first_d - {config.shift + length - 1}) AS {prefix}_{length}"
            for length in config.windows
            for prefix in _WINDOW_TOTALS
        ),
    )


def _with_window_sums(sales: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Add the arrays ``sums_n`` and ``squares_n`` for each window length n.

    Element i is the total over the n days starting at index i of ``history``, or null if any of
    them is missing. Each window is built from two shorter ones, so the cost is logarithmic in the
    window length.
    """
    history_expr = "CAST(history AS array<double>)"
    sales = sales.selectExpr(
        "*",
        f"{history_expr} AS sums_1",
        f"transform({history_expr}, x -> x * x) AS squares_1",
    )
    for length, head_length in plan_window_splits(lengths).items():
        sales = sales.selectExpr(
            "*",
            *(
                f"zip_with({prefix}_{head_length}, slice({prefix}_{length - head_length}, {head_length + 1}, size(history)),"
                f" (head, tail) -> head + tail) AS {prefix}_{length}"
                for prefix in _WINDOW_TOTALS
            ),
        )
    return sales


def plan_window_splits(lengths: Iterable[int]) -> dict[int, int]:
    """Map each window length needed to build ``lengths`` to the length of its first subwindow.

    Keys are in ascending order.
    """
    head_lengths = {}
    for length in lengths:
        while length > 1:
            head_lengths[length] = length - 1 if length % 2 else length // 2
            length = head_lengths[length]
    return dict(sorted(head_lengths.items()))


def lag_columns(config: ForecastConfig = DEFAULT_CONFIG) -> list[Column]:
    """Return the lag feature columns for the output of ``explode_with_lookback``."""
    return [
        expr(f"get(lagged, {max(config.lags) - lag}) AS lag_{lag}")
        for lag in config.lags
    ]


def rolling_mean(days: int) -> Column:
    """Return the rolling mean over ``days`` days for the output of ``explode_with_lookback``."""
    return col(f"sums_{days}") / days


def rolling_std(days: int) -> Column:
    """Return the sample standard deviation over the same window as ``rolling_mean``."""
    return std_from_sums(lit(days), col(f"sums_{days}"), col(f"squares_{days}"))


def rolling_columns(config: ForecastConfig = DEFAULT_CONFIG) -> list[Column]:
    """Return the rolling feature columns for the output of ``explode_with_lookback``."""
    return [
        statistic(days).alias(f"rolling_{name}_{days}")
        for days in config.windows
        for name, statistic in (("mean", rolling_mean), ("std", rolling_std))
    ]


def complete_history_days(
    config: ForecastConfig = DEFAULT_CONFIG, through: int | None = None
) -> Column:
    """Return a packed series' history days with non-null sales, lags and rolling features.

    Excludes the warm-up period, days with missing sales, and days whose lookback includes one.
    """
    first_d = col("first_d")
    last_d = least(last_packed_day(), lit(config.last_day), lit(through))
    missing_days = array_compact(
        transform(
            "history", lambda sales, position: when(sales.isNull(), first_d + position)
        )
    )
    offsets = int_array([0, *config.look_backs])
    incomplete_days = transform(
        missing_days, lambda day: transform(offsets, lambda offset: day + offset)
    )
    return array_except(
        day_range(first_d + config.warmup_days, last_d), flatten(incomplete_days)
    )


def horizon_days(config: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Return the forecast horizon days on or after a series' release."""
    return day_range(greatest("first_d", lit(config.last_day + 1)), config.end_day)


def modelled_days(config: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Return the days used for training or forecasting: complete history days plus the horizon."""
    return concat(complete_history_days(config), horizon_days(config))


def compute_sales_lags(
    released: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``sales`` and its lags for each series and day since release."""
    daily = explode_with_lookback(released, released_days(config), config)
    return daily.select(*DAY_KEY, "sales", *lag_columns(config))


def compute_rolling_stats(
    released: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute rolling means and standard deviations for each series and day since release."""
    daily = explode_with_lookback(released, released_days(config), config)
    return daily.select(*DAY_KEY, *rolling_columns(config))


def sales_features(
    released: DataFrame, days: Column, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute lag and rolling features for each series and day in the array ``days``."""
    daily = explode_with_lookback(released, days, config)
    return daily.select(*DAY_KEY, *lag_columns(config), *rolling_columns(config))


def drop_warmup(
    released: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``sales`` for each series and day in ``modelled_days``."""
    return daily_sales(released, modelled_days(config)).select(*DAY_KEY, "sales")
