"""A weekly demand index per department, adjusted for changes in the product assortment.

Total sales rise whenever items are added, so each series' sales are modeled as its own level
times its department's weekly index. The two factors are fitted alternately under Tweedie loss.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    signum,
    struct,
    transform,
    zeroifnull,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.config import TWEEDIE_POWER
from shelfcast.functions.arrays import array_sum, collect_dense
from shelfcast.operators.calendar import get_week_numbers
from shelfcast.operators.demand import weekly_sales
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize


def demand_index(
    released_sales: DataFrame,
    calendar: DataFrame,
    iterations: int = 10,
    power: float = TWEEDIE_POWER,
) -> DataFrame:
    """Compute each department's weekly ``demand_index``, normalized to a mean of 1.

    Series and department-weeks with no sales are excluded.
    """
    week_numbers = broadcast(get_week_numbers(calendar).drop("d").distinct())
    series = materialize(
        weekly_sales(released_sales, calendar)
        .join(week_numbers, "wm_yr_wk")
        .groupBy(*SERIES_KEY, "dept_id")
        .agg(collect_list(struct("week_no", "units", "n_days")).alias("weeks"))
        .filter(array_sum("weeks.units") > 0)
    )
    weeks = series.select("dept_id", explode("weeks").alias("week"))
    index = materialize(
        _aggregate_by_department_week(weeks, signum(F.sum("week.units")))
    )
    for _ in range(iterations):
        index = materialize(refit_index(series, index, power))
    normalized_index = col("index") / avg("index").over(Window.partitionBy("dept_id"))
    return index.join(week_numbers, "week_no").select(
        "dept_id", "wm_yr_wk", "n_rows", normalized_index.alias("demand_index")
    )


def refit_index(series: DataFrame, index: DataFrame, power: float) -> DataFrame:
    """Run one iteration: fit series levels given ``index``, then refit the index given the levels.

    Each series stores its weeks in an array, so only the sums per department and week are shuffled.
    """

    def observed_term(week: Column, factor: Column) -> Column:
        return week["units"] * F.pow(factor, 1 - power)

    def expected_term(week: Column, factor: Column) -> Column:
        return week["n_days"] * F.pow(factor, 2 - power)

    def lookup_index(week: Column) -> Column:
        return get("indexes", week["week_no"] - col("first_week_no"))

    def sum_over_weeks(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = transform(
            "weeks", lambda week: zeroifnull(term_fn(week, lookup_index(week)))
        )
        return array_sum(terms)

    dept_indexes = index.groupBy("dept_id").agg(
        F.min("week_no").alias("first_week_no"),
        collect_dense("week_no", "index").alias("indexes"),
    )
    week, level = col("week"), col("level")
    weeks = (
        lookup_join(series, dept_indexes, ["dept_id"], spread_by="item_id", how="inner")
        .withColumn(
            "level", sum_over_weeks(observed_term) / sum_over_weeks(expected_term)
        )
        .withColumn("week", explode("weeks"))
        .filter(lookup_index(week).isNotNull())
    )
    return _aggregate_by_department_week(
        weeks, F.sum(observed_term(week, level)) / F.sum(expected_term(week, level))
    )


def _aggregate_by_department_week(weeks: DataFrame, index_expr: Column) -> DataFrame:
    totals = weeks.groupBy("dept_id", "week.week_no").agg(
        F.sum("week.n_days").alias("n_rows"), index_expr.alias("index")
    )
    return totals.filter(col("index") > 0)
