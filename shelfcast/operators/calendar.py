"""Transformations and features for the days and weeks of the retail calendar.

The calendar has one row per day, a few thousand in total regardless of sales volume, so tables
derived from it are broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    desc,
    explode,
    min_by,
    month,
    size,
    sort_array,
    struct,
    year,
)

from shelfcast.columns import CALENDAR_FEATURES, EVENT_COLUMNS
from shelfcast.functions.dates import date_parts, parse_date
from shelfcast.functions.keys import day_label, day_range, parse_day


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Parse ``d`` as a day number and ``date`` as a date."""
    return calendar.withColumns({"d": parse_day("d"), "date": parse_date("date")})


def extend_calendar(calendar: DataFrame, last_day: int) -> DataFrame:
    """Extend the calendar through ``last_day``; new rows have null weeks, events and SNAP flags."""
    last_row = parse_calendar(calendar).orderBy(desc("d")).limit(1)
    step = col("step")
    date = date_add("date", step)
    new_days = last_row.withColumn(
        "step", explode(day_range(1, last_day - col("d")))
    ).select(
        day_label(col("d") + step).alias("d"),
        date.cast("string").alias("date"),
        ((col("wday") + step - 1) % 7 + 1).alias("wday"),
        month(date).alias("month"),
        year(date).alias("year"),
    )
    return calendar.unionByName(new_days, allowMissingColumns=True)


def get_calendar_weeks(calendar: DataFrame) -> DataFrame:
    """Return one row per week with its ``first_d`` and that day's ``month`` and ``year``."""
    return (
        parse_calendar(calendar)
        .groupBy("wm_yr_wk")
        .agg(
            F.min("d").alias("first_d"),
            min_by("month", "d").alias("month"),
            min_by("year", "d").alias("year"),
        )
    )


def get_week_numbers(calendar: DataFrame) -> DataFrame:
    """Map each day ``d`` to its week code and a consecutive week number, ``week_no``."""
    weeks = calendar.agg(sort_array(collect_set("wm_yr_wk"))).scalar()
    week_no = array_position(weeks, col("wm_yr_wk")).cast("int")
    return parse_calendar(calendar).select("d", "wm_yr_wk", week_no.alias("week_no"))


def join_calendar(
    df: DataFrame, calendar: DataFrame, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join the given calendar columns to ``df`` on day ``d``."""
    return df.join(broadcast(parse_calendar(calendar).select("d", *columns)), "d", how)


def join_week(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``wm_yr_wk``, the week code of day ``d``; null for days outside the calendar."""
    return join_calendar(df, calendar, ["wm_yr_wk"], "left")


def build_calendar_features(calendar: DataFrame) -> DataFrame:
    """Return ``d``, ``date`` and the calendar features for each day.

    Each event column is label-encoded independently, from 0 in sorted order, with the last code
    reserved for "no event". Years are relative to the calendar's first year.
    """
    days = parse_calendar(calendar)
    calendar_stats = struct(
        F.min(year("date")).alias("first_year"),
        *(sort_array(collect_set(name)).alias(name) for name in EVENT_COLUMNS),
    )
    event_codes = {
        f"{name}_code": _code(col(name), col(f"overall.{name}"))
        for name in EVENT_COLUMNS
    }
    return (
        days.withColumn("overall", days.agg(calendar_stats).scalar())
        .withColumns(
            {**event_codes, **date_parts(col("date"), col("overall.first_year"))}
        )
        .select("d", "date", *CALENDAR_FEATURES)
    )


def _code(label: Column, labels: Column) -> Column:
    return coalesce(array_position(labels, label) - 1, size(labels)).cast("int")
