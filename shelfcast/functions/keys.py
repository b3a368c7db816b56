"""Column expressions for day labels, day ranges and series ids."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    sequence,
    substr,
    when,
)

DAY_PREFIX = "d_"
SERIES_ID_SUFFIX = "evaluation"


def parse_day(label: Column | str) -> Column:
    """Parse a day label into a day number, e.g. ``d_17`` to 17."""
    return substr(label, lit(len(DAY_PREFIX) + 1)).cast("int")


def day_label(day: Column) -> Column:
    """Format a day number as a label, e.g. 17 as ``d_17``."""
    return concat(lit(DAY_PREFIX), day.cast("string"))


def series_id() -> Column:
    """Build the series id for a row: ``<item_id>_<store_id>_evaluation``."""
    return concat_ws("_", "item_id", "store_id", lit(SERIES_ID_SUFFIX))


def int_array(values: Iterable[int]) -> Column:
    """Build an integer array literal."""
    return expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<int>)"
    )


def day_range(first: Column | int, last: Column | int) -> Column:
    """Return the days from ``first`` to ``last``, inclusive.

    The array is empty if ``first > last``, whereas ``sequence`` would count down.
    """
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last)).otherwise(int_array([]))


def period_start(day: Column, length: int) -> Column:
    """Return the start of the ``length``-day period containing ``day``, aligned to day 1."""
    return day - pmod(day - 1, lit(length))
