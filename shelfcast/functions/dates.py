"""Date parsing and calendar features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    dayofmonth,
    month,
    to_date,
    weekday,
    weekofyear,
    year,
)

SATURDAY = 5


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string into a date."""
    return to_date(text, "yyyy-MM-dd")


def date_parts(date: Column, first_year: Column) -> dict[str, Column]:
    """Return the seven date features, keyed by column name.

    The features are day of month, ISO week, month, years since ``first_year``, week of month
    (1 to 5), day of week (Monday is 0) and a weekend flag.
    """
    return {
        "tm_d": dayofmonth(date),
        "tm_w": weekofyear(date),
        "tm_m": month(date),
        "tm_y": year(date) - first_year,
        "tm_wm": ceil(dayofmonth(date) / 7).cast("int"),
        "tm_dw": weekday(date),
        "tm_w_end": (weekday(date) >= SATURDAY).cast("int"),
    }
