"""Helpers for building and summing arrays of daily or weekly series values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    flatten,
    lit,
    named_struct,
    size,
    sort_array,
    zip_with,
)


def array_sum(values: Column | str, power: int = 1) -> Column:
    """Return the sum of the elements raised to ``power`` as a double, or null if any is null."""

    def add(acc: Column, value: Column) -> Column:
        return acc + (value if power == 1 else F.pow(value, power))

    return aggregate(values, lit(0.0), add)


def collect_dense(position: Column | str, value: Column | str) -> Column:
    """Aggregate values into a dense array ordered by position, filling gaps with nulls.

    Positions must be unique. The array spans the minimum through the maximum position.
    """
    entry = named_struct(lit("position"), position, lit("value"), value)
    return fill_gaps(sort_array(collect_list(entry)))


def fill_gaps(entries: Column) -> Column:
    """Extract ``value`` from entries sorted by ascending ``position``, filling gaps with nulls."""

    def pad_entry(entry: Column, next_entry: Column) -> Column:
        gap = coalesce(next_entry["position"] - entry["position"] - 1, lit(0))
        return concat(array(entry["value"]), array_repeat(lit(None), gap))

    return flatten(zip_with(entries, F.slice(entries, 2, size(entries)), pad_entry))
