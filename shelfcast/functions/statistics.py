"""Null-safe sums, and standard deviations that are exactly zero for constant values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sqrt, when


def total(value: Column | str) -> Column:
    """Sum ``value`` over a group, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def std_from_sums(count: Column, sum_values: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count (at least 2), sum and sum of squares.

    For constant integer values, both products round identically, so the result is exactly 0.
    """
    return sqrt(
        F.abs(count * sum_squares - F.pow(sum_values, 2)) / (count * (count - 1))
    )


def exact_when_constant(std: Column, min_value: Column, max_value: Column) -> Column:
    """Replace a non-null ``std`` with 0 when all values are equal.

    This removes the floating-point error introduced by merging partial aggregates.
    """
    return when(std.isNotNull() & (min_value == max_value), 0.0).otherwise(std)
