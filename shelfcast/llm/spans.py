"""Half-open intervals ``[start, stop)`` over the lines or words of a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from shelfcast.functions.hints import let


def span(start: Column, stop: Column) -> Column:
    """Build a span struct from ``start`` and ``stop``."""
    return struct(start.alias("start"), stop.alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order.

    With starts and stops sorted independently, a gap occurs exactly where a start is greater than
    the previous stop.
    """

    def merge(bounds: Column) -> Column:
        starts, stops = bounds["start"], bounds["stop"]

        def has_gap_after(idx: Column) -> Column:
            return coalesce(get(starts, idx + 1) > get(stops, idx), lit(True))

        merged_starts = F.filter(starts, lambda _, idx: has_gap_after(idx - 1))
        merged_stops = F.filter(stops, lambda _, idx: has_gap_after(idx))
        return zip_with(merged_starts, merged_stops, span)

    return let(span(sort_array(spans["start"]), sort_array(spans["stop"])), merge)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )
