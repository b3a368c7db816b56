"""Deduplicate passages across a corpus using sliding windows of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    md5,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.functions.hints import let
from shelfcast.llm.documents import with_text
from shelfcast.llm.spans import merge_spans, span
from shelfcast.operators.joins import unique_column_name, shuffle_join

LINE_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, spans_column: str = "removed_spans"
) -> DataFrame:
    """Remove every window of consecutive lines that already occurs earlier in the corpus.

    Texts are split on line feeds and lines are trimmed before comparison. Blank lines are excluded
    from windows and are only removed when they fall inside a removed window. Occurrences are
    ordered by ``doc_id``, then line number, so duplicates within a document are removed too.
    ``spans_column`` holds the merged spans of removed lines, using zero-based line numbers.

    All rows are returned. Texts that are null, empty or shorter than one window are unchanged, and
    a fully duplicated text becomes empty. Null ids sort last, and ties on id are broken by the
    smaller text hash. Rows with the same id and text are treated as one document and get the same
    result.

    Only the first occurrence of each window is computed, with partial aggregation before the
    shuffle, so a window shared by most documents does not cause skew. All remaining windows in a
    document are then known to be duplicates.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    rank_col, first_windows_col, removed_col = (
        unique_column_name(prefix, docs) for prefix in ("_rank", "_firsts", "_removed")
    )
    ranked = docs.withColumn(rank_col, _document_rank())
    first_windows = _find_first_occurrences(docs, window_lines).toDF(
        rank_col, first_windows_col
    )
    lines = split("text", "\n")
    with_spans = shuffle_join(ranked, first_windows, [rank_col], "left").withColumn(
        removed_col, _repeated_spans(lines, col(first_windows_col), window_lines)
    )
    spans = col(removed_col)
    text = when(size(spans) == 0, col("text")).otherwise(_remove_spans(lines, spans))
    return with_text(with_spans, text, **{spans_column: spans}).drop(
        rank_col, first_windows_col, removed_col
    )


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows and drop documents that become blank as a result."""
    spans_col = unique_column_name("_spans", docs)
    deduplicated = remove_repeated_lines(docs, window_lines, spans_col)
    return deduplicated.filter((size(spans_col) == 0) | col("text").rlike(r"\S")).drop(
        spans_col
    )


def _document_rank() -> Column:
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _non_blank_lines(lines: Column) -> Column:
    """Return the line number and trimmed content of each non-blank line."""
    numbered = transform(
        lines,
        lambda line, line_number: struct(
            line_number.alias("number"),
            btrim(line, lit(LINE_WHITESPACE)).alias("content"),
        ),
    )
    return F.filter(numbered, lambda line: line["content"] != "")


def _window_end_lines(non_blank: Column, window_lines: int) -> Column:
    """Return the last line of each window; its array index is the window index."""
    return F.slice(non_blank, window_lines, size(non_blank))


def _find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return, for each document, the indices of the windows that first occur in it."""

    def hash_windows(non_blank: Column) -> Column:
        def hash_window(_: Column, window_index: Column) -> Column:
            content = F.slice(non_blank, window_index + 1, window_lines)["content"]
            return unhex(md5(array_join(content, "\n")))

        return transform(_window_end_lines(non_blank, window_lines), hash_window)

    hashed = docs.select(
        _document_rank().alias("rank"),
        let(_non_blank_lines(split("text", "\n")), hash_windows).alias("digests"),
    )
    # Use an outer explode: an inner one makes Spark recompute the digests for its emptiness check.
    windows = hashed.select(
        "rank", posexplode_outer("digests").alias("window", "digest")
    )
    windows = windows.filter(col("digest").isNotNull())
    first_occurrences = windows.groupBy("digest").agg(
        F.min(struct("rank", "window")).alias("first")
    )
    return first_occurrences.groupBy("first.rank").agg(collect_list("first.window"))


def _repeated_spans(lines: Column, first_windows: Column, window_lines: int) -> Column:
    def build_spans(non_blank: Column) -> Column:
        window_indices = transform(
            _window_end_lines(non_blank, window_lines), lambda _, index: index
        )
        duplicate_indices = array_except(
            window_indices, coalesce(first_windows, array())
        )
        return transform(
            duplicate_indices,
            lambda index: span(
                non_blank[index]["number"],
                non_blank[index + (window_lines - 1)]["number"] + 1,
            ),
        )

    return coalesce(
        let(let(_non_blank_lines(lines), build_spans), merge_spans), array()
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``."""

    def slice_outside_spans(lines: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(lines))
        return zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )

    return array_join(flatten(let(lines, slice_outside_spans)), "\n")
