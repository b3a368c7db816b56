"""Tests for sliding-window line deduplication against a sequential reference implementation."""

import random

import pytest

from shelfcast.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.helpers import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)


def reference_line_dedup(texts: list[str], width: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(width))):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference_implementation(spark, width):
    rng = random.Random(0)
    lines = ["a", " a\r", "A", "b", "c", "d", "e", "f", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    actual = remove_repeated_lines(documents(spark, texts).repartition(5), width)
    expected = [
        (n, text, len(text))
        for n, text in enumerate(reference_line_dedup(texts, width))
    ]
    assert rows(actual, "doc_id", "text", "n_chars") == expected


def test_overlapping_windows_are_removed_as_one_span(spark):
    docs = documents(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\na\nb"])
    assert rows(remove_repeated_lines(docs), "text", "removed_spans") == [
        ("a\nb\nc\nd", []),
        ("x\ny\na\nb", [(1, 6)]),
    ]


def test_removes_duplicate_lines_within_a_long_document(spark):
    block = "\n".join(map(str, range(40_000)))
    assert (
        dedup_lines(documents(spark, [f"{block}\n{block}\nend"])).first().text
        == f"{block}\nend"
    )


def test_edge_case_rows_and_clashing_columns(spark):
    texts = [
        "a\nb\nc\nd",
        "a\nb\nc",
        "a\nb\nc",
        "a\nb\nc\n",
        None,
        "",
        "x\ny\nz\n1",
        "x\ny\nz\n2",
    ]
    docs = with_clashing_columns(documents(spark, texts, [None, 1, 1, 2, 3, 4, 5, 5]))
    deduplicated = dedup_lines(docs)
    assert deduplicated.columns == docs.columns
    assert_clashing_columns_kept(deduplicated.collect())
    expected = [(None, 1), (1, 5), (1, 5), (3, None), (4, 0), (5, 1), (5, 7)]
    assert rows(deduplicated, "doc_id", "n_chars") == expected
    assert dedup_lines(docs.limit(0)).collect() == []
