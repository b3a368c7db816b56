"""Tests for suffix array matching against a brute-force reference implementation."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.decontamination import (
    MatchSettings,
    decontaminate,
    find_contamination,
    longest_matches,
)
from shelfcast.llm.suffix_array import SENTINEL, SuffixArray
from tests.helpers import get_executed_plan, rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
REPETITIVE_WORDS = st.lists(st.sampled_from([0, 0, 0, 0, 1, 2, SENTINEL]), max_size=50)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(
    texts: list, items: list
) -> list[tuple[int, int, int, int, int]]:
    """Return (item ID, length, doc ID, doc offset, item offset) for all matching positions."""
    return [
        (
            item_id,
            len(commonprefix([doc[doc_offset:], item[item_offset:]])),
            doc_id,
            doc_offset,
            item_offset,
        )
        for doc_id, doc in enumerate(map(words_of, texts))
        for item_id, item in enumerate(map(words_of, items))
        for doc_offset in range(len(doc))
        for item_offset in range(len(item))
        if doc[doc_offset] == item[item_offset]
    ]


@pytest.mark.parametrize(
    "limits", [(), (300, 200)], ids=["one shard", "many shards and blocks"]
)
def test_matches_agree_with_brute_force(spark, limits):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "A,", "b", "é", "c_7"], k=n_words))

    items = [
        *(make_text(rng.randint(3, 25)) for _ in range(12)),
        "one",
        "x y z",
        "a " * 9,
        "?",
        None,
    ]
    texts = [
        *(make_text(rng.randint(1, 40)) for _ in range(50)),
        f"q {items[2]} É {items[10]}",
    ]
    texts += [None, "", "--", "x y", "z", "X-Y.z", "someone", "One", "a " * 30]
    matches = brute_force_matches(texts, items)
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    match_settings = MatchSettings(6, *limits)

    actual = find_contamination(docs, benchmark, match_settings).collect()
    assert len(actual) == len(texts)
    for row in actual:
        min_lengths = [min(6, len(words_of(item))) for item in items]
        doc_matches = [
            m for m in matches if m[2] == row.doc_id and m[1] >= min_lengths[m[0]]
        ]
        hit_positions = sorted(
            {start + i for _, length, _, start, _ in doc_matches for i in range(length)}
        )
        assert [
            pos for span in row.spans for pos in range(*span)
        ] == hit_positions and row.n_hit == len(hit_positions)
        assert row.item_ids == sorted({str(match[0]) for match in doc_matches})
        assert row.longest_match == max((match[1] for match in doc_matches), default=0)
        assert row.n_words == len(words_of(texts[row.doc_id]))
    clean_ids = sorted((row.doc_id,) for row in actual if not row.n_hit)
    assert rows(decontaminate(docs, benchmark, match_settings), "doc_id") == clean_ids

    longest_by_item = {}
    for item_id, *match in sorted(matches, key=lambda match: (-match[1], *match[2:])):
        longest_by_item.setdefault(item_id, (str(item_id), *match))
    assert rows(longest_matches(docs, benchmark, match_settings)) == sorted(
        longest_by_item.values()
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(words):
    words = [*words, SENTINEL]
    expected = sorted(range(len(words)), key=lambda start: words[start:])
    assert SuffixArray(np.array(words)).order.tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_WORDS, REPETITIVE_WORDS, st.integers(1, 50))
def test_search_finds_all_occurrences_of_each_longest_match(words, query, max_words):
    index = SuffixArray(np.array([*words, SENTINEL]))
    query = [*query, SENTINEL]
    for start, (length, low, high) in enumerate(
        zip(*index.search(np.array(query), max_words))
    ):
        suffix = query[start : query.index(SENTINEL, start)][:max_words]
        prefix_lengths = [
            len(commonprefix([suffix, words[pos:]])) for pos in range(len(words))
        ]
        assert length == max(prefix_lengths, default=0)
        positions = [
            pos for pos, count in enumerate(prefix_lengths) if count == length > 0
        ]
        assert sorted(index.order[low:high]) == positions


def test_long_and_repetitive_items_match_in_full(spark):
    long_text = generate_text(3, 100_000)
    repetitive_text = "la " * 50_000
    excerpt = " ".join(long_text.split()[1000:31_000])
    docs = documents(
        spark, [f"Preface {long_text} End", f"Excerpt {excerpt}", "la " * 70_000]
    )
    actual = find_contamination(
        docs, spark.createDataFrame([(1, long_text), (2, repetitive_text)], ITEM_SCHEMA)
    )
    expected = [(0, 100_000, 100_000), (1, 30_000, 30_000), (2, 70_000, 50_000)]
    assert rows(actual, "doc_id", "n_hit", "longest_match") == expected


def test_benchmark_stays_distributed_and_corpus_is_scanned_once(spark, monkeypatch):
    items = [generate_text(seed, 30) for seed in range(12)]
    docs = documents(spark, [*items, generate_text(99, 30)])
    benchmark = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    small_block_settings = MatchSettings(block_bytes=300)

    def fail_if_called(*_):
        raise AssertionError("the benchmark was gathered in one place")

    with monkeypatch.context() as patcher:
        for method_name in ("toLocalIterator", "toArrow", "toPandas"):
            patcher.setattr(type(benchmark), method_name, fail_if_called)
        patcher.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
        contamination = find_contamination(docs, benchmark, small_block_settings)
        clean_docs = decontaminate(docs, benchmark, small_block_settings)
    assert rows(contamination, "doc_id", "item_ids") == [
        *((n, [str(n)]) for n in range(12)),
        (12, []),
    ]
    assert rows(clean_docs, "doc_id") == [(12,)]
    assert "Union" not in get_executed_plan(contamination)


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, "?")]], ids=["no items", "no words"]
)
def test_empty_benchmark_returns_one_row_per_document(spark, items):
    actual = find_contamination(
        documents(spark, ["a b", None]), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert rows(actual, "doc_id", "n_words", "n_hit") == [(0, 2, 0), (1, 0, 0)]


def test_edge_case_rows_and_clashing_columns(spark):
    item = generate_text(1, 12)
    nine_words = " ".join(item.split()[:9])
    texts = [
        f"{generate_text(2, 80_000)} {item}",
        nine_words,
        nine_words,
        item,
        None,
        "no name",
    ]
    docs = with_clashing_columns(documents(spark, texts, [1, 2, 2, None, None, 3]))
    items = spark.createDataFrame(
        [(1, item), (1, item), (None, "no name")], ITEM_SCHEMA
    )
    benchmark = with_clashing_columns(items)
    actual = rows(find_contamination(docs, benchmark), "doc_id", "n_hit", "item_ids")
    assert actual == [(1, 12, ["1"]), (2, 0, []), (3, 2, [])]
    clean_rows = decontaminate(docs, benchmark).collect()
    assert_clashing_columns_kept(clean_rows)
    assert [row.text for row in clean_rows] == [nine_words, nine_words, None]
    assert decontaminate(docs, benchmark.limit(0)).count() == 6
    assert find_contamination(docs.limit(0), benchmark).collect() == []
