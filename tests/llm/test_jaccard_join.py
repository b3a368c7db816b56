"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jaccard_join, shingle_index
from shelfcast.llm.components import connected_components
from shelfcast.llm.divide_skip import InvertedIndex
from shelfcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from shelfcast.llm.shingle_index import Similarity
from shelfcast.llm.words import WHITESPACE_TABLE, hash_words
from tests.helpers import rows, session_settings
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def all_pairs(texts: dict, similarity: Similarity) -> tuple[list, dict]:
    shingles, width = {}, similarity.shingle_words
    for doc_id, text in texts.items():
        words = tokenize(text)
        starts = range(max(len(words) - width + 1, 1))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
        shingles[doc_id].discard(())
    edges = {}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(sorted(texts), 2):
        overlap = len(shingles[a] & shingles[b])
        union_size = len(shingles[a] | shingles[b])
        if overlap and overlap >= similarity.ratio * union_size:
            edges[a, b] = overlap / union_size
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    cluster_rows = [
        (n, len(shingles[n]), min(clusters[n]), sum(n in pair for pair in edges))
        for n in texts
    ]
    return sorted(cluster_rows), edges


def make_edge_case_corpus() -> dict:
    rng = random.Random(0)

    def replace_random_word(text: str) -> str:
        words = text.split()
        words[rng.randrange(len(words))] = rng.choice(["x", "y", str(rng.random())])
        return " ".join(words)

    edit_chain = [generate_text(1, 70)]
    for _ in range(40):
        edit_chain.append(replace_random_word(edit_chain[-1]))
    number_sequences = [" ".join(map(str, range(n))) for n in (11, 12, 14, 17)]
    texts = [
        *edit_chain,
        *number_sequences,
        *(replace_random_word(generate_text(2, 80)) for _ in range(300)),
        *(
            f"{generate_text(3, 60)} {generate_text(100 + n, n % 25)}"
            for n in range(100)
        ),
        *[generate_text(4, 30)] * 40,
        *(
            None,
            None,
            "",
            " \n",
            "a",
            "A\t",
            "a b",
            "É",
            "é",
            "a " * 5,
            "a " * 50,
            "a " * 4,
        ),
    ]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "shard_load"),
    [(Similarity(), 10**6), (Similarity(), 3000), (Similarity(2, 0.5), 9000)],
)
def test_clusters_and_edges_match_brute_force(spark, similarity, shard_load):
    texts = make_edge_case_corpus()
    expected_clusters, edges = all_pairs(texts, similarity)
    join = JaccardJoin(documents(spark, texts.values(), texts), similarity, shard_load)
    assert rows(join.classes()) == expected_clusters
    representatives = {row.representative for row in join.membership().collect()}
    expected_edges = [
        (*pair, jaccard)
        for pair, jaccard in edges.items()
        if representatives >= set(pair)
    ]
    assert rows(join.links()) == expected_edges


def test_distributing_frequent_shingle_postings_preserves_clusters(spark, monkeypatch):
    results = []
    original = shingle_index._common_shingles

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(shingle_index, "_common_shingles", spy)
    monkeypatch.setattr(shingle_index, "WATCH_EVERY", 5)
    monkeypatch.setattr(shingle_index, "POSTINGS_PER_BUCKET", 500)
    texts = make_edge_case_corpus()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        clusters = rows(JaccardJoin(documents(spark, texts.values(), texts)).classes())
    assert len(results[0]) >= 76 and clusters == all_pairs(texts, Similarity())[0]


def test_template_variants_cluster_directly_transitively_or_not_at_all(spark):
    def make_variants(seed: int, n_unique_words: int) -> list[str]:
        suffixes = (
            " ".join(f"{seed}-{n}-{i}" for i in range(n_unique_words)) for n in range(4)
        )
        return [f"{generate_text(seed, 44)} {suffix}" for suffix in suffixes]

    at_threshold = make_variants(1, 5)
    below_threshold = make_variants(2, 6)
    transitive = make_variants(3, 6)
    corpus = [
        *at_threshold,
        at_threshold[0],
        *below_threshold,
        *transitive,
        *[generate_text(3, 44)] * 2,
    ]
    clusters = rows(JaccardJoin(documents(spark, corpus)).classes())
    assert clusters == all_pairs(dict(enumerate(corpus)), Similarity())[0]
    assert [row[2] for row in clusters] == [0] * 5 + [5, 6, 7, 8] + [9] * 6


def test_template_with_many_variants_is_searched_once(spark, monkeypatch):
    results, original = [], jaccard_join._searches

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(jaccard_join, "_searches", spy)
    template = generate_text(7, 50)
    n_variants = 20_000
    docs = documents(spark, (f"{template} {i}" for i in range(n_variants)))
    clusters = rows(JaccardJoin(docs).classes())
    assert clusters == [(n, 47, 0, n_variants - 1) for n in range(n_variants)]
    assert [searches.count() for searches in results] == [1]


def test_divide_skip_returns_exactly_the_documents_meeting_min_overlap():
    rng, index = random.Random(1), InvertedIndex()
    key_sets = [
        {*rng.sample(range(8), 5), *(8 + n // 90 + rng.randrange(9) for _ in range(6))}
        for n in range(1500)
    ]
    for keys in key_sets:
        index.add(list(keys), [1 + key % 3 for key in keys])
    for query in rng.sample(key_sets, 60):
        overlaps = [sum(1 + key % 3 for key in query & keys) for keys in key_sets]
        for min_overlap in (1, 9, 14, max(overlaps) - 1, max(overlaps), 99):
            actual = dict(zip(*index.search(list(query), min_overlap)))
            assert actual == {
                n: overlap
                for n, overlap in enumerate(overlaps)
                if overlap >= min_overlap
            }


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aA\0é \n", max_size=40), max_size=8))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, counts = hash_words(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    words = [word for text in texts for word in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star = dict.fromkeys([*range(1001, 3000), 5000], 1000)
    assert actual == dict.fromkeys(range(1, 200), 0) | star


def test_edge_case_rows_and_clashing_columns(spark):
    long_text = generate_text(5, 60_000)
    extended_text = f"{long_text} {generate_text(6, 30_000)}"
    texts = [
        long_text,
        f"{long_text} end",
        extended_text,
        long_text,
        "a",
        "a",
        "A",
        "A",
        None,
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [1, 2, 3, None, 4, 4, 5, 5, 6, 7])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_clashing_columns_kept(deduplicated.collect())
    assert [row[0] for row in rows(deduplicated, "doc_id")] == [None, 1, 3, 4, 4, 6, 7]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    clusters = JaccardJoin(documents(spark, texts)).classes()
    assert rows(clusters) == [(n, 0, n, 0) for n in range(len(texts))]
