"""Tests for the quality classifier and its site-level priors. Low-quality texts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.quality import QualityClassifier, filter_quality, score_quality
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
SITE_KEY = ("source", "lang")

# Scores only on the fraction of uppercase words: 0 is good, 1 is junk and 0.5 is borderline.
UPPERCASE_CLASSIFIER = QualityClassifier((-20.0, *[0.0] * 9), 10.0, 0.5)
GOOD = "some words"
JUNK = "SOME WORDS"
UNDECIDED = "SOME words"


def text_of(number: int) -> str:
    words = generate_text(number, 20 + number % 200).split()
    junk_variants = {
        0: [f"{word.upper()}!!" for word in words],
        4: [f"{word} |" for word in words],
        8: [words[i // 10] for i in range(len(words))],
    }
    return " ".join(junk_variants.get(number % 12, words))


def score_documents(spark, sites: dict) -> list:
    rows = [(0, text, *site) for site, texts in sites.items() for text in texts]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    return score_quality(docs, UPPERCASE_CLASSIFIER, *map(col, SITE_KEY)).collect()


def test_filter_drops_unlabelled_junk_and_keeps_clean_documents(spark):
    docs = with_clashing_columns(documents(spark, map(text_of, range(400))))
    labels = [
        *((n, int(n % 4 > 0)) for n in range(150)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    classifier = QualityClassifier.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=120
    )
    filtered = filter_quality(docs, classifier, *map(col, SITE_KEY))
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(400) if n % 4
    ]


def test_site_prior_changes_prediction_only_for_borderline_text(spark):
    sites = {
        (f"host{n}", "/"): [GOOD] * (10 + 4 * n) + [JUNK] * (50 - 4 * n)
        for n in range(11)
    }
    sites["large", "/"] = [GOOD] * 200 + [JUNK, UNDECIDED]
    sites["sparse", "/"] = [GOOD, GOOD, UNDECIDED]
    sites["alone", "/"] = [UNDECIDED]
    sites["mixed", "/articles"] = [GOOD] * 100 + [UNDECIDED]
    sites["mixed", "/tags"] = [JUNK] * 100 + [GOOD, UNDECIDED]
    rows = score_documents(spark, sites)
    scored = {(row.source, row.lang, row.text): row for row in rows}
    singleton, sparse, large = (
        scored[host, "/", UNDECIDED] for host in ("alone", "sparse", "large")
    )
    assert singleton.path_prior == pytest.approx(
        sum(row.text_score for row in rows) / len(rows)
    )
    assert singleton.host_prior < sparse.host_prior < 0.85 and large.host_prior > 0.97
    assert (
        scored["mixed", "/articles", UNDECIDED].keep
        and scored["mixed", "/tags", GOOD].keep
    )
    assert (
        not scored["mixed", "/tags", UNDECIDED].keep
        and not scored["large", "/", JUNK].keep
    )


def test_site_priors_shrink_to_corpus_mean_when_differences_are_noise(spark):
    sites = {
        (f"host{n}", "/"): [GOOD] * (14 + n % 3) + [JUNK] * (6 - n % 3)
        for n in range(30)
    }
    assert all(
        row.path_prior == pytest.approx(0.75, abs=1e-3)
        for row in score_documents(spark, sites)
    )


def test_edge_case_rows(spark):
    sites = {(None, None): [GOOD, GOOD, GOOD * 50_000, None], ("a", None): ["", " \n"]}
    rows = score_documents(spark, sites)
    assert len(rows) == 6 and all(
        row.keep == bool((row.text or "").strip()) for row in rows
    )
    assert score_documents(spark, {}) == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_all_documents_when_trained_without_negative_labels(spark, labels):
    docs = with_clashing_columns(documents(spark, [GOOD, JUNK, JUNK], [None, 1, 1]))
    classifier = QualityClassifier.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    rows = score_quality(
        docs.withColumn("keep", lit(0)), classifier, *map(col, SITE_KEY)
    ).collect()
    assert_clashing_columns_kept(rows)
    assert [row.keep for row in rows] == [True] * 3
