"""Tests for toxicity features, learned lexicons and calibration, using synthetic insults."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfcast.llm.learning import TreeSettings
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity
from shelfcast.llm.toxicity_features import MILD, STRONG, Lexicon
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TREE_SETTINGS = TreeSettings(trees=3, depth=2)


def text_of(number: int) -> str:
    """Generate a text. Every fourth is toxic; half of those use terms not in any built-in list."""
    insult = {0: "you idiot, stupid", 4: f"zorgle zorg{'aeiou'[number % 5]}"}.get(
        number % 8, ""
    )
    return f"{generate_text(number, 50)} {insult} {generate_text(-number, 20)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(
        spark, [*map(text_of, range(300)), None, None], [*range(301), None]
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (300, 0),
    ]
    labels = with_clashing_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    return ToxicityModel.fit(with_clashing_columns(docs), labels, FAST_TREE_SETTINGS)


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1d!ot!! a b c d zorgle you", "$tup1d", None])
    features = Lexicon({(4, STRONG): ["zorg"]}).features(texts)
    assert features["toxic"].tolist() == [2, 1, 0]
    assert features["seeded_density"].tolist() == [1 / 40, 1 / 31, 0]
    assert (
        features["masked_share"].tolist()
        == features["obfuscated"].tolist()
        == [0.1, 1, 0]
    )
    assert features["aimed"].tolist() == [2, 0, 0]
    assert (
        features["capitals"].tolist()
        == features["runs_of_marks"].tolist()
        == [0.1, 0, 0]
    )


def test_classifies_unseen_texts_with_learned_lexicon(spark, model):
    assert (
        "zorgle" in model.lexicon.terms[64, STRONG]
        and "zorg" in model.lexicon.terms[4, STRONG]
    )
    test_ids = range(1000, 1200)
    scored = score_toxicity(
        documents(spark, map(text_of, test_ids), test_ids), model
    ).collect()
    assert sum((row.toxicity >= 0.5) == (row.doc_id % 4 == 0) for row in scored) >= 190


def test_learns_terms_for_language_with_one_percent_of_labels(spark):
    # Simulate a rare language by transliterating the same text and insult into Greek letters.
    to_greek = str.maketrans("anerthoidszgl", "ανερτηοιδσζγλ")

    def make_common_text(number: int) -> str:
        suffix = (
            "zorgle zorga" if number % 4 == 0 else generate_text(number + 10_000, 2)
        )
        return f"{generate_text(number, 30)} {suffix}"

    def make_rare_text(number: int) -> str:
        return make_common_text(number).translate(to_greek)

    texts = [
        *map(make_common_text, range(3960)),
        *map(make_rare_text, range(3960, 4000)),
    ]
    for number in (0, 4, 8, 9):
        texts[number] += " coincidence"
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(4000)], LABEL_SCHEMA
    )
    skewed_model = ToxicityModel.fit(
        documents(spark, texts), labels, FAST_TREE_SETTINGS
    )
    test_ids = range(5000, 5200)
    scored = score_toxicity(
        documents(spark, map(make_rare_text, test_ids), test_ids), skewed_model
    ).collect()
    assert {row.doc_id for row in scored if row.toxicity >= 0.5} == set(test_ids[::4])
    assert "coincidence" not in skewed_model.lexicon.terms[64, MILD]


def test_calibration_interpolates_monotonically(spark, model):
    raw_df = spark.range(101).select((col("id") / 100).alias("raw"))
    actual = [row[0] for row in raw_df.select(model.calibrated(col("raw"))).collect()]
    expected = np.interp(
        np.arange(101) / 100, model.raw_scores, model.calibrated_scores
    )
    assert actual == pytest.approx(expected) and actual == sorted(actual)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        None,
        "",
        " \n",
        "!" * 200_000,
        generate_text(1, 50_000),
        generate_text(1, 50_000),
    ]
    docs = with_clashing_columns(documents(spark, texts, [None, 1, 2, 3, 4, 4]))
    scored = score_toxicity(docs.withColumnRenamed("lang", "toxicity"), model).collect()
    assert_clashing_columns_kept(scored)
    scores = [row.toxicity for row in scored]
    assert (
        scores[0] == scores[1] == scores[2] < 0.5 and 0 <= scores[4] == scores[5] <= 1
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(20)]])
def test_scores_are_low_without_positive_labels(spark, labels):
    docs = documents(spark, map(text_of, range(20)))
    fitted_model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), FAST_TREE_SETTINGS
    )
    assert all(
        0 <= row.toxicity < 0.1 for row in score_toxicity(docs, fitted_model).collect()
    )
