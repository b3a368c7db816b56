"""Tests for the corpus queries against the sample tables."""

import re

import duckdb
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.documents import read_table
from shelfcast.llm.pseudonyms import restore
from tests.helpers import assert_tables_equal
from tests.llm.corpus import passes_luhn


@pytest.fixture(scope="module")
def samples(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "benchmark_contamination", "deduplicated_lines"]
)
def test_query_matches_reference_sql(spark, samples, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{samples}/{table}.parquet'")
    expected = pa.table(connection.sql(queries.load_reference_sql(name)))
    assert_tables_equal(getattr(queries, name)(spark, samples), expected)


def test_pseudonymization_changes_only_texts_with_pii_and_is_reversible(spark, samples):
    original_df = read_table(spark, samples, "documents").select("doc_id", "text")
    pseudonymized_df = queries.pseudonymized_texts(spark, samples)
    before = dict(original_df.collect())
    after = dict(pseudonymized_df.select("doc_id", "text").collect())
    for doc_id, text in before.items():
        has_card = any(map(passes_luhn, re.findall(r"\b\d{16}\b", text)))
        has_email_phone_or_ip = re.search(r"@|555-|(\d+\.){3}\d", text) is not None
        assert (after[doc_id] != text) == (has_card or has_email_phone_or_ip)
    restored_df = pseudonymized_df.select(
        "doc_id", restore("text", queries.SAMPLE_DATA_KEY)
    )
    assert dict(restored_df.collect()) == before != after


def test_toxicity_is_accurate_and_calibrated_on_held_out_labels(spark, test_data):
    sample_dir = str(test_data / "sf0.1")
    scores_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    held_out = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    # Low-quality sample documents keep their toxic label even when no toxic words remain.
    assert held_out.query("toxic == 1 and quality == 1")["predicted"].mean() > 0.95
    assert held_out.query("toxic == 0")["predicted"].mean() < 0.01
    assert ((held_out["score"] - held_out["toxic"]) ** 2).mean() < 0.01


def test_quality_predictions_match_labels(spark, samples):
    scores_df = queries.quality_scores(spark, samples).drop("quality")
    labelled = scores_df.join(read_table(spark, samples, "labels"), "doc_id").toPandas()
    assert (labelled["keep"] == labelled["quality"]).mean() > 0.99


def test_training_mix_matches_domain_weights(spark, samples):
    domain = queries.training_recipe().levels[0].value.alias("domain")
    mix_df = queries.training_mix(spark, samples)
    token_counts = dict(mix_df.groupBy(domain).sum("tokens_taken").collect())
    shares = {
        name: count / sum(token_counts.values()) for name, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=1e-4)
