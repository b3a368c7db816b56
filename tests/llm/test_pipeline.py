"""Tests for the five pipeline stages on the sample corpus with injected defects and edge cases."""

import shutil

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfcast.llm.documents import read_table
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def samples(test_data) -> str:
    return str(test_data / "sf0.001")


def test_each_stage_removes_only_its_targeted_cases(spark, samples, tmp_path):
    passage = "\n".join(generate_text(seed, 30) for seed in range(3))
    benchmark_text = read_table(spark, samples, "benchmark").first().text
    injected = {
        1001: f"{generate_text(10, 200)}\n{passage}",
        1002: f"{generate_text(11, 200)}\n{passage}",
        1003: generate_text(12, 300),
        1004: f"{generate_text(12, 300)} more",
        1005: f"{generate_text(13, 200)} {benchmark_text}",
        1006: generate_text(14, 100).upper().replace(" ", "!! "),
        1007: None,
        None: generate_text(15, 30_000),
    }
    injected_docs = documents(
        spark, [*injected.values(), injected[1003]], [*injected, 1003]
    )
    injected_docs = injected_docs.withColumns(
        {name: lit(None).cast("string") for name in ("lang", "source")}
    )
    docs = with_clashing_columns(
        read_table(spark, samples, "documents").union(injected_docs)
    )
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, samples).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(
            {row.doc_id: row.text for row in docs.collect() if row.doc_id in injected}
        )
    removed_ids = [
        before.keys() - after.keys()
        for before, after in zip([injected, *stage_outputs], stage_outputs)
    ]
    assert removed_ids[:4] == [{1006, 1007}, set(), {1004}, {1005}]
    assert stage_outputs[1][1001] == injected[1001] and stage_outputs[1][
        1002
    ] == generate_text(11, 200)
    assert_clashing_columns_kept(docs.collect())


def test_empty_corpus_produces_empty_output(spark, samples, tmp_path):
    for table in ("labels", "benchmark"):
        shutil.copy(f"{samples}/{table}.parquet", tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.collect() == [] and {"doc_id", "text", "epoch"} <= set(mixed.columns)
