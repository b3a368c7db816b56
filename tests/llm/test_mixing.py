"""Tests for hierarchical token budget allocation and the sampling that fills each budget."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64

from shelfcast.llm.mixing import Level, Recipe, compute_leaf_budgets, mix_sources
from tests.helpers import rows
from tests.llm.corpus import assert_clashing_columns_kept, with_clashing_columns

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEVELS = [
    Level("domain", {"web": 1, "books": 1}, default=0),
    Level("lang", {"en": 3, ("books", "en"): 1}),
    Level("source"),
]
GROUP_SIZES = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 20,
    ("web", "fr", "a"): 1000,
    ("books", "en", "c"): 300,
    ("books", "fr", "c"): 40,
    ("spam", "en", "a"): 1000,
}


@pytest.mark.parametrize(
    ("total", "wanted"),
    [
        (80, [15, 15, 10, 20, 20, 0]),
        (400, [130, 20, 50, 160, 40, 0]),
        (1140, [580, 20, 200, 300, 40, 0]),
        (9000, [1000, 20, 1000, 300, 40, 0]),
    ],
    ids=["no shortage", "siblings make up", "ancestors make up", "all used"],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, total, wanted
):
    docs = spark.createDataFrame(
        [(0, "w " * size, *leaf) for leaf, size in GROUP_SIZES.items()], SCHEMA
    )
    budgets = compute_leaf_budgets(docs, Recipe(LEVELS, total, max_epochs=1)).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(GROUP_SIZES, wanted)
    )


def test_budget_is_allocated_exactly_across_many_siblings(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'w' AS text", "id AS source")
    recipe = Recipe(
        [Level("source")], 440_007, 1, tokens=F.pow(10, col("doc_id") % 3) * 2
    )
    budget_counts = Counter(rows(compute_leaf_budgets(docs, recipe), "budget"))
    assert budget_counts == {(2,): 20_000, (10,): 39_993, (11,): 7}


def test_each_leaf_fills_its_budget_in_epoch_and_seeded_hash_order(spark):
    rng = random.Random(0)
    leaves = rng.choices(list(GROUP_SIZES), list(GROUP_SIZES.values()), k=9000)
    docs = spark.createDataFrame(
        [(n, "w " * rng.randint(1, 30), *leaf) for n, leaf in enumerate(leaves)], SCHEMA
    )
    recipe = Recipe(LEVELS, 70_001, max_epochs=3, seed=7)
    remaining_budget = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, recipe).collect()
    }
    assert sum(remaining_budget.values()) == 70_001

    sort_key = xxhash64(lit(7), "epoch", xxhash64("doc_id", "text"))
    expected = []
    for row in (
        docs.withColumn("epoch", explode(lit([0, 1, 2])))
        .sort("epoch", sort_key)
        .collect()
    ):
        if tokens_taken := min(
            len(row.text.split()), remaining_budget[leaves[row.doc_id]]
        ):
            remaining_budget[leaves[row.doc_id]] -= tokens_taken
            expected.append((row.doc_id, row.epoch, tokens_taken))
    mixed = mix_sources(docs.repartition(5), recipe)
    assert rows(mixed, "doc_id", "epoch", "tokens_taken") == sorted(expected)


def test_edge_case_rows_and_clashing_columns(spark):
    edge_cases = [
        (None, "w " * 100_000, None, None, None),
        *[(1, "a b c d", "web", "en", "a")] * 2,
        (2, None, "web", "en", "a"),
        (3, "", "books", "en", "a"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(edge_cases, SCHEMA)).withColumn(
        "epoch", lit("x")
    )
    mixed = mix_sources(docs, Recipe([Level("domain"), Level("source")], 24)).collect()
    assert_clashing_columns_kept(mixed)
    row_counts = Counter((row.doc_id, row.epoch, row.tokens_taken) for row in mixed)
    assert row_counts == {(None, 0, 12): 1, (1, 0, 4): 2, (1, 1, 2): 2}
    assert mix_sources(docs.limit(0), Recipe(LEVELS)).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        Level("lang", {"en": -1})
