"""Tests that distributed training gives the same trees with shallow levels cached or on disk."""

from shelfcast.models import boosting, large_fits, passes
from shelfcast.models.settings import BoostingSettings
from tests.helpers import rows


def test_caches_only_shallow_tree_levels_without_changing_splits(spark, monkeypatch):
    column_exprs = [
        "'s' store_id",
        "'i' item_id",
        "int(id) d",
        "id % 7 a",
        "id DIV 9 + id % 7 sales",
    ]
    train_df = spark.range(400, numPartitions=2).selectExpr(*column_exprs)
    settings = BoostingSettings(rounds=1, max_depth=3, min_leaf_rows=5, feature_share=1)
    levels = []
    original_best_splits = passes.best_splits

    def best_splits_spy(level):
        levels.append((level, level.is_cached))
        return original_best_splits(level)

    def fit_and_get_splits(cached_levels: int) -> list[tuple]:
        monkeypatch.setattr(large_fits, "CACHED_LEVELS", cached_levels)
        nodes = boosting.fit_boosted(train_df, ["d", "a"], settings).selectExpr(
            "inline(nodes)"
        )
        return rows(nodes.filter("gain > 0"), "left", "feature", "threshold", "gain")

    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 0)
    monkeypatch.setattr(passes, "best_splits", best_splits_spy)
    assert fit_and_get_splits(2) == fit_and_get_splits(0)
    assert [was_cached for _, was_cached in levels] == [True] * 2 + [False] * 4
    assert not any(level.storageLevel.useMemory for level, _ in levels)
