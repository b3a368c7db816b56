"""Tests for the boosted and linear learners, using synthetic counts with known effects."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, greatest, length, lit, log2, size

from shelfcast.columns import DAY_KEY
from shelfcast.models import boosting, large_fits, passes, scoring, small_fits
from shelfcast.models.boosting import boost, fit_boosted
from shelfcast.models.growth import FitSpec
from shelfcast.models.matrix import TrainingMatrix
from shelfcast.models.round_log import RoundLog
from shelfcast.models.settings import DEFAULT_SEARCH_SPACE, BoostingSettings
from tests.helpers import (
    SimulatedCrash,
    deviance,
    rows,
    session_settings,
    fail_on_nth_call,
)

FEATURES = ["level", "weekend", "price", "noise"]
SMALL_SETTINGS = BoostingSettings(
    rounds=4, learning_rate=0.7, num_leaves=4, min_leaf_rows=20, redraw_every=2
)
ALL_FEATURES_SETTINGS = replace(SMALL_SETTINGS, rounds=6, num_leaves=7, feature_share=1)


@pytest.fixture(scope="module")
def counts() -> pd.DataFrame:
    """Generate daily sales with known effects.

    Weekends double sales in one store and halve them in the other. A missing price reduces
    sales by 90%.
    """
    rng = np.random.default_rng(1)
    keys = [["up", "down"], list("abcdef"), range(1, 301)]
    pdf = pd.MultiIndex.from_product(keys, names=DAY_KEY).to_frame(index=False)
    pdf["level"] = pdf["item_id"].map(
        dict(zip("abcdef", [0.5, 1, 2, 4, 8, 32], strict=True))
    )
    pdf["weekend"] = (pdf["d"] % 7 < 2).astype(int)
    pdf["price"] = rng.choice([-1, 2, 3, np.nan], len(pdf))
    pdf["noise"] = rng.integers(0, 50, len(pdf))
    weekend_effect = np.where(pdf["store_id"] == "up", 2, 0.5) ** pdf["weekend"]
    pdf["mean"] = pdf["level"] * weekend_effect * np.where(pdf["price"].isna(), 0.1, 1)
    return pdf.assign(sales=rng.poisson(pdf["mean"]), is_valid=pdf["d"] > 220)


@pytest.fixture(scope="module")
def table(spark, counts):
    return spark.createDataFrame(pa.table(counts))


@pytest.fixture(scope="module")
def trees(table):
    return fit_boosted(table.where("d <= 250"), FEATURES, ALL_FEATURES_SETTINGS)


@pytest.fixture(scope="module")
def small_forecasts(table) -> np.ndarray:
    return forecasts(table, fit_boosted(table, FEATURES, SMALL_SETTINGS))[
        "forecast"
    ].to_numpy()


@pytest.fixture
def spread(monkeypatch) -> None:
    """Force distributed training by setting the single-task row limit to zero."""
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 0)


@pytest.fixture(params=["in one task", "spread"])
def either_plan(request) -> None:
    if request.param == "spread":
        request.getfixturevalue("spread")


def forecasts(table, trees) -> pd.DataFrame:
    scored = scoring.predict(table, trees, FEATURES, table.columns)
    return scored.toArrow().to_pandas().sort_values(DAY_KEY)


def fit_reference_tree(pdf: pd.DataFrame, forecast: pd.Series, depth: int) -> pd.Series:
    """Fit a tree by exhaustive split search on unbinned rows and return each row's multiplier."""

    def compute_sums(leaf: pd.DataFrame) -> tuple[float, float]:
        leaf_forecast = forecast[leaf.index]
        return (leaf["sales"] * leaf_forecast**-0.1).sum() + 1, (
            leaf_forecast**0.9
        ).sum() + 1

    def compute_loss(leaves: list[pd.DataFrame]) -> float:
        return sum(
            observed**0.9 * predicted**0.1 - 1
            for observed, predicted in map(compute_sums, leaves)
        )

    candidate_splits = [[pdf]]
    for feature in FEATURES if depth else []:
        for threshold in pdf[feature].dropna().unique():
            for right_mask in (pdf[feature] >= threshold, ~(pdf[feature] < threshold)):
                if (
                    min(right_mask.sum(), (~right_mask).sum())
                    >= SMALL_SETTINGS.min_leaf_rows
                ):
                    candidate_splits.append([pdf[~right_mask], pdf[right_mask]])
    best_split = min(candidate_splits, key=compute_loss)
    if len(best_split) == 1:
        return pd.Series(np.divide(*compute_sums(pdf)), pdf.index)
    return pd.concat(
        [fit_reference_tree(child, forecast, depth - 1) for child in best_split]
    )


def test_distributed_fit_matches_exhaustive_search(table, either_plan):
    settings = replace(
        SMALL_SETTINGS, rounds=2, max_depth=2, feature_share=1, row_share=1
    )
    scored = forecasts(table, fit_boosted(table.repartition(6), FEATURES, settings))
    for _, store_pdf in scored.groupby("store_id"):
        expected = pd.Series(1.0, store_pdf.index)
        for _ in range(settings.rounds):
            expected *= (
                fit_reference_tree(store_pdf, expected, depth=2)
                ** settings.learning_rate
            )
        np.testing.assert_allclose(store_pdf["forecast"], expected, rtol=1e-9)


def test_held_out_forecasts_are_close_to_true_means(table, trees):
    held_out = forecasts(table.where("d > 250"), trees)
    oracle_deviance = deviance(held_out["sales"], held_out["mean"])
    assert deviance(held_out["sales"], held_out["forecast"]) < 1.15 * oracle_deviance


def test_recorded_metrics_match_stored_tree_predictions(table, trees):
    scored = forecasts(table.where("d <= 250"), trees.where("round_no <= 2"))
    for row in trees.where("round_no = 2").collect():
        store_pdf = scored[scored["store_id"] == row["group"]]
        residuals = (store_pdf["sales"] - store_pdf["forecast"])[store_pdf["is_valid"]]
        assert row["train_deviance"] == pytest.approx(
            deviance(store_pdf["sales"], store_pdf["forecast"])
        )
        assert row["valid_rmse"] == pytest.approx((residuals**2).mean() ** 0.5)


def test_trees_respect_num_leaves(trees):
    assert (
        trees.agg(F.max(size("nodes"))).first()[0]
        == 2 * ALL_FEATURES_SETTINGS.num_leaves - 1
    )


def test_feature_importance_ranks_signal_above_noise(trees):
    ranked_df = scoring.feature_importance(trees, FEATURES).where(
        "importance_rank IN (1, 4)"
    )
    assert set(rows(ranked_df, "importance_rank", "feature")) == {
        (1, "level"),
        (4, "noise"),
    }


def test_forecasts_are_independent_of_partitioning_batching_and_sharding(
    spark, table, small_forecasts, either_plan, monkeypatch
):
    monkeypatch.setattr(scoring, "ROWS_IN_MEMORY", 500)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        scored = forecasts(
            table, fit_boosted(table.repartition(3), FEATURES, SMALL_SETTINGS)
        )
    np.testing.assert_allclose(scored["forecast"], small_forecasts, rtol=1e-9)


def test_model_is_unaffected_by_other_trials_and_score_checkpoints(
    table, small_forecasts, spread, monkeypatch
):
    monkeypatch.setattr(large_fits, "ROUNDS_PER_SAVE", 1)
    trial_settings = replace(SMALL_SETTINGS, rounds=2, seed=1)
    with TrainingMatrix(table, FEATURES, SMALL_SETTINGS.bins) as matrix:
        trees = boost(
            matrix,
            [
                FitSpec("up", trial_settings, 1),
                FitSpec("down", SMALL_SETTINGS),
                FitSpec("up", SMALL_SETTINGS),
            ],
        )
    assert not matrix.folder.is_folder()
    assert rows(trees.where("trial_id = 1"), "round_no") == [(0,), (1,), (2,)]
    scored = forecasts(table, trees)
    np.testing.assert_allclose(scored["forecast"], small_forecasts, rtol=1e-9)


def test_model_is_unaffected_by_cache_eviction_during_training(
    spark, table, small_forecasts, spread, monkeypatch
):
    original_best_splits = passes.best_splits

    def find_splits_and_clear_cache(*args):
        splits = original_best_splits(*args)
        spark.catalog.clearCache()
        return splits

    monkeypatch.setattr(passes, "best_splits", find_splits_and_clear_cache)
    monkeypatch.setattr(large_fits, "ROUNDS_PER_SAVE", 2)
    scored = forecasts(table, fit_boosted(table, FEATURES, SMALL_SETTINGS))
    np.testing.assert_allclose(scored["forecast"], small_forecasts, rtol=1e-9)


def test_interrupted_fit_resumes_from_checkpoint(
    spark, table, small_forecasts, either_plan, tmp_path, monkeypatch
):
    for module in (small_fits, large_fits):
        monkeypatch.setattr(module, "ROUNDS_PER_SAVE", 3)
    specs = [FitSpec("up", SMALL_SETTINGS), FitSpec("down", SMALL_SETTINGS)]
    log = RoundLog(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, log, "add", 2)
    with pytest.raises(SimulatedCrash), TrainingMatrix(
        table, FEATURES, SMALL_SETTINGS.bins
    ) as matrix:
        boost(matrix, specs, log)
    assert list(log.last_rounds().values()) == [2, 2]

    checkpoint_files = {file.name for file in tmp_path.rglob("*.parquet")}
    with TrainingMatrix(table.repartition(3), FEATURES, SMALL_SETTINGS.bins) as matrix:
        trees = boost(matrix, specs, RoundLog(spark, str(tmp_path)))
    assert checkpoint_files < {path.rpartition("/")[2] for path in trees.inputFiles()}
    assert trees.count() == 2 * (SMALL_SETTINGS.rounds + 1)
    np.testing.assert_allclose(
        forecasts(table, trees)["forecast"], small_forecasts, rtol=1e-9
    )


def test_tasks_emit_non_empty_bins_for_one_child_and_driver_collects_one_split_per_leaf(
    table, spread, monkeypatch
):
    histograms, collected_splits = [], []
    original_next_level = passes.next_level
    original_best_splits = passes.best_splits

    def spy_next_level(histograms_df, *args):
        histograms.append(histograms_df.collect())
        return original_next_level(histograms_df, *args)

    def spy_best_splits(level):
        collected_splits.append(original_best_splits(level))
        return collected_splits[-1]

    monkeypatch.setattr(passes, "next_level", spy_next_level)
    monkeypatch.setattr(passes, "best_splits", spy_best_splits)
    settings = replace(
        SMALL_SETTINGS, rounds=1, max_depth=2, feature_share=1, row_share=1
    )
    fit_boosted(table.where("store_id = 'up'"), FEATURES, settings)
    assert [sorted(splits["node"]) for splits in collected_splits] == [[0], [1, 2]]
    root_counts, child_counts = (
        [count for row in level for count in row["sums"][::3]] for level in histograms
    )
    assert min(root_counts + child_counts) > 0 and 2 * sum(child_counts) <= sum(
        root_counts
    ) == 1800 * len(FEATURES)


def test_unbalanced_tree_can_reach_num_leaves(table):
    skewed_df = table.withColumn(
        "sales", F.pow(10, log2(greatest("level", lit(1))) + 1)
    )
    settings = replace(SMALL_SETTINGS, rounds=1, feature_share=1, row_share=1)
    trees = fit_boosted(skewed_df, ["level"], settings).where("round_no = 1")
    assert set(rows(trees.select(size("nodes"), array_max("nodes.depth")))) == {(7, 3)}


def test_closely_spaced_values_use_all_bins(table):
    df = table.withColumn("close", 1000 + col("d") / 1024)
    with TrainingMatrix(df, ["close"], 100) as matrix:
        bin_starts = matrix.bin_starts["up"][0]
    np.testing.assert_array_equal(bin_starts[1:], 1000 + np.arange(4, 301, 3) / 1024)


def test_high_cardinality_feature_gets_equal_frequency_bins(table):
    df = table.withColumn("cube", F.pow(col("d") - 100, 3))
    with TrainingMatrix(df, ["cube"], 10) as matrix:
        bin_starts = matrix.bin_starts["up"][0]
    bin_counts = np.bincount(
        np.searchsorted(bin_starts, (np.arange(1, 301) - 100) ** 3, side="right")
    )
    np.testing.assert_allclose(bin_counts[1:], 30, atol=1)


def test_single_row_and_zero_sales_stores_get_positive_forecasts_but_unknown_do_not(
    table,
):
    zero_sales_df = table.where("store_id = 'up'").withColumn("sales", lit(0))
    single_row_df = table.where("store_id = 'down' AND item_id = 'f' AND d = 1")
    trees = fit_boosted(
        zero_sales_df.union(single_row_df),
        FEATURES,
        replace(SMALL_SETTINGS, rounds=2, row_share=0.01),
    )
    scored = forecasts(
        table.union(single_row_df.withColumn("store_id", lit("new"))), trees
    )
    assert list(scored.loc[~(scored["forecast"] > 0), "store_id"]) == ["new"]
    assert (scored.loc[scored["store_id"] == "up", "forecast"] < 0.5).all()


def test_null_unseen_in_training_uses_mean_instead_of_majority_branch(table):
    settings = replace(
        SMALL_SETTINGS, rounds=1, learning_rate=1, feature_share=1, row_share=1
    )
    trees = fit_boosted(table, FEATURES, settings)
    scored = forecasts(table.withColumn("level", lit(None).cast("double")), trees)
    store_mean = scored.groupby("store_id")["sales"].transform("mean")
    np.testing.assert_allclose(scored["forecast"], store_mean, rtol=0.01)


def test_matrix_stores_only_compressed_binned_rows(spark):
    n_rows = 20_000
    lags = {f"lag_{n}": F.hash(col("d") - n) for n in range(40)}
    df = spark.range(n_rows).selectExpr(
        "'s' store_id", "'i' item_id", "id d", "id % 3 sales"
    )
    with TrainingMatrix(df.withColumns(lags), list(lags), 100) as matrix:
        cached_bytes = matrix.blocks.agg(F.sum(length("matrix"))).first()[0]
        files = Path(matrix.folder.path.removeprefix("file:")).rglob("*.parquet")
        disk_bytes = sum(file.stat().st_size for file in files)
    assert 0 < cached_bytes < disk_bytes < n_rows * len(lags) / 2


def test_score_checkpoint_replaces_matrix_rows_and_refit_starts_from_scratch(
    table, spread, monkeypatch
):
    monkeypatch.setattr(large_fits, "ROUNDS_PER_SAVE", 2)
    specs = [FitSpec("up", replace(SMALL_SETTINGS, rounds=2, max_depth=1))]
    with TrainingMatrix(
        table.where("store_id = 'up'"), FEATURES, SMALL_SETTINGS.bins
    ) as matrix:
        first_run, second_run = (
            rows(boost(matrix, specs), "round_no", "train_deviance") for _ in range(2)
        )
        remaining_dirs = Path(matrix.folder.path.removeprefix("file:")).iterdir()
        assert [path.name.partition("-")[0] for path in remaining_dirs] == ["scores"]
    np.testing.assert_allclose(second_run, first_run, rtol=1e-9)


def test_models_with_small_trees_share_histogram_passes(table, spread, monkeypatch):
    stump_settings = replace(SMALL_SETTINGS, rounds=1, max_depth=1, num_leaves=16)
    specs = [
        FitSpec("up", stump_settings, trial_id)
        for trial_id in range(large_fits.MODELS_PER_PASS + 1)
    ]
    fail_on_nth_call(monkeypatch, passes, "task_histograms", 2)
    with TrainingMatrix(table, FEATURES, SMALL_SETTINGS.bins) as matrix:
        deviances = rows(boost(matrix, specs).where("round_no = 1"), "train_deviance")
    np.testing.assert_allclose(deviances, deviances[:1] * len(specs), rtol=1e-9)


def test_empty_input_produces_no_trees(table):
    assert fit_boosted(table.where("d < 0"), FEATURES, SMALL_SETTINGS).isEmpty()


def test_search_candidates_are_deterministic_and_within_bounds():
    candidates = DEFAULT_SEARCH_SPACE.candidates()
    assert len(set(candidates)) == 20
    assert replace(DEFAULT_SEARCH_SPACE, trials=3).candidates() == candidates[:3]
    for name in ("learning_rate", "num_leaves", "min_leaf_rows", "row_share", "rounds"):
        low, high = getattr(DEFAULT_SEARCH_SPACE, name)
        assert all(low <= getattr(candidate, name) <= high for candidate in candidates)
    assert any(
        candidate.num_leaves != candidate.min_leaf_rows for candidate in candidates
    )


def test_settings_are_validated_and_round_trip_through_json():
    assert BoostingSettings.from_json(SMALL_SETTINGS.to_json()) == SMALL_SETTINGS
    with pytest.raises(ValueError, match="bins=256, power=2"):
        BoostingSettings(bins=256, power=2)
