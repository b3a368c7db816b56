"""Distributed training for models whose rows stay partitioned across the cluster.

Models are trained together, with each pass over the data adding one level to every tree, so the
number of passes depends only on the settings.
"""

from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.models import passes
from shelfcast.models.growth import Model
from shelfcast.models.matrix import TrainingMatrix, persist_blocks
from shelfcast.models.round_log import RoundLog
from shelfcast.sources.files import ManagedFolder

# Together with the leaf count, these bound the tree data held in memory and serialized per job.
MODELS_PER_PASS = 32
ROUNDS_PER_SAVE = 4
ROUNDS_PER_REPLAY = 16
# A pass may exceed MODELS_PER_PASS as long as its total leaf count stays within this limit.
LEAVES_PER_PASS = 2048
# Number of top tree levels to cache. Deeper levels are written to storage to truncate lineage.
CACHED_LEVELS = 4


def models_per_pass(models: Sequence[Model]) -> int:
    """Return how many of these models can be trained in the same pass."""
    max_leaves = max(
        (model.fit.settings.num_leaves for model in models), default=LEAVES_PER_PASS
    )
    return max(MODELS_PER_PASS, LEAVES_PER_PASS // max_leaves)


class ModelBatch:
    """A batch of models trained in shared passes over one training matrix."""

    def __init__(
        self, matrix: TrainingMatrix, models: Sequence[Model], round_log: RoundLog
    ) -> None:
        self._matrix = matrix
        self._models = models
        self._log = round_log
        self._spark = matrix.blocks.sparkSession
        self._blocks = matrix.blocks
        self._blocks_folder = None
        models_per_group: Counter[str] = Counter()
        self._progress = []
        for group, settings, *_ in (model.fit for model in models):
            self._progress.append(
                passes.TrainingState(group, models_per_group[group], [], settings.power)
            )
            models_per_group[group] += 1

    def fit(self) -> None:
        """Train the remaining rounds, periodically checkpointing them to the round log."""
        try:
            self._replay_saved_trees()
            while any(model.is_due() for model in self._models):
                self._store_scores()
                for _ in range(ROUNDS_PER_SAVE):
                    self._fit_round()
                self._save_recent_trees()
        finally:
            self._release_scores()

    def _replay_saved_trees(self) -> None:
        index_by_key = {
            model.fit.key: model_idx for model_idx, model in enumerate(self._models)
        }
        for first_round in range(
            0, max(model.next_round for model in self._models), ROUNDS_PER_REPLAY
        ):
            self._store_scores()
            round_filter = col("round_no").between(
                first_round, first_round + ROUNDS_PER_REPLAY - 1
            )
            saved_trees = (
                self._log.read(self._models)
                .filter(round_filter)
                .toArrow()
                .sort_by("round_no")
            )
            for key, nodes in zip(
                saved_trees["fit"].to_pylist(), saved_trees["nodes"], strict=True
            ):
                tree = self._models[index_by_key[key]].binned_tree(nodes)
                self._progress[index_by_key[key]].recent_trees.append(tree)

    def _fit_round(self) -> None:
        n_bins = self._matrix.bins
        active_models = {
            model_idx: model
            for model_idx, model in enumerate(self._models)
            if model.is_due()
        }
        trees = {
            model_idx: model.plant(model.next_round)
            for model_idx, model in active_models.items()
        }
        level_df, depth = None, 0
        with ExitStack() as exit_stack:
            while requests := {
                i: tree.request for i, tree in trees.items() if tree.can_grow()
            }:
                partial_histograms_df = passes.task_histograms(
                    self._blocks, n_bins, self._progress, requests
                )
                level_df = passes.next_level(
                    partial_histograms_df, level_df, n_bins, requests
                )
                level_df, depth = (
                    self._keep_level(level_df, depth, exit_stack),
                    depth + 1,
                )
                splits = passes.best_splits(level_df)
                for model_idx in requests:
                    trees[model_idx].split(splits[splits["model"] == model_idx])
        for model_idx, model in active_models.items():
            self._progress[model_idx].recent_trees.append(trees[model_idx].request.tree)
            model.next_round += 1

    def _keep_level(
        self, level_df: DataFrame, depth: int, exit_stack: ExitStack
    ) -> DataFrame:
        if depth < CACHED_LEVELS:
            exit_stack.callback(level_df.unpersist)
            return level_df.persist()
        folder = ManagedFolder(self._matrix.folder, "level")
        exit_stack.callback(folder.remove)
        path = (folder / "histograms").path
        level_df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(level_df.schema).parquet(path)

    def _save_recent_trees(self) -> None:
        tables = []
        for model_idx, error_sums in passes.staged_errors(
            self._blocks, self._progress
        ).groupby("model"):
            model, trees = (
                self._models[model_idx],
                self._progress[model_idx].recent_trees,
            )
            tables.append(
                model.tree_rows(model.next_round - len(trees), trees, error_sums)
            )
        last_rounds = {model.fit.key: model.next_round - 1 for model in self._models}
        self._log.add(
            self._spark.createDataFrame(pa.concat_tables(tables)), last_rounds
        )

    def _store_scores(self) -> None:
        """Apply recent trees to the persisted scores to truncate lineage and avoid recomputation."""
        if not any(state.recent_trees for state in self._progress):
            return
        folder = ManagedFolder(self._matrix.folder, "scores")
        scored_df = passes.update_scores(self._blocks, self._progress)
        blocks = persist_blocks(scored_df, folder / "blocks")
        self._release_scores()
        self._blocks, self._blocks_folder = blocks, folder
        if {state.group for state in self._progress} == self._matrix.n_rows.keys():
            self._matrix.adopt(blocks, folder)
            self._blocks_folder = None
        for state in self._progress:
            state.recent_trees.clear()

    def _release_scores(self) -> None:
        if self._blocks_folder is not None:
            self._blocks.unpersist()
            self._blocks_folder.remove()
