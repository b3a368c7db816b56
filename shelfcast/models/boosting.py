"""Boosted regression trees with Tweedie loss, which Spark's built-in gradient boosting lacks."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from shelfcast.models.growth import FitSpec, Model
from shelfcast.models.large_fits import ModelBatch, models_per_pass
from shelfcast.models.matrix import TrainingMatrix
from shelfcast.models.round_log import RoundLog
from shelfcast.models.settings import BoostingSettings
from shelfcast.models.small_fits import fit_in_tasks
from shelfcast.operators.packed_rows import PackedRows
from shelfcast.sources.scratch import create_scratch_folder

# Models with at most this many rows (about 80 MB) are trained in a single task; for larger ones the
# rows stay distributed. This only affects the execution plan, not the resulting trees.
MAX_ROWS_PER_TASK = 1_000_000


def fit_boosted(
    rows: DataFrame | PackedRows,
    features: Sequence[str],
    settings: BoostingSettings,
    group: str = "store_id",
) -> DataFrame:
    """Train one ``sales`` model per group with shared settings and return the trees."""
    with TrainingMatrix(rows, features, settings.bins, group) as matrix:
        return boost(matrix, [FitSpec(name, settings) for name in matrix.n_rows])


def boost(
    matrix: TrainingMatrix,
    specs: Sequence[FitSpec],
    round_log: RoundLog | None = None,
    until_round: int | None = None,
) -> DataFrame:
    """Train the models in ``specs``; return one row per model and round with its tree and metrics.

    Completed rounds are checkpointed to ``round_log`` during training, and rounds that are already
    in the log are skipped. If ``until_round`` is set, training stops after that round.
    """
    if any(spec.settings.bins != matrix.bins for spec in specs):
        raise ValueError(
            "models that are fitted together must use the same number of bins"
        )
    spark = matrix.blocks.sparkSession
    round_log = round_log or RoundLog(spark, create_scratch_folder(spark, "trees").path)
    last_saved_rounds = round_log.last_rounds()
    models = []
    for spec in specs:
        rounds = spec.settings.rounds
        last_round = rounds if until_round is None else min(rounds, until_round)
        models.append(
            Model(spec, matrix, last_saved_rounds.get(spec.key, -1) + 1, last_round)
        )

    fit_in_tasks(
        matrix,
        [model for model in models if model.n_rows <= MAX_ROWS_PER_TASK],
        round_log,
    )
    large_models = [model for model in models if model.is_due()]
    for batch in batched(large_models, models_per_pass(large_models)):
        ModelBatch(matrix, batch, round_log).fit()
    return round_log.read(models).drop("fit")
