"""Hyperparameters of the boosted models and the search space for tuning them."""

import json
import math
from dataclasses import asdict, dataclass, replace
from random import Random

from shelfcast.config import TWEEDIE_POWER


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of a boosted Tweedie model. The defaults are for a full run.

    Attributes:
        rounds: The number of boosting rounds; each fits a tree to the remaining error.
        learning_rate: The shrinkage factor applied to each tree's output.
        num_leaves: The maximum number of leaves per tree.
        max_depth: The maximum tree depth; by default, limited only by ``num_leaves``.
        min_leaf_rows: The minimum number of training rows per leaf.
        bins: The number of histogram bins per feature.
        feature_share: The fraction of features sampled for each tree.
        row_share: The fraction of rows sampled for each tree.
        redraw_every: The number of rounds after which rows are resampled.
        seed: The random seed for row and feature sampling.
        power: The Tweedie variance power, between Poisson at 1 and gamma at 2.
        start_from_mean: Whether to initialize the forecast to mean sales instead of 1.
    """

    rounds: int = 1400
    learning_rate: float = 0.03
    num_leaves: int = 2530
    max_depth: int | None = None
    min_leaf_rows: int = 4095
    bins: int = 100
    feature_share: float = 0.6
    row_share: float = 0.9
    redraw_every: int = 4
    seed: int = 23
    power: float = TWEEDIE_POWER
    start_from_mean: bool = False

    def __post_init__(self) -> None:
        checks = {
            "rounds": self.rounds >= 1,
            "learning_rate": 0 < self.learning_rate <= 1,
            "num_leaves": self.num_leaves >= 2,
            "max_depth": self.max_depth is None or self.max_depth >= 1,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "bins": 2 <= self.bins <= 255,
            "feature_share": 0 < self.feature_share <= 1,
            "row_share": 0 < self.row_share <= 1,
            "redraw_every": self.redraw_every >= 1,
            "power": 1 < self.power < 2,
        }
        invalid = [
            f"{name}={getattr(self, name)}"
            for name, is_valid in checks.items()
            if not is_valid
        ]
        if invalid:
            raise ValueError(f"boosting settings out of range: {', '.join(invalid)}")

    def to_json(self) -> str:
        """Serialize to JSON with sorted keys, so equal settings produce identical strings."""
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "BoostingSettings":
        """Parse settings from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text))


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter ranges for random search, each sampled independently.

    ``rounds_factor`` scales the number of rounds in every trial, and ``base`` supplies the settings
    that are not tuned.
    """

    trials: int = 20
    seed: int = 23
    learning_rate: tuple[float, float] = (0.001, 0.1)
    num_leaves: tuple[int, int] = (500, 4000)
    min_leaf_rows: tuple[int, int] = (500, 4000)
    feature_share: tuple[float, float] = (0.4, 1.0)
    row_share: tuple[float, float] = (0.4, 1.0)
    redraw_every: tuple[int, int] = (1, 7)
    rounds: tuple[int, int] = (100, 3000)
    rounds_factor: float = 1.0
    base: BoostingSettings = BoostingSettings()

    def candidates(self) -> list[BoostingSettings]:
        """Sample settings for each trial. Increasing ``trials`` leaves earlier trials unchanged."""
        rng = Random(self.seed)
        return [
            replace(
                self.base,
                learning_rate=rng.uniform(*self.learning_rate),
                num_leaves=rng.randint(*self.num_leaves),
                min_leaf_rows=rng.randint(*self.min_leaf_rows),
                feature_share=rng.uniform(*self.feature_share),
                row_share=rng.uniform(*self.row_share),
                redraw_every=rng.randint(*self.redraw_every),
                rounds=math.ceil(rng.randint(*self.rounds) * self.rounds_factor),
            )
            for _ in range(self.trials)
        ]


DEFAULT_BOOSTING_SETTINGS = BoostingSettings()
DEFAULT_SEARCH_SPACE = SearchSpace()
