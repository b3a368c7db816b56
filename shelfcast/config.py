"""Forecast configuration: day ranges, horizon and feature lookbacks."""

import json
from dataclasses import asdict, dataclass

from shelfcast import columns

TWEEDIE_POWER = 1.1


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for the training period, forecast horizon and feature lookbacks.

    Days are numbered from 1. Every lookback must be at least as long as the horizon, so features
    for future days use only observed sales and forecasting is never recursive.

    Attributes:
        last_day: Last day with observed sales.
        horizon: Number of days to forecast after ``last_day``.
        train_start: First day of the training period.
        valid_days: Number of trailing training days used to report the in-sample error.
        holdout_cutoff: Last training day during tuning and evaluation.
        holdout_end: Last day of the holdout evaluation period.
        lags: Offsets of the lag features, in days.
        windows: Window sizes for the rolling means and standard deviations, in days.
        shift: Number of days between the end of a row's rolling windows and the row's day.
    """

    last_day: int = 1941
    horizon: int = 28
    train_start: int = 710
    valid_days: int = 28
    holdout_cutoff: int = 1550
    holdout_end: int = 1579
    lags: tuple[int, ...] = tuple(range(28, 43))
    windows: tuple[int, ...] = (7, 14, 30, 60)
    shift: int = 28

    def __post_init__(self) -> None:
        if not self.lags or not self.windows:
            raise ValueError("at least one lag and one rolling window are needed")
        if min(self.windows) < 2:
            raise ValueError("a rolling window needs at least two days")
        if self.horizon < 0:
            raise ValueError("the horizon cannot be negative")
        if self.shortest_look_back < max(self.horizon, 1):
            raise ValueError(
                f"features look back {self.shortest_look_back} days, "
                f"which does not reach known sales over a horizon of {self.horizon}"
            )

    def to_json(self, *fields: str) -> str:
        """Serialize the given fields (all by default) to deterministic JSON."""
        return json.dumps(
            {k: v for k, v in asdict(self).items() if k in fields or not fields}
        )

    @property
    def end_day(self) -> int:
        """The last day of the horizon."""
        return self.last_day + self.horizon

    @property
    def look_backs(self) -> list[int]:
        """All day offsets used by the lag and rolling features, in ascending order."""
        return sorted({*self.lags, *range(self.shift, self.shift + max(self.windows))})

    @property
    def shortest_look_back(self) -> int:
        """The minimum number of days before a sale affects a lag or rolling feature."""
        return self.look_backs[0]

    @property
    def warmup_days(self) -> int:
        """The number of days of sales history a series needs to populate all its features."""
        return self.look_backs[-1]

    @property
    def sales_features(self) -> list[str]:
        """The names of the lag and rolling features."""
        rolling = [
            f"rolling_{stat}_{days}"
            for days in self.windows
            for stat in ("mean", "std")
        ]
        return [*(f"lag_{days}" for days in self.lags), *rolling]

    @property
    def features(self) -> list[str]:
        """All feature names, in model input order."""
        return [
            *columns.PRODUCT_CODES,
            "d",
            "release",
            *columns.PRICE_FEATURES,
            *columns.CALENDAR_FEATURES,
            *columns.SALES_ENCODINGS,
            *self.sales_features,
            *columns.WEATHER_FEATURES,
        ]

    @property
    def feature_groups(self) -> dict[str, list[str]]:
        """Feature names grouped by source."""
        return {
            "identity": [*columns.PRODUCT_CODES, "release"],
            "price": columns.PRICE_FEATURES,
            "calendar": ["d", *columns.CALENDAR_FEATURES],
            "encodings": columns.SALES_ENCODINGS,
            "history": self.sales_features,
            "weather": columns.WEATHER_FEATURES,
        }


DEFAULT_CONFIG = ForecastConfig()
