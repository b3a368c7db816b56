"""Forecast runs: tables of ``run_id``, series, day ``d``, ``step`` and ``forecast``.

A run's *origin* is its last observed day, ``d - step``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, sequence

from shelfcast.columns import DAY_KEY, SERIES_KEY
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.keys import series_id
from shelfcast.operators.joins import (
    lookup_join,
    shuffle_join,
    repartition_by_row_count,
)
from shelfcast.operators.series import unpivot_reported_sales, unpivot_sales
from shelfcast.sources.scratch import materialize

RUN_COLUMNS = [*DAY_KEY, "run_id", "step", "forecast"]

_FORECAST_KEY = ["run_id", *DAY_KEY]


class ForecastRuns:
    """Deduplicated forecasts, with methods to join them to actual sales for evaluation."""

    def __init__(
        self, forecasts: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
    ) -> None:
        origin = (col("d") - col("step")).alias("origin")
        self.config = config
        self._rows = forecasts.select(*RUN_COLUMNS)
        self._n_rows = forecasts.count()
        self.forecasts = self._each_once(self._n_rows).select("*", origin)
        self.runs = materialize(forecasts.select("run_id", origin).distinct())
        # Safe to collect: distinct origins are bounded by the calendar, regardless of run count.
        self.origins = sorted(
            day for (day,) in self.runs.select("origin").distinct().collect()
        )

    @property
    def days(self) -> tuple[int, int]:
        """The first and last evaluation day across all runs."""
        origins = self.origins or [0]
        return origins[0] + 1, origins[-1] + self.config.horizon

    def matched_pairs(self, spans: DataFrame) -> DataFrame:
        """Join forecasts to actual ``sales``, keeping rows where both are non-null."""
        non_null_forecasts = self.forecasts.filter(col("forecast").isNotNull())
        return shuffle_join(non_null_forecasts, unpivot_reported_sales(spans), DAY_KEY)

    def all_pairs(self, spans: DataFrame) -> DataFrame:
        """Left-join each run's expected series-days to its forecasts; missing ones are null."""
        days = sequence(col("origin") + 1, col("origin") + self.config.horizon)
        run_days = self.runs.withColumn("d", explode(days))
        expected = lookup_join(
            unpivot_sales(spans), run_days, ["d"], spread_by="id", how="inner"
        )
        n_rows = max(expected.count(), self._n_rows)
        forecasts = self._each_once(n_rows).select(*_FORECAST_KEY, "forecast")
        return shuffle_join(
            repartition_by_row_count(expected, _FORECAST_KEY, n_rows),
            forecasts,
            _FORECAST_KEY,
            "left",
        )

    def _each_once(self, n_rows: int) -> DataFrame:
        return repartition_by_row_count(self._rows, _FORECAST_KEY, n_rows).distinct()


def pivot_forecasts_by_step(
    forecasts: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot forecasts to one row per run and series, with step columns ``f1``, ``f2``, etc."""
    step_columns = [
        expr(f"max(forecast) FILTER (WHERE step = {step}) AS f{step}")
        for step in range(1, config.horizon + 1)
    ]
    origin = F.max(col("d") - col("step")).alias("origin")
    return forecasts.groupBy("run_id", *SERIES_KEY).agg(
        series_id().alias("id"), origin, *step_columns
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the non-null forecast with the latest origin for each series and day.

    Ties are broken by the highest ``run_id``.
    """
    recency_window = Window.partitionBy(*DAY_KEY).orderBy("step", desc("run_id"))
    return (
        forecasts.filter(col("forecast").isNotNull())
        .withColumn("rank", row_number().over(recency_window))
        .filter(col("rank") == 1)
        .select(*RUN_COLUMNS)
    )
