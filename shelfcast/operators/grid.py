"""The feature grid: one row per series and modelled day, with all model features."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from shelfcast.columns import (
    CALENDAR_FEATURES,
    ID_COLUMNS,
    PRODUCT_CODES,
    PRODUCT_COLUMNS,
    SALES_ENCODINGS,
    SERIES_KEY,
    WEATHER_FEATURES,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.hints import without_codegen
from shelfcast.functions.statistics import total
from shelfcast.operators.calendar import build_calendar_features, get_week_numbers
from shelfcast.operators.encodings import (
    join_labels,
    compute_label_sales_stats,
    with_label_codes,
)
from shelfcast.operators.packed_rows import DayFeatures, PackedRows
from shelfcast.operators.prices import (
    compress_prices,
    join_packed_prices,
    unpack_prices,
)
from shelfcast.operators.release import (
    trim_sales_before_release,
    join_release,
    rebase_release,
)
from shelfcast.operators.sales_features import (
    lag_columns,
    explode_with_lookback,
    modelled_days,
    rolling_columns,
)
from shelfcast.operators.series import trim_sales_before_day, get_series_partition_count
from shelfcast.operators.splits import select_training_window
from shelfcast.operators.weather import (
    deduplicate_weather,
    join_weather,
    join_weather_days,
)
from shelfcast.sources.scratch import materialize


class FeatureGrid:
    """Builds slices of the feature grid from packed sales, calendar, price and weather data.

    Steps that require a shuffle run once, on first use, with one row per series. Each slice is
    then exploded into series-days in a single stage, with no further shuffle.
    """

    def __init__(
        self,
        sales: DataFrame,
        calendar: DataFrame,
        prices: DataFrame,
        weather: DataFrame,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        self.spark = sales.sparkSession
        self.config = config
        self._sales = sales
        self._calendar = calendar
        self._prices = prices
        self._weather = weather
        self._labelled: dict[int | None, DataFrame] = {}

    def stores(self) -> list[str]:
        """Return the sorted IDs of stores with at least one series, released or not."""
        return sorted(self._store_sizes)

    def n_series(self, stores: list[str] | None = None) -> int:
        """Count the series in ``stores`` (all stores by default), including unreleased series."""
        counts = self._store_sizes
        return sum(
            count
            for store, count in counts.items()
            if stores is None or store in stores
        )

    def encodings(self, cutoff: int | None = None) -> DataFrame:
        """Return each item's target encodings, computed from sales through ``cutoff``."""
        return (
            self._with_labels(cutoff)
            .select(*PRODUCT_COLUMNS, *SALES_ENCODINGS)
            .distinct()
        )

    def series_features(self) -> DataFrame:
        """Return the static features of each released series."""
        static_features = [*PRODUCT_CODES, "release", *SALES_ENCODINGS]
        return self._with_labels(None).select(*ID_COLUMNS, *static_features)

    def rows(
        self,
        first_day: int = 1,
        last_day: int | None = None,
        *,
        stores: list[str] | None = None,
        cutoff: int | None = None,
    ) -> DataFrame:
        """Return the ID columns, ``sales`` and features for the given day range and stores.

        Excludes history days whose lag and rolling features are not yet available, and any day
        with no weather row for its state. Label codes and target encodings are always computed
        across all stores. If ``cutoff`` is given, the target encodings exclude sales after it.
        """
        day_filter = col("d").between(first_day, last_day or self.config.end_day)
        series = self.packed_series(first_day, stores=stores, cutoff=cutoff)
        return expand_series(series, day_filter, self._join_days, self.config)

    def packed_rows(
        self,
        first_day: int = 1,
        last_day: int | None = None,
        *,
        stores: list[str] | None = None,
        cutoff: int | None = None,
    ) -> PackedRows:
        """Return ``rows`` packed by series, for jobs that only count or bin feature values."""
        config = self.config
        last_day = last_day or self.config.end_day
        series = self.packed_series(first_day, stores=stores, cutoff=cutoff)
        return PackedRows(
            with_modelled_days(series, first_day, last_day, config),
            self._state_days,
            config,
        )

    def training_rows(self, stores: list[str] | None = None) -> DataFrame:
        """Return the training rows, with ``is_valid`` flagging the trailing validation days."""
        grid = self.rows(self.config.train_start, self.config.last_day, stores=stores)
        return select_training_window(grid, self.config)

    def packed_training_rows(self, stores: list[str] | None = None) -> PackedRows:
        """Return the training rows packed by series."""
        config = self.config
        packed = self.packed_rows(config.train_start, config.last_day, stores=stores)
        return packed._replace(valid_after=config.last_day - config.valid_days)

    def horizon_rows(self) -> DataFrame:
        """Return the rows in the forecast horizon."""
        return self.rows(self.config.last_day + 1)

    def day_features(self) -> DataFrame:
        """Return ``week_no`` and the calendar and weather features for each state and day."""
        date_features = build_calendar_features(self._calendar).select(
            "d", *CALENDAR_FEATURES
        )
        return (
            deduplicate_weather(self._weather)
            .join(
                broadcast(get_week_numbers(self._calendar).select("d", "week_no")), "d"
            )
            .join(broadcast(date_features), "d")
        )

    def packed_series(
        self,
        first_day: int = 1,
        *,
        stores: list[str] | None = None,
        cutoff: int | None = None,
    ) -> DataFrame:
        """Return one row per released series, with its feature inputs for ``first_day`` onward."""
        series = trim_sales_before_day(
            self._with_labels(cutoff), first_day - self.config.warmup_days
        )
        if stores is not None:
            series = series.where(col("store_id").isin(stores))
        # Range partitioning limits the stores each task writes or fits, and splits large stores.
        n_partitions = get_series_partition_count(self.spark, self.n_series(stores))
        return series.repartitionByRange(
            n_partitions, *SERIES_KEY
        ).sortWithinPartitions(*SERIES_KEY)

    def _join_days(self, df: DataFrame) -> DataFrame:
        date_features = build_calendar_features(self._calendar).select(
            "d", struct(*CALENDAR_FEATURES).alias("date_features")
        )
        joined = unpack_prices(df, self._calendar).join(broadcast(date_features), "d")
        return join_weather(joined, self._weather)

    @cached_property
    def _store_sizes(self) -> dict[str, int]:
        return dict(self._sales.groupBy("store_id").count().collect())

    @cached_property
    def _state_days(self) -> dict[str, DayFeatures]:
        return collect_day_features_by_state(self.day_features())

    @cached_property
    def _all_series(self) -> DataFrame:
        compressed_prices = compress_prices(self._prices)
        series = join_release(self._sales, self._calendar, compressed_prices)
        return materialize(
            join_packed_prices(series, self._calendar, compressed_prices)
        )

    def _with_labels(self, cutoff: int | None) -> DataFrame:
        if cutoff not in self._labelled:
            released_series = trim_sales_before_release(self._all_series)
            label_stats = compute_label_sales_stats(
                released_series, self.config, cutoff
            )
            labels = materialize(with_label_codes(label_stats))
            self._labelled[cutoff] = join_labels(
                rebase_release(released_series), labels
            )
        return self._labelled[cutoff]


def expand_series(
    series: DataFrame,
    day_filter: Column,
    join_day_features: Callable[[DataFrame], DataFrame],
    config: ForecastConfig,
) -> DataFrame:
    """Explode packed series into feature rows for the modelled days matching ``day_filter``.

    ``join_day_features`` adds the weather columns and the ``price_features`` and ``date_features``
    structs. Whole-stage codegen fuses these steps into one Java method, which the JVM JIT-compiles
    slowly, or not at all, if it handles every column. Most columns therefore stay nested in
    structs until the final projection.
    """
    series_structs = {
        "identity": struct(*ID_COLUMNS),
        "series_features": struct(*PRODUCT_CODES, "release", *SALES_ENCODINGS),
    }
    series_days = explode_with_lookback(
        series.withColumns(series_structs), modelled_days(config), config
    ).where(day_filter)
    flattened = join_day_features(series_days).select(
        *(f"{name}.*" for name in (*series_structs, "price_features", "date_features")),
        "d",
        "sales",
        *lag_columns(config),
        *rolling_columns(config),
        *(without_codegen(name).alias(name) for name in WEATHER_FEATURES),
    )
    return flattened.select(*ID_COLUMNS, "sales", *config.features)


def with_modelled_days(
    series: DataFrame, first_day: int, last_day: int, config: ForecastConfig
) -> DataFrame:
    """Add ``days``: each packed series' modelled days from ``first_day`` through ``last_day``."""
    days = F.filter(modelled_days(config), lambda day: day.between(first_day, last_day))
    return series.withColumn("days", days)


def collect_day_features_by_state(day_features: DataFrame) -> dict[str, DayFeatures]:
    """Collect each state's daily features to the driver as NumPy arrays.

    The size per state is bounded by the calendar, regardless of sales volume.
    """
    pdf = day_features.toArrow().to_pandas().sort_values("d").set_index("state_id")
    return {
        state: {name: values.to_numpy(float) for name, values in state_pdf.items()}
        for state, state_pdf in pdf.groupby("state_id")
    }


def count_dropped_grid_rows(
    sales: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    weather: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count, per store, the series-days dropped by each grid-building step and those retained.

    Counts are computed per series, without exploding into daily rows.
    """
    series = trim_sales_before_day(
        join_release(sales, calendar, prices), col("release_d")
    )
    series = series.withColumn("days", modelled_days(config))
    series = join_weather_days(series, weather, 1, config.end_day)

    def sum_if_released(n_days: Column) -> Column:
        return total(when(col("release_d").isNotNull(), n_days))

    n_history_days = greatest(config.last_day + 1 - col("release_d"), lit(0))
    n_all = F.count("*") * config.end_day
    n_priced = F.count("release_week") * config.end_day
    n_released = sum_if_released(config.end_day + 1 - col("release_d"))
    n_warmup = sum_if_released(least(n_history_days, lit(config.warmup_days)))
    n_modelled = sum_if_released(size("days"))
    n_kept = sum_if_released(size(array_intersect("days", "weather_days")))
    return series.groupBy("store_id").agg(
        n_all.alias("n_all"),
        (n_all - n_priced).alias("n_never_priced"),
        (n_priced - n_released).alias("n_before_release"),
        n_warmup.alias("n_warmup"),
        (n_released - n_warmup - n_modelled).alias("n_null_sales"),
        (n_modelled - n_kept).alias("n_no_weather"),
        n_kept.alias("n_kept"),
    )
