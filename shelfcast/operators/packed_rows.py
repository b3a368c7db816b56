"""Packed representation of the feature grid, with one DataFrame row per series.

Most features are constant per series, week or day, and the rest are derived from one sales array.
Jobs that only count or bin feature values can process each shared value once, without
materializing all 65 columns for every series-day.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from shelfcast.columns import PRICE_FEATURES, PRODUCT_CODES, SALES_ENCODINGS, SERIES_KEY
from shelfcast.config import ForecastConfig
from shelfcast.operators.sales_features import plan_window_splits

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate series-days unpacked per chunk, and chunks merged per batch of value counts.
DAYS_PER_CHUNK = 50_000
CHUNKS_PER_COUNT = 64

_SERIES_FEATURES = [*PRODUCT_CODES, "release", *SALES_ENCODINGS]

# Daily columns for one state: ``d``, ``week_no``, and the calendar and weather features.
DayFeatures = Mapping[str, np.ndarray]
# Values in ascending order, and the row count of each.
ValueCounts = tuple[np.ndarray, np.ndarray]


class EncodedColumn(NamedTuple):
    """A dictionary-encoded column: ``values`` (NaN for null) and each row's index into them."""

    values: np.ndarray
    codes: np.ndarray

    def by_row(self) -> np.ndarray:
        """Decode the column to one value per row."""
        return self.values.take(self.codes)


class Chunk(NamedTuple):
    """A batch of rows sharing a ``key``, with their features, ``sales`` and ``series`` hash."""

    key: tuple
    columns: dict[str, EncodedColumn]


class PackedRows(NamedTuple):
    """Grid rows as packed ``series`` with a ``days`` array, plus each state's daily features.

    If ``valid_after`` is set, the days after it form the validation set. ``is_stored`` indicates
    that the series are read directly from files and are therefore cheap to rescan.
    """

    series: DataFrame
    state_days: Mapping[str, DayFeatures]
    config: ForecastConfig
    valid_after: int | None = None
    is_stored: bool = False

    def with_column(self, name: str, value: Column) -> "PackedRows":
        """Add a column that is constant within each series."""
        return self._replace(series=self.series.withColumn(name, value))

    def union(self, other: "PackedRows") -> "PackedRows":
        """Return the union with ``other``, which must come from the same grid."""
        is_stored = self.is_stored and other.is_stored
        return self._replace(
            series=self.series.union(other.series), is_stored=is_stored
        )

    def map_chunks(
        self,
        by: Sequence[str],
        reducer: Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``reducer`` to each partition, unpacked into chunks keyed by the ``by`` columns."""
        config, state_days = self.config, self.state_days
        lookback = _LookbackSpec(
            config.lags,
            config.windows,
            config.shift,
            plan_window_splits(config.windows),
        )

        def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
            for batch in batches:
                for (*key, state), series in _split_batch_by_key(
                    batch, [*by, "state_id"]
                ):
                    if state in state_days and (
                        columns := _unpack_series(series, state_days[state], lookback)
                    ):
                        yield Chunk(tuple(key), columns)

        projected = self.series.select(
            *dict.fromkeys([*by, "state_id", *_SERIES_FEATURES]),
            *("days", "first_d", "history", "first_week_no", "weekly_prices"),
            xxhash64(*SERIES_KEY).alias("series"),
        )
        return projected.mapInArrow(
            lambda batches: reducer(iter_chunks(batches)), schema
        )


def count_values(
    chunks: Iterable[Chunk], column_names: Sequence[str]
) -> Iterator[tuple[tuple, int, list[ValueCounts]]]:
    """Yield the key, row count and per-column non-null value counts for each batch of chunks.

    A batch holds up to ``CHUNKS_PER_COUNT`` consecutive chunks with the same key.
    """

    def count_chunk(chunk: Chunk) -> list[ValueCounts]:
        bincount_cache, value_counts = {}, []
        for values, codes in map(chunk.columns.__getitem__, column_names):
            if id(codes) not in bincount_cache:
                bincount_cache[id(codes)] = np.bincount(codes, minlength=len(values))
            value_counts.append((values, bincount_cache[id(codes)]))
        return value_counts

    for key, group in groupby(chunks, lambda chunk: chunk.key):
        for batch in batched(map(count_chunk, group), CHUNKS_PER_COUNT):
            n_rows = sum(int(first_column[1].sum()) for first_column, *_ in batch)
            yield key, n_rows, [
                merge_value_counts(partials) for partials in zip(*batch, strict=True)
            ]


def merge_value_counts(partials: Iterable[ValueCounts]) -> ValueCounts:
    """Sum partial counts by value, dropping NaN and zero-count values."""
    values, counts = map(np.concatenate, zip(*partials, strict=True))
    unique_values, codes = _dictionary_encode(values + 0)
    totals = np.bincount(codes, counts, len(unique_values)).astype(np.int64)
    valid_idx = np.flatnonzero((totals > 0) & ~np.isnan(unique_values))
    sorted_idx = valid_idx[unique_values[valid_idx].argsort()]
    return unique_values[sorted_idx], totals[sorted_idx]


class _LookbackSpec(NamedTuple):
    """Lag and rolling window settings.

    ``heads`` maps each window length, including intermediate ones, to its first sub-window length.
    """

    lags: Sequence[int]
    windows: Sequence[int]
    shift: int
    heads: Mapping[int, int]


def _split_batch_by_key(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a batch into chunk-sized slices of consecutive series with the same key."""
    max_length = max(
        np.diff(batch[name].offsets).max(initial=1) for name in ("history", "days")
    )
    keys = zip(*(batch[name].to_pylist() for name in by), strict=True)
    start = 0
    for key, group in groupby(keys):
        for size in map(len, batched(group, max(DAYS_PER_CHUNK // max_length, 1))):
            yield key, batch.slice(start, size)
            start += size


def _unpack_series(
    series: pa.RecordBatch, day_features: DayFeatures, lookback: _LookbackSpec
) -> dict[str, EncodedColumn]:
    """Unpack series from one state into encoded columns, or return ``{}`` if they have no rows."""
    parent_idx, _, flat_days = _flatten_lists(series["days"])
    if not len(requested_days := np.asarray(flat_days)):
        return {}
    start_day = int(requested_days.min()) - max(
        *lookback.lags, lookback.shift + max(lookback.windows)
    )
    n_days = int(requested_days.max()) - start_day + 1
    is_requested = np.zeros((len(series), n_days), bool)
    is_requested[parent_idx, requested_days - start_day] = True
    day_offsets = day_features["d"].astype(np.intp) - start_day
    in_range_idx = np.flatnonzero((day_offsets >= 0) & (day_offsets < n_days))
    series_idx, day_idx = np.nonzero(is_requested[:, day_offsets[in_range_idx]])
    if not len(day_idx):
        return {}
    series_idx, day_idx = np.ascontiguousarray(series_idx), in_range_idx[day_idx]

    parent_idx, position, sales = _flatten_lists(series["history"])
    position += np.asarray(series["first_d"])[parent_idx] - start_day
    in_bounds = (position >= 0) & (position < n_days)
    history = np.full(is_requested.size, np.nan)
    history[(parent_idx * n_days + position)[in_bounds]] = _to_float_array(sales)[
        in_bounds
    ]
    return {
        "series": EncodedColumn(np.asarray(series["series"]), series_idx),
        **{
            name: EncodedColumn(_to_float_array(series[name]), series_idx)
            for name in _SERIES_FEATURES
        },
        **{
            name: EncodedColumn(values, day_idx)
            for name, values in day_features.items()
        },
        **_price_columns(series, series_idx, day_features["week_no"].take(day_idx)),
        **_sales_columns(
            history, series_idx * n_days + day_offsets.take(day_idx), lookback
        ),
    }


def _price_columns(
    series: pa.RecordBatch, series_idx: np.ndarray, week_no: np.ndarray
) -> dict[str, EncodedColumn]:
    offsets = np.asarray(series["weekly_prices"].offsets)
    weekly_prices = series["weekly_prices"].flatten()
    week_idx = week_no - _to_float_array(series["first_week_no"]).take(series_idx)
    is_priced = (week_idx >= 0) & (week_idx < np.diff(offsets).take(series_idx))
    flat_idx = week_idx + (offsets - offsets[0]).take(series_idx)
    codes = np.where(is_priced, flat_idx, len(weekly_prices)).astype(np.intp)
    return {
        name: EncodedColumn(np.append(_to_float_array(values), np.nan), codes)
        for name, values in zip(PRICE_FEATURES, weekly_prices.flatten(), strict=True)
    }


def _sales_columns(
    history: np.ndarray, current_idx: np.ndarray, lookback: _LookbackSpec
) -> dict[str, EncodedColumn]:
    """Compute the sales, lag and rolling window columns.

    Windows are summed in the same order as in ``explode_with_lookback``, so results match exactly.
    """
    values, codes = _dictionary_encode(history)
    lags = {"sales": 0, **{f"lag_{lag}": lag for lag in lookback.lags}}
    columns = {
        name: EncodedColumn(values, codes.take(current_idx - lag))
        for name, lag in lags.items()
    }
    window_sums = {1: np.stack([history, history * history])}
    for length, head in lookback.heads.items():
        window_sums[length] = (
            window_sums[head][:, : head - length] + window_sums[length - head][:, head:]
        )
    for window in lookback.windows:
        sums, sum_squares = window_sums[window].take(
            current_idx - (lookback.shift + window - 1), axis=1
        )
        variance = np.abs(window * sum_squares - sums * sums) / (window * (window - 1))
        columns[f"rolling_mean_{window}"] = _dictionary_encode(sums / window)
        columns[f"rolling_std_{window}"] = _dictionary_encode(np.sqrt(variance))
    return columns


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Flatten ``lists`` into parent list indices, positions within each list, and values."""
    offsets = np.asarray(lists.offsets)
    parent_idx = np.repeat(np.arange(len(lists)), np.diff(offsets))
    return (
        parent_idx,
        np.arange(offsets[0], offsets[-1]) - offsets.take(parent_idx),
        lists.flatten(),
    )


def _to_float_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64)


def _dictionary_encode(values: np.ndarray) -> EncodedColumn:
    encoded = pa.array(values).dictionary_encode()
    return EncodedColumn(
        np.asarray(encoded.dictionary), np.asarray(encoded.indices, np.intp)
    )
