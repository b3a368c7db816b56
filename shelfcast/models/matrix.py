"""Binned training data for multiple groups, distributed across the cluster."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, when, xxhash64

from shelfcast.columns import SERIES_KEY
from shelfcast.models.blocks import (
    BLOCK_SCHEMA,
    EMPTY_SCORES,
    ROW_DTYPE,
    Batches,
    Block,
    assemble_features,
    merge_blocks,
    pack_blocks,
    read_blocks,
)
from shelfcast.operators.packed_rows import (
    Chunk,
    PackedRows,
    merge_value_counts,
    count_values,
)
from shelfcast.sources.files import Location, ManagedFolder
from shelfcast.sources.scratch import materialize, create_scratch_folder

MISSING_BIN = 0

# Floats that differ only in this many low-order bits share a range, giving at most 65,536 ranges.
_RANGE_BITS = 16
_COUNT_SCHEMA = "group string, feature int, key bigint, value float, n bigint"
# Blocks are large and already compressed, and Spark decodes a whole Parquet row group at once.
_BLOCK_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.row.count.limit": "4",
}
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)

# Maps (group, feature) to the ranges whose distinct values are counted individually.
RefinedRanges = Mapping[tuple[str, int], np.ndarray]


class TrainingMatrix:
    """Binned training data. Use as a context manager to release its cache and files on exit.

    Each value of the ``group`` column, typically a store, has its own bin edges. These are
    serialized with the binning job, so pass dozens of groups at a time rather than thousands. The
    optional ``is_valid`` column marks the rows used for the validation error. Packed rows are
    binned as they are unpacked, so their raw features are never materialized.

    Attributes:
        blocks: The cached blocks, whose matrices contain bin indices.
        n_rows: The number of rows per group.
        mean_sales: The mean sales per group.
        bin_starts: Per group, the lower edges of each feature's bins, starting at bin 1.
    """

    def __init__(
        self,
        rows: DataFrame | PackedRows,
        features: Sequence[str],
        bins: int,
        group: str = "store_id",
    ) -> None:
        self.features = list(features)
        self.bins = bins
        is_packed = isinstance(rows, PackedRows)
        self.folder = create_scratch_folder(
            (rows.series if is_packed else rows).sparkSession, "matrix"
        )
        raw_folder = ManagedFolder(self.folder, "raw")
        if is_packed:
            binned_df, starts = self._bin_packed(rows, group)
        else:
            binned_df, starts = self._bin_table(rows, group, raw_folder)
        self._stored_folder = ManagedFolder(self.folder, "binned")
        self.blocks = self._stored = persist_blocks(
            binned_df, self._stored_folder / "blocks"
        )
        raw_folder.remove()
        group_totals = sorted(
            self.blocks.groupBy("group").sum("n_rows", "total_sales").collect()
        )
        self.n_rows = {name: count for name, count, _ in group_totals}
        self.mean_sales = {name: sales / count for name, count, sales in group_totals}
        self.bin_starts = {name: starts[name] for name in self.n_rows}

    def __enter__(self) -> "TrainingMatrix":
        return self

    def __exit__(self, *_: object) -> None:
        self._stored.unpersist()
        self.folder.remove()

    def adopt(self, scored_df: DataFrame, folder: ManagedFolder) -> None:
        """Replace the stored blocks with a full scored copy, taking ownership of its ``folder``."""
        self._stored.unpersist()
        self._stored_folder.remove()
        self._stored, self._stored_folder = scored_df, folder
        self.blocks = scored_df.withColumn("scores", lit(EMPTY_SCORES))

    def _bin_table(
        self, rows: DataFrame, group: str, raw_folder: Location
    ) -> tuple[DataFrame, dict[str, np.ndarray]]:
        training_df = rows.select(
            col(group).alias("group"),
            col("sales").cast("double"),
            xxhash64(*SERIES_KEY).alias("series"),
            col("d").cast("int"),
            "is_valid" if "is_valid" in rows.columns else lit(False).alias("is_valid"),
            assemble_features(self.features),
        )
        raw_df = save_blocks(
            training_df.mapInArrow(pack_blocks, BLOCK_SCHEMA), raw_folder / "blocks"
        )
        starts = self._find_bin_starts(
            lambda refined: raw_df.mapInArrow(
                partial(_count_blocks, refined), _COUNT_SCHEMA
            )
        )
        return raw_df.mapInArrow(partial(_bin_blocks, starts), BLOCK_SCHEMA), starts

    def _bin_packed(
        self, rows: PackedRows, group: str
    ) -> tuple[DataFrame, dict[str, np.ndarray]]:
        series_df = rows.series if rows.is_stored else materialize(rows.series)
        map_chunks = partial(rows._replace(series=series_df).map_chunks, [group])
        starts = self._find_bin_starts(
            lambda refined: map_chunks(
                partial(_count_chunks, self.features, refined), _COUNT_SCHEMA
            )
        )
        bin_fn = partial(_bin_chunks, self.features, starts, rows.valid_after)
        return map_chunks(bin_fn, BLOCK_SCHEMA), starts

    def _find_bin_starts(
        self, count_fn: Callable[[RefinedRanges], DataFrame]
    ) -> dict[str, np.ndarray]:
        """Compute exact quantile bin edges, or one bin per value for low-cardinality features.

        The first pass counts value ranges. The second counts individual values, but only in the few
        ranges that contain a bin edge, so the number of counts is bounded at any cardinality.
        """
        cumulative_count = col("through")
        n = col("n")
        total = col("total")
        is_low_cardinality = col("n_keys") <= self.bins

        def rank_to_bin(rank: Column) -> Column:
            return floor(rank * self.bins / total)

        boundary_ranges = (
            _cumulative_counts(count_fn({}))
            .where(
                is_low_cardinality
                | (rank_to_bin(cumulative_count - n) != rank_to_bin(cumulative_count))
            )
            .groupBy("group", "feature")
            .agg(collect_list("key"))
            .collect()
        )
        refined = {
            (group, feature): np.array(keys) for group, feature, keys in boundary_ranges
        }
        starts_pdf = (
            _cumulative_counts(count_fn(refined))
            .withColumn(
                "bin_no",
                when(is_low_cardinality, cumulative_count).otherwise(
                    rank_to_bin(cumulative_count - n / 2)
                ),
            )
            .groupBy("group", "feature", "bin_no")
            .agg(F.min("value").alias("start"))
            .toArrow()
            .sort_by("start")
            .to_pandas()
        )
        default_starts = np.full((len(self.features), self.bins), np.inf, np.float32)
        default_starts[:, 0] = -np.inf
        starts = defaultdict(partial(np.array, default_starts))
        for (group, feature), values in starts_pdf.groupby(["group", "feature"])[
            "start"
        ]:
            starts[group][feature, 1 : len(values)] = values.iloc[1:]
        return starts


def save_blocks(blocks: DataFrame, folder: Location) -> DataFrame:
    """Write blocks to shared storage so partitions can be reloaded after an executor failure."""
    blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(folder.path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(folder.path)


def persist_blocks(blocks: DataFrame, folder: Location) -> DataFrame:
    """Save blocks and cache them in memory only, since any that do not fit are already on disk."""
    return save_blocks(blocks, folder).persist(_IN_MEMORY)


def _cumulative_counts(partial_counts_df: DataFrame) -> DataFrame:
    """Return the count and cumulative count per range, or per value within refined ranges."""
    counts_df = partial_counts_df.groupBy("group", "feature", "key").agg(
        F.min("value").alias("value"), F.sum("n").alias("n")
    )
    cumulative_window = Window.partitionBy("group", "feature").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "through": F.sum("n").over(cumulative_window),
            "total": F.sum("n").over(full_window),
            "n_keys": F.count("*").over(full_window),
        }
    )


def _count_blocks(refined: RefinedRanges, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in merge_blocks(read_blocks(batches, np.float32)):
        for feature, values in enumerate(block.matrix):
            # Adding 0 normalizes -0.0 to 0.0.
            distinct_values, counts = np.unique(
                values[~np.isnan(values)] + 0, return_counts=True
            )
            yield _count_ranges(refined, block.group, feature, distinct_values, counts)


def _count_chunks(
    features: Sequence[str], refined: RefinedRanges, chunks: Iterable[Chunk]
) -> Iterator[pa.RecordBatch]:
    for (group,), _, value_counts in count_values(chunks, features):
        for feature, (values, counts) in enumerate(value_counts):
            float32_value_counts = merge_value_counts(
                [(values.astype(np.float32), counts)]
            )
            yield _count_ranges(refined, group, feature, *float32_value_counts)


def _count_ranges(
    refined: RefinedRanges,
    group: str,
    feature: int,
    distinct_values: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    bits = distinct_values.view(np.uint32).astype(np.int64)
    range_keys = bits >> _RANGE_BITS << _RANGE_BITS
    keys = np.where(
        np.isin(range_keys, refined.get((group, feature), ())), bits, range_keys
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return pa.record_batch(
        {
            "group": pa.repeat(group, len(run_starts)),
            "feature": np.full(len(run_starts), feature, np.int32),
            "key": keys[run_starts],
            "value": distinct_values[run_starts],
            "n": np.add.reduceat(counts, run_starts),
        }
    )


def _bin_chunks(
    features: Sequence[str],
    starts: Mapping[str, np.ndarray],
    valid_after: int | None,
    chunks: Iterable[Chunk],
) -> Iterator[pa.RecordBatch]:
    for (group,), columns in chunks:
        rows = np.zeros(len(columns["d"].codes), ROW_DTYPE)
        for name in ("sales", "series", "d"):
            rows[name] = columns[name].by_row()
        if valid_after is not None:
            rows["is_valid"] = rows["d"] > valid_after
        binned = np.empty((len(features), len(rows)), np.uint8)
        for feature, (values, codes) in enumerate(map(columns.__getitem__, features)):
            bin_indices = np.searchsorted(
                starts[group][feature], values.astype(np.float32), side="right"
            )
            bin_indices[np.isnan(values)] = MISSING_BIN
            binned[feature] = bin_indices.astype(np.uint8).take(codes)
        yield Block(group, rows, binned, np.empty((0, len(rows)))).to_batch()


def _bin_blocks(
    starts: Mapping[str, np.ndarray], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches, np.float32):
        binned = np.empty(block.matrix.shape, np.uint8)
        for feature, values in enumerate(block.matrix):
            binned[feature] = np.searchsorted(
                starts[block.group][feature], values, side="right"
            )
        binned[np.isnan(block.matrix)] = MISSING_BIN
        yield block._replace(matrix=binned).to_batch()
