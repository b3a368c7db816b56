"""Blocks that pack thousands of training rows into a single DataFrame row.

Training scans the same rows repeatedly. A block loads into NumPy in one copy, whereas per-value
conversion would take far longer than the computation itself. Blocks stay compressed in storage, in
the cache and during shuffles, and are only decompressed when a task processes them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

BLOCK_SCHEMA = "group string, n_rows bigint, total_sales double, rows binary, matrix binary, scores binary"
# Store the series hash and the day, which compress far better than a per-row hash.
ROW_DTYPE = np.dtype(
    [("sales", "f8"), ("series", "u8"), ("d", "u4"), ("is_valid", "?")]
)

# Approximate limit on the rows a task holds in memory, regardless of partition size.
ROWS_IN_MEMORY = 250_000
# Target block size: large enough to compress well, small enough to process in the CPU cache.
ROWS_PER_BLOCK = 30_000

_CODEC = "zstd"
_LENGTH_BYTES = 8
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

Batches = Iterable[pa.RecordBatch]


class Block(NamedTuple):
    """A batch of rows from a single group.

    Attributes:
        group: The group key, typically a store. Each group is modeled separately.
        rows: One ``ROW_DTYPE`` record per row.
        matrix: Feature matrix of shape (n_features, n_rows).
        scores: Log-scale predictions from the trees added so far, of shape (n_models, n_rows).
    """

    group: str
    rows: np.ndarray
    matrix: np.ndarray
    scores: np.ndarray

    def take(self, indices: np.ndarray) -> "Block":
        """Return a block containing the rows at ``indices``."""
        matrix = self.matrix.take(indices, axis=1)
        scores = self.scores.take(indices, axis=1)
        return Block(self.group, self.rows.take(indices), matrix, scores)

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the block as a single-row record batch with ``BLOCK_SCHEMA``."""
        return pa.record_batch(
            {
                "group": [self.group],
                "n_rows": [len(self.rows)],
                "total_sales": [self.rows["sales"].sum()],
                "rows": [_compress(*(self.rows[name] for name in ROW_DTYPE.names))],
                "matrix": [_compress(self.matrix)],
                "scores": [_compress(self.scores)],
            }
        )


def row_hashes(series_hashes: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Hash each day with its series hash as the seed, matching ``xxhash64`` of the row key."""
    prime1, prime2, prime3, _, prime5 = _XXH64_PRIMES
    hashes = (series_hashes + (prime5 + 4)) ^ (days.astype(np.uint64) * prime1)
    hashes = (hashes << 23 | hashes >> 41) * prime2 + prime3
    for shift, prime in ((33, prime2), (29, prime3)):
        hashes ^= hashes >> shift
        hashes *= prime
    return hashes ^ hashes >> 32


def assemble_features(features: Sequence[str]) -> Column:
    """Assemble the features into a float array column, treating category codes as numeric."""
    return expr(f"array({', '.join(f'float({name})' for name in features)})").alias(
        "features"
    )


def feature_matrix(feature_vectors: pa.Array) -> np.ndarray:
    """Convert assembled features to an (n_features, n_rows) matrix, with nulls as NaN."""
    values = feature_vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(feature_vectors), -1).T)


def pack_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack rows with ``group``, ``features`` and the ``ROW_DTYPE`` fields into blocks."""
    for block in merge_blocks(_split_by_group(batches), ROWS_PER_BLOCK):
        yield block.to_batch()


def _split_by_group(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        groups = batch["group"].dictionary_encode()
        for group_idx, group in enumerate(groups.dictionary.to_pylist()):
            group_mask = groups.indices.to_numpy() == group_idx
            group_batch = batch if group_mask.all() else batch.filter(group_mask)
            rows = np.rec.fromarrays(
                [np.asarray(group_batch[name]) for name in ROW_DTYPE.names],
                dtype=ROW_DTYPE,
            )
            empty_scores = np.empty((0, len(rows)))
            yield Block(
                group, rows, feature_matrix(group_batch["features"]), empty_scores
            )


def read_blocks(batches: Batches, matrix_dtype: type) -> Iterator[Block]:
    """Deserialize the blocks in ``batches``, reading their matrices as ``matrix_dtype``."""
    for batch in batches:
        for index in range(batch.num_rows):
            rows = _rows_from_columnar(_decompress(batch["rows"][index]))
            matrix = np.frombuffer(_decompress(batch["matrix"][index]), matrix_dtype)
            scores = np.frombuffer(_decompress(batch["scores"][index]), np.float64)
            group = batch["group"][index].as_py()
            shape = (-1, len(rows))
            yield Block(group, rows, matrix.reshape(shape), scores.reshape(shape))


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate blocks that belong to the same group."""
    groups, rows, matrices, scores = zip(*blocks, strict=True)
    return Block(groups[0], np.hstack(rows), np.hstack(matrices), np.hstack(scores))


def merge_blocks(
    blocks: Iterable[Block], flush_threshold: int = ROWS_IN_MEMORY
) -> Iterator[Block]:
    """Merge blocks by group, flushing once at least ``flush_threshold`` rows are buffered."""
    buffers: dict[str, list[Block]] = defaultdict(list)

    def flush() -> Iterator[Block]:
        while buffers:
            yield concat_blocks(buffers.popitem()[1])

    n_buffered = 0
    for block in blocks:
        buffers[block.group].append(block)
        n_buffered += len(block.rows)
        if n_buffered >= flush_threshold:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _compress(*arrays: np.ndarray) -> bytes:
    raw_bytes = b"".join(array.tobytes() for array in arrays)
    return len(raw_bytes).to_bytes(_LENGTH_BYTES) + pa.compress(
        raw_bytes, _CODEC, asbytes=True
    )


def _decompress(blob: pa.BinaryScalar) -> pa.Buffer:
    buffer = blob.as_buffer()
    uncompressed_size = int.from_bytes(buffer[:_LENGTH_BYTES].to_pybytes())
    return pa.decompress(buffer[_LENGTH_BYTES:], uncompressed_size, _CODEC)


def _rows_from_columnar(buffer: pa.Buffer) -> np.ndarray:
    """Build ``ROW_DTYPE`` records from a buffer that stores each field contiguously."""
    rows = np.empty(buffer.size // ROW_DTYPE.itemsize, ROW_DTYPE)
    for name, (dtype, offset) in ROW_DTYPE.fields.items():
        rows[name] = np.frombuffer(buffer, dtype, len(rows), offset * len(rows))
    return rows


# Serialized ``scores`` of a block before any tree has been added.
EMPTY_SCORES = _compress()
