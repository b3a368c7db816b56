"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; different values stay different."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes, its group and its place in it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start, followed by where the last one ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive runs of whole texts, each no larger than ``max_bytes`` plus its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = run_offsets(counts_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return list(map(slice, cuts, cuts[1:]))


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches of documents cut down to a bounded amount of text, whatever their row count."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]
