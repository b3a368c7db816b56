"""Order MinHash: fingerprints sensitive to edit distance as well as content overlap.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
Bioinformatics 35(14), 2019.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sequence, size, substring

from shelfcast.llm.arrays import GOLDEN_GAMMA, mix64, is_run_start

SLOT_DIGITS = 8

# Limit on the permuted ranks held in memory at once, sized to fit in the CPU cache.
MAX_RANKS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Compute fingerprints of ``slots`` hashes, each over ``tuple_size`` k-mers in text order.

    A k-mer is a sequence of ``k`` code points, tagged with its occurrence number so that repeats
    are distinct. Each slot ranks the tagged k-mers with its own permutation, selects the lowest
    ranked, restores their text order and hashes the tuple. Two texts match in a slot only if they
    share those k-mers in the same order, so unlike with plain MinHash, reordering passages lowers
    the similarity.

    Null text is treated as empty. A text shorter than ``k`` is a single k-mer, and one with fewer
    than ``tuple_size`` k-mers uses all of them. Time and memory are linear in the text length.
    """

    k: int = 8
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of ``text`` as eight hexadecimal digits per slot."""
        slot_seeds = mix64(
            mix64(np.array([self.seed])) + np.arange(self.slots, dtype=np.uint64)
        )
        permutations = (slot_seeds >> 32).astype(np.uint32) | 1

        @arrow_udf("string")
        def order_minhash(texts: pa.Array) -> pa.Array:
            signatures = (
                self._signature(text.as_py() or "", permutations) for text in texts
            )
            return pa.array(signatures, pa.string())

        return order_minhash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots."""

        def slots_match(start: Column) -> Column:
            return substring(left, start, SLOT_DIGITS) == substring(
                right, start, SLOT_DIGITS
            )

        slot_starts = sequence(lit(1), lit(self.slots * SLOT_DIGITS), lit(SLOT_DIGITS))
        return size(F.filter(slot_starts, slots_match)) / self.slots

    def _signature(self, text: str, permutations: np.ndarray) -> str:
        kmers = self._kmers(text)
        tagged = (mix64(kmers + _occurrence_numbers(kmers)) >> 32).astype(np.uint32)
        batch_size = max(1, MAX_RANKS_PER_BATCH // len(kmers))
        selected_positions = [
            _smallest_rank_indices(
                permutations[i : i + batch_size, None] * tagged, self.tuple_size
            )
            for i in range(0, self.slots, batch_size)
        ]
        slot_hashes = np.arange(self.slots, dtype=np.uint64)
        for positions in np.sort(np.concatenate(selected_positions, axis=1), axis=0):
            slot_hashes = mix64(slot_hashes + kmers[positions])
        return (slot_hashes >> 32).astype(">u4").tobytes().hex()

    def _kmers(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        width = min(self.k, len(code_points))
        hashes = np.ones(len(code_points) - width + 1, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += code_points[offset : offset + len(hashes)]
        return mix64(hashes)


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``. Identical texts get identical fingerprints."""
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def _occurrence_numbers(kmers: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each k-mer."""
    # Packing the position into the low bits of each hash makes a regular sort stable.
    n_bits = len(kmers).bit_length()
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers >> n_bits << n_bits | positions)
    run_starts = np.maximum.accumulate(positions * is_run_start(sorted_keys >> n_bits))
    occurrences = np.empty_like(positions)
    occurrences[(sorted_keys & (1 << n_bits) - 1).view(np.int64)] = (
        positions - run_starts
    )
    return occurrences


def _smallest_rank_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` lowest ranks, lowest first.

    Modifies ``ranks`` in place.
    """
    rows, columns = np.arange(len(ranks)), []
    for _ in range(min(count, ranks.shape[1])):
        columns.append(ranks.argmin(axis=1))
        ranks[rows, columns[-1]] = 0xFFFFFFFF
    return np.array(columns)
