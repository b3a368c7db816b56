"""A corpus-wide inverted index of word shingles, pruned for a set similarity join.

Most shingles occur in only one document and cannot produce a match, and most documents share too
few shingles to reach the threshold. A single shuffle of packed postings identifies both. Shingles
that occur in exactly the same documents are merged into one weighted posting list, so two long
near-duplicates need only a few lists.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    counts_to_offsets,
    is_run_start,
    run_offsets,
    spread,
    text_chunks,
)
from shelfcast.llm.words import WHITESPACE_TABLE, hash_words
from shelfcast.operators.joins import get_shuffle_partitions

POSTINGS_PER_BUCKET = 1_000_000

# A common shingle would skew its bucket, so its posting list is never built: its postings are
# partitioned by document instead, and it sorts after all other lists. Common shingles are detected
# by sampling about one in WATCH_EVERY documents. The sample affects task balance, never results.
WATCH_EVERY = 100
MIN_COMMON_OCCURRENCES = 3
MAX_COMMON_SHINGLES = 1 << 20

# Posting lists are ordered by magnitude: the bit length of their size.
COMMON_MAGNITUDE = 127

PACKED_POSTINGS_SCHEMA = (
    "bucket long, id_gaps array<long>, keys array<long>, magnitudes array<byte>"
)
CANDIDATE_SET_FIELDS = {
    "doc_id": pa.int64(),
    "n_shingles": pa.int64(),
    "n_copies": pa.int64(),
    "lists": pa.list_(pa.int64()),
    "weights": pa.list_(pa.int64()),
    "n_short": pa.int32(),
    "anchor": pa.int64(),
}


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def min_overlap(n_shingles: int | np.ndarray, ratio: Fraction) -> int | np.ndarray:
    """Return the minimum number of shingles a set of this size must share with any match."""
    return -(-n_shingles * ratio.numerator // ratio.denominator)


def summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``doc_id`` with its hash and the size and 64-bit digest of its shingle set.

    ``watched`` holds the shingles of the documents sampled to detect common shingles.
    """

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, sizes = _shingle_sets(chunk["text"], similarity.shingle_words)
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
            digests = np.diff(prefix_sums[counts_to_offsets(sizes)]).view(np.int64)
            id_hashes = _id_hashes(chunk["doc_id"].to_numpy())
            is_sampled = id_hashes % WATCH_EVERY == 0
            sampled_shingles = shingles[np.repeat(is_sampled, sizes)].view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "id_hash": id_hashes,
                    "watched": list_array(
                        counts_to_offsets(sizes * is_sampled), sampled_shingles
                    ),
                }
            )

    return texts.mapInArrow(
        summarize,
        "doc_id long, n_shingles long, digest long, id_hash long, watched array<long>",
    )


def find_candidate_sets(
    texts: DataFrame,
    summaries: DataFrame,
    distinct_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the ``distinct_sets`` that share enough shingles with others to possibly match.

    ``lists`` holds the keys of a set's posting lists, shortest first in a consistent global order,
    and ``weights`` holds their shingle counts. Matching sets share a list among their first
    ``n_short`` (prefix filtering). Similar sets tend to have the same ``anchor``, a MinHash key.
    """
    spark = texts.sparkSession
    n_postings = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(get_shuffle_partitions(spark), n_postings // POSTINGS_PER_BUCKET)
    common = spark.sparkContext.broadcast(
        _common_shingles(summaries, n_postings / n_buckets / 8)
    )
    postings = texts.mapInArrow(
        lambda batches: _build_postings(
            batches, similarity.shingle_words, n_buckets, common.value
        ),
        PACKED_POSTINGS_SCHEMA,
    )
    shared_postings = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _shared_postings(bucket, n_buckets), PACKED_POSTINGS_SCHEMA
    )
    bucketed_sets = distinct_sets.withColumn("bucket", col("id_hash") % n_buckets)
    cogrouped = shared_postings.groupBy("bucket").cogroup(
        bucketed_sets.groupBy("bucket")
    )
    return cogrouped.applyInArrow(
        lambda postings, sets: _collect_posting_lists(postings, sets, similarity.ratio),
        "doc_id long, n_shingles long, n_copies long, lists array<long>, weights array<long>, "
        "n_short int, anchor long",
    )


def _common_shingles(summaries: DataFrame, min_postings: float) -> np.ndarray:
    """Return the sorted hashes of shingles estimated to have at least ``min_postings`` postings."""
    most_common = (
        summaries.select(explode("watched").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(col("count") >= max(MIN_COMMON_OCCURRENCES, min_postings / WATCH_EVERY))
        .orderBy(desc("count"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    return np.sort(most_common.toArrow()["shingle"].to_numpy().view(np.uint64))


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    word_hashes, n_words = hash_words(texts, WHITESPACE_TABLE)

    # Pad each text so that shingles never span two texts and a short text still yields one.
    text_starts = counts_to_offsets(n_words + width - 1)
    padded = np.zeros(text_starts[-1], np.uint64)
    text_idx, position = spread(n_words)
    padded[text_starts[text_idx] + position] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_idx, position = spread(counts)
    shingles = mix64(rolling_hashes[text_starts[text_idx] + position])
    bounds = counts_to_offsets(counts).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles) | (position == 0)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _id_hashes(doc_ids: np.ndarray) -> np.ndarray:
    return (mix64(doc_ids) >> 1).view(np.int64)


def _pack_postings(
    buckets: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray, magnitudes: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, delta-encoding the ids so they compress well."""
    order = np.lexsort((doc_ids, buckets))
    buckets, doc_ids = buckets[order], doc_ids[order]
    offsets = run_offsets(buckets)
    gaps = np.diff(doc_ids, prepend=0)
    gaps[offsets[:-1]] = doc_ids[offsets[:-1]]
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "id_gaps": list_array(offsets, gaps),
            "keys": list_array(offsets, keys[order].view(np.int64)),
            "magnitudes": list_array(offsets, magnitudes.astype(np.int8)[order]),
        }
    )


def _unpack_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gaps, keys, magnitudes = (
        pc.list_flatten(rows[name]).to_numpy()
        for name in ("id_gaps", "keys", "magnitudes")
    )
    lengths = pc.list_value_length(rows["keys"]).to_numpy()
    cumsum = counts_to_offsets(gaps)
    return (
        cumsum[1:] - np.repeat(cumsum[counts_to_offsets(lengths)[:-1]], lengths),
        keys,
        magnitudes,
    )


def _build_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_buckets: int,
    common_shingles: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield all postings, bucketed by shingle, or by document if the shingle is common."""
    for chunk in text_chunks(batches):
        shingles, sizes = _shingle_sets(chunk["text"], width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        is_common = np.zeros(len(shingles), bool)
        if len(common_shingles):
            nearest = common_shingles.take(
                np.searchsorted(common_shingles, shingles), mode="clip"
            )
            is_common = nearest == shingles
        buckets = (shingles % n_buckets).view(np.int64)
        buckets[is_common] = _id_hashes(doc_ids[is_common]) % n_buckets
        yield _pack_postings(
            buckets, doc_ids, shingles, is_common * np.int8(COMMON_MAGNITUDE)
        )


def _shared_postings(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Return the postings of multi-document lists, keyed by list and bucketed by document."""
    doc_ids, shingles, magnitudes = _unpack_postings(bucket)
    order = np.argsort(shingles)
    doc_ids = doc_ids[order]
    shingles = shingles[order]
    offsets = run_offsets(shingles)
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_common = np.maximum.reduceat(magnitudes[order], starts) == COMMON_MAGNITUDE
    doc_set_hashes = np.add.reduceat(mix64(doc_ids), starts).view(np.int64)

    is_shared = is_common | (lengths > 1)
    doc_ids = doc_ids[np.repeat(is_shared, lengths)]
    keys = np.where(is_common, shingles[starts], doc_set_hashes)[is_shared]
    is_common = is_common[is_shared]
    lengths = lengths[is_shared]
    magnitudes = np.where(is_common, COMMON_MAGNITUDE, np.frexp(lengths)[1])
    buckets = _id_hashes(doc_ids) % n_buckets
    return pa.table(
        _pack_postings(
            buckets, doc_ids, keys.repeat(lengths), magnitudes.repeat(lengths)
        )
    )


def _collect_posting_lists(
    postings: pa.Table, sets: pa.Table, ratio: Fraction
) -> pa.Table:
    doc_ids, keys, magnitudes = _unpack_postings(postings)
    order = np.argsort(doc_ids)
    starts, stops = (
        np.searchsorted(doc_ids, sets["doc_id"].to_numpy(), side, order)
        for side in ("left", "right")
    )
    required_overlap = min_overlap(sets["n_shingles"].to_numpy(), ratio)
    candidate_idx = np.flatnonzero(stops - starts >= required_overlap)

    candidates = sets.take(candidate_idx).to_pylist()
    for row, idx in zip(candidates, candidate_idx):
        posting_idx = order[starts[idx] : stops[idx]]
        lists, first, weights = np.unique(
            keys[posting_idx], return_index=True, return_counts=True
        )
        by_length = np.argsort(magnitudes[posting_idx[first]], kind="stable")
        lists = lists[by_length]
        weights = weights[by_length]
        prefix_length = np.count_nonzero(
            np.cumsum(weights[::-1]) >= required_overlap[idx]
        )
        anchor = _weighted_minhash(
            lists[prefix_length - 1 :], weights[prefix_length - 1 :]
        )
        row.update(lists=lists, weights=weights, n_short=prefix_length, anchor=anchor)
    return pa.Table.from_pylist(candidates, pa.schema(CANDIDATE_SET_FIELDS))


def _weighted_minhash(keys: np.ndarray, weights: np.ndarray) -> int:
    uniform = ((mix64(keys) >> 11) + 1) / 2**53
    return keys[np.argmax(np.log(uniform) / weights)]
