"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every benchmark suffix. The benchmark is also tokenized on the executors and written in
size-bounded blocks to the shared checkpoint directory, which must be accessible to PyArrow. Each
shard is matched against one block at a time, so document text is read once and never shuffled.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A match requires
``min_words`` consecutive words of an item, or the whole item if it is shorter. Documents and items
whose text is null or has no words never match. Duplicate items count once. An item with a null id
still flags documents but is omitted from their item ids.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    flatten,
    octet_length,
    sort_array,
    struct,
)

from shelfcast.llm.arrays import (
    CHUNK_BYTES,
    list_array,
    counts_to_offsets,
    spread,
    text_chunks,
    text_slices,
)
from shelfcast.llm.documents import deduplicate_by_id
from shelfcast.llm.spans import total_span_length, merge_spans
from shelfcast.llm.suffix_array import SENTINEL, SuffixArray
from shelfcast.llm.words import ALPHANUMERIC_TABLE, hash_words
from shelfcast.sources.scratch import create_scratch_folder

BENCHMARK_BLOCK_SCHEMA = "item_ids array<string>, n_words array<long>, vocabulary array<long>, numbers array<long>"


@dataclass(frozen=True)
class MatchSettings:
    """Minimum match length and size limits for document shards and benchmark blocks."""

    min_words: int = 10
    shard_bytes: int = CHUNK_BYTES
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.min_words, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("min_words, shard_bytes and block_bytes must be positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find each document's overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (merged matches as zero-based word offsets),
    ``n_hit`` (matched word count), ``longest_match`` (in words) and ``item_ids`` (sorted strings).
    Rows with a null id are dropped and duplicate ids produce one row (see ``deduplicate_by_id``).
    """
    matches = _search_shards(
        docs,
        benchmark,
        settings,
        _document_matches,
        "doc_id long, n_words long, spans array<struct<start: long, stop: long>>, "
        "longest_match long, item_ids array<string>",
    )
    merged = matches.groupBy("doc_id", "n_words").agg(
        merge_spans(flatten(collect_list("spans"))).alias("spans"),
        F.max("longest_match").alias("longest_match"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    return merged.withColumn("n_hit", total_span_length(col("spans")))


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Locate each benchmark item's longest exact match in the corpus, with no minimum length.

    Returns ``item_id`` as a string, ``n_words``, ``doc_id``, and the word offsets ``doc_start`` and
    ``item_start``. Ties are broken by the last three columns in ascending order. Items with no
    matching word are omitted.
    """
    schema = (
        "item_id string, n_words long, doc_id long, doc_start long, item_start long"
    )
    matches = _search_shards(docs, benchmark, settings, _item_matches, schema)
    tiebreakers = ["doc_id", "doc_start", "item_start"]
    best = F.min(
        struct((-col("n_words")).alias("rank"), "n_words", *tiebreakers)
    ).alias("best")
    return matches.groupBy("item_id").agg(best).select("item_id", "best.*").drop("rank")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that match the benchmark. Each row is checked independently of its id."""
    block_uris = _write_benchmark_blocks(benchmark, settings.block_bytes)

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for row_slice in text_slices(texts, settings.shard_bytes):
            for shard in _iter_block_shards(
                texts[row_slice], block_uris, settings.min_words
            ):
                clean_mask[row_slice][shard.owners[shard.windows()[0] > 0]] = False
        return pa.array(clean_mask)

    return docs.filter(is_clean("text"))


class _Block(NamedTuple):
    """Benchmark items concatenated into one sequence of word ids, with a sentinel after each item.

    For each position, ``owners`` holds the item index, ``places`` the offset within the item, and
    ``needed`` the item's minimum match length in words.
    """

    item_ids: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    needed: np.ndarray
    min_words: int

    @classmethod
    def read(cls, uri: str, min_words: int) -> "_Block":
        """Read a file from ``_write_benchmark_blocks``. A file with no rows is an empty block."""
        file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        with file_system.open_input_file(path) as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        item_ids, n_words, vocab, word_ids = (
            pc.list_flatten(column).to_numpy() for column in table.columns
        )
        words = np.insert(word_ids, np.cumsum(n_words), SENTINEL)
        item_idx, offsets = spread(n_words + 1)
        min_lens = np.clip(n_words, 1, min_words)[item_idx]
        return cls(
            item_ids,
            vocab.view(np.uint64),
            words,
            item_idx,
            offsets,
            min_lens,
            min_words,
        )


class _Shard:
    """Training texts and their suffix array. Words not in the block vocabulary become sentinels."""

    def __init__(self, hashes: np.ndarray, n_words: np.ndarray, block: _Block) -> None:
        self.n_words = n_words
        word_ids = pc.index_in(pa.array(hashes), pa.array(block.vocabulary)).fill_null(
            SENTINEL
        )
        self.words = np.insert(word_ids.to_numpy(), np.cumsum(self.n_words), SENTINEL)
        self.index = SuffixArray(self.words)
        self.owners, self.places = spread(self.n_words + 1)
        self.block = block

    def windows(self) -> tuple[np.ndarray, list[set[int]]]:
        """Return the longest window length starting at each word, and each text's item indices.

        A window is a match of exactly its item's minimum match length.
        """
        result = self.index.search(self.block.words, self.block.min_words)
        hits = np.flatnonzero(result.lengths == self.block.needed)
        items_by_window = defaultdict(set)
        for item_idx, *window in zip(
            self.block.owners[hits].tolist(), *result.take(hits)
        ):
            items_by_window[tuple(window)].add(item_idx)

        lengths = np.zeros(len(self.words), np.int64)
        items_by_doc = [set() for _ in self.n_words]
        for length, low, high in sorted(items_by_window):
            lengths[self.index.order[low:high]] = length
            for doc_idx in set(self.owners[self.index.order[low:high]].tolist()):
                items_by_doc[doc_idx] |= items_by_window[length, low, high]
        return lengths, items_by_doc

    def matches(self) -> tuple[np.ndarray, list[set[str]]]:
        """Return the longest match length starting at each word, and each text's item ids.

        Windows are extended to full matches by a reverse lookup: the words they cover are searched
        for in a suffix array of the matched items.
        """
        lengths, items_by_doc = self.windows()
        if matched_items := list(set().union(*items_by_doc)):
            positions = np.arange(len(lengths))
            is_covered = np.maximum.accumulate(positions + lengths) > positions
            idx = np.flatnonzero(is_covered | np.roll(is_covered, 1))
            suffix_array = SuffixArray(
                self.block.words[np.isin(self.block.owners, matched_items)]
            )
            full_lens = suffix_array.search(
                np.where(is_covered, self.words, SENTINEL)[idx]
            ).lengths
            lengths[idx] = np.where(
                full_lens >= self.block.min_words, full_lens, lengths[idx]
            )
        return lengths, [
            set(self.block.item_ids[list(items)]) - {None} for items in items_by_doc
        ]


def _write_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write the benchmark to shared storage, one file per block, and return the file URIs.

    A block holds at most ``block_bytes`` plus one item. An empty benchmark still produces a file.
    """

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, buffered_bytes = [], 0
        for item in (
            item for chunk in text_chunks(batches) for item in chunk.to_pylist()
        ):
            if buffered_bytes >= block_bytes:
                yield _encode_block(items)
                items, buffered_bytes = [], 0
            items.append(item)
            buffered_bytes += item["n_bytes"]
        yield _encode_block(items)

    spark = benchmark.sparkSession
    non_empty = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    with_sizes = non_empty.withColumn(
        "n_bytes", octet_length(concat_ws("", "item_id", "text"))
    )
    n_partitions = 1 + (with_sizes.agg(F.sum("n_bytes")).first()[0] or 0) // block_bytes
    path = (create_scratch_folder(spark, "benchmark") / "blocks").path
    blocks = with_sizes.repartition(n_partitions).mapInArrow(
        tokenize, BENCHMARK_BLOCK_SCHEMA
    )
    blocks.write.option("maxRecordsPerFile", 1).parquet(path)
    return sorted(spark.read.schema(BENCHMARK_BLOCK_SCHEMA).parquet(path).inputFiles())


def _encode_block(items: list[dict]) -> pa.RecordBatch:
    """Encode items as one ``BENCHMARK_BLOCK_SCHEMA`` row with dictionary-encoded words."""
    texts = pa.array([item["text"] for item in items], pa.large_string())
    hashes, n_words = hash_words(texts, ALPHANUMERIC_TABLE)
    vocab, word_ids = np.unique(hashes, return_inverse=True)
    fields = {
        "item_ids": pa.array([item["item_id"] for item in items], pa.string()),
        "n_words": n_words,
        "vocabulary": vocab.view(np.int64),
        "numbers": word_ids,
    }
    return pa.record_batch(
        {
            name: list_array(np.array([0, len(values)]), values)
            for name, values in fields.items()
        }
    )


def _iter_block_shards(
    texts: pa.Array, block_uris: list[str], min_words: int
) -> Iterator[_Shard]:
    """Yield a shard of ``texts`` for each benchmark block, loading one block at a time."""
    hashes, n_words = hash_words(texts, ALPHANUMERIC_TABLE)
    for uri in block_uris:
        yield _Shard(hashes, n_words, _Block.read(uri, min_words))


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings,
    match_fn: Callable[[np.ndarray, _Shard], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``match_fn`` to every combination of document shard and benchmark block."""
    block_uris = _write_benchmark_blocks(benchmark, settings.block_bytes)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, settings.shard_bytes):
            chunk = chunk.sort_by("doc_id")
            for shard in _iter_block_shards(
                chunk["text"], block_uris, settings.min_words
            ):
                yield match_fn(chunk["doc_id"].to_numpy(), shard)

    return deduplicate_by_id(docs).mapInArrow(search_partition, schema)


def _document_matches(doc_ids: np.ndarray, shard: _Shard) -> pa.RecordBatch:
    lengths, item_ids_by_doc = shard.matches()
    hits = np.flatnonzero(lengths)
    running_max_end = np.maximum.accumulate(hits + lengths[hits])
    hits = hits[np.diff(running_max_end, prepend=0) > 0]
    starts = shard.places[hits]
    spans = pa.StructArray.from_arrays(
        [starts, starts + lengths[hits]], ["start", "stop"]
    )
    doc_offsets = counts_to_offsets(shard.n_words + 1)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": shard.n_words,
            "spans": list_array(np.searchsorted(hits, doc_offsets), spans),
            "longest_match": np.maximum.reduceat(lengths, doc_offsets[:-1]),
            "item_ids": pa.array(map(list, item_ids_by_doc), pa.list_(pa.string())),
        }
    )


def _item_matches(doc_ids: np.ndarray, shard: _Shard) -> pa.RecordBatch:
    block = shard.block
    lengths, low, high = shard.index.search(block.words)
    max_lengths = np.ones(len(block.item_ids), np.int64)
    np.maximum.at(max_lengths, block.owners, lengths)
    best_pos = np.flatnonzero(lengths == max_lengths[block.owners])
    first_pos = np.array(
        [shard.index.order[low[i] : high[i]].min() for i in best_pos], np.int64
    )
    return pa.record_batch(
        {
            "item_id": pa.array(block.item_ids[block.owners[best_pos]], pa.string()),
            "n_words": lengths[best_pos],
            "doc_id": doc_ids[shard.owners[first_pos]],
            "doc_start": shard.places[first_pos],
            "item_start": block.places[best_pos],
        }
    )
