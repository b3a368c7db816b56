"""DivideSkip T-occurrence search over one shard of an inverted index.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
ICDE 2008.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from math import log2
from operator import attrgetter

import numpy as np

# Postings are stored in blocks, packed into the 32-bit lanes of one integer per block. A single
# addition updates every counter in a block, which keeps near-duplicate clusters cheap to process.
LANES = 128

# Coefficient from the paper that controls how many of a query's lists are probed instead of merged.
PROBE_COEFFICIENT = 0.0085


@dataclass
class InvertedList:
    """Posting list shared by ``weight`` shingles that occur in exactly the same documents."""

    weight: int
    length: int = 0
    blocks: list[int] = field(default_factory=list)
    lanes: list[int] = field(default_factory=list)


class InvertedIndex:
    """Inverted index over documents numbered from 0 in insertion order."""

    def __init__(self) -> None:
        self.size = 0
        self._lists: dict[int, InvertedList] = {}

    def add(self, keys: Sequence[int], weights: Sequence[int]) -> None:
        """Append a new document to the posting lists for ``keys``."""
        block, lane = divmod(self.size, LANES)
        for key, weight in zip(keys, weights):
            postings = self._lists.get(key) or self._lists.setdefault(
                key, InvertedList(weight)
            )
            if not postings.blocks or postings.blocks[-1] != block:
                postings.blocks.append(block)
                postings.lanes.append(0)
            postings.lanes[-1] += weight << 32 * lane
            postings.length += 1
        self.size += 1

    def search(
        self, keys: Sequence[int], threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents with at least ``threshold`` query shingles, and their overlap counts.

        The longest posting lists, with a total weight below ``threshold``, are excluded from the
        merge. They are probed only for candidates that reach the remaining overlap on the merged
        short lists.
        """
        short_lists = sorted(
            filter(None, map(self._lists.get, keys)), key=attrgetter("length")
        )
        blocks, counters = [], bytearray()
        if sum(postings.weight for postings in short_lists) >= threshold:
            max_long_weight = threshold / (
                PROBE_COEFFICIENT * log2(short_lists[-1].length) + 1
            )
            long_lists, long_weight = [], 0
            while long_weight + short_lists[-1].weight <= min(
                max_long_weight, threshold - 1
            ):
                long_weight += short_lists[-1].weight
                long_lists.append(short_lists.pop())
            for block, lanes in _merge_skip(short_lists, threshold - long_weight):
                for postings in long_lists:
                    pos = bisect_left(postings.blocks, block)
                    if pos < len(postings.blocks) and postings.blocks[pos] == block:
                        lanes += postings.lanes[pos]
                blocks.append(block)
                counters += lanes.to_bytes(4 * LANES, "little")
        overlaps = np.frombuffer(counters, "<u4")
        hits = np.flatnonzero(overlaps >= threshold)
        doc_indices = np.array(blocks, np.int64)[hits // LANES] * LANES + hits % LANES
        return doc_indices, overlaps[hits].astype(np.int64)


def _merge_skip(lists: list[InvertedList], threshold: int) -> Iterator[tuple[int, int]]:
    """Heap-merge ``lists``, yielding (block, packed counts) where a count reaches ``threshold``."""
    heap = [
        (postings.blocks[0], list_idx, 0) for list_idx, postings in enumerate(lists)
    ]
    heapify(heap)
    while heap:
        block, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == block:
            popped.append(heappop(heap))
            weight += lists[popped[-1][1]].weight
        if weight >= threshold:
            lanes = sum(lists[list_idx].lanes[pos] for _, list_idx, pos in popped)
            if (
                np.frombuffer(lanes.to_bytes(4 * LANES, "little"), "<u4").max()
                >= threshold
            ):
                yield block, lanes
            next_block = block + 1
        else:
            # Lists whose combined weight is below the threshold can skip to the next list's block.
            while heap and weight + lists[heap[0][1]].weight < threshold:
                popped.append(heappop(heap))
                weight += lists[popped[-1][1]].weight
            if not heap:
                return
            next_block = heap[0][0]
        for _, list_idx, pos in popped:
            blocks = lists[list_idx].blocks
            if (pos := bisect_left(blocks, next_block, pos)) < len(blocks):
                heappush(heap, (blocks[pos], list_idx, pos))
