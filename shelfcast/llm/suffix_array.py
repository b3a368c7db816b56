"""A suffix array over the words of one shard of training text."""

from math import inf
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import is_run_start

SENTINEL = -1


class Ranges(NamedTuple):
    """The matched prefix length of each test suffix, with its occurrences ``order[low:high]``."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Ranges":
        """Return a copy of the ranges at ``indices``."""
        return Ranges(*(field[indices] for field in self))


class SuffixArray:
    """The suffixes of a sequence of word ids, sorted by prefix doubling.

    The sequence must end with a ``SENTINEL``. Each sentinel is treated as unique, even among other
    sentinels, so no match crosses one and sorting never has to look beyond one.
    """

    def __init__(self, words: np.ndarray) -> None:
        size = len(words)
        self._words = np.where(words == SENTINEL, np.arange(size) - size, words)
        self.order = np.argsort(self._words)
        ranks = np.empty(size, np.int64)
        tied = np.arange(size)
        keys = self._words[self.order]
        prefix_length = 1
        while len(tied):
            is_group_start = is_run_start(keys)
            ranks[self.order[tied]] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            starts = self.order[tied]
            keys = ranks[starts] * size + ranks[starts + prefix_length]
            by_key = np.argsort(keys)
            self.order[tied], keys, prefix_length = (
                starts[by_key],
                keys[by_key],
                2 * prefix_length,
            )
        self._ranks = ranks

    def search(self, test_words: np.ndarray, max_words: float = inf) -> Ranges:
        """Find the longest prefix match, up to ``max_words``, for each suffix of ``test_words``.

        The test sequence must also end with a ``SENTINEL``. Each binary search extends a match by a
        whole block whose range is already known. Matches double in length while they can and are
        then extended by successively shorter blocks, so the step count is logarithmic in their
        length.
        """
        offsets = np.searchsorted(
            self._words[self.order], np.arange(test_words.max(initial=0) + 2)
        )
        low = offsets[test_words]
        high = offsets[test_words + 1]
        matches = Ranges(
            ((low < high) & (test_words != SENTINEL)).astype(np.int64), low, high
        )
        levels, length = [], 1
        while 2 * length <= max_words and len(
            starts := np.flatnonzero(matches.lengths == length)
        ):
            blocks = matches.take(starts)
            self._extend(matches, starts, starts, blocks)
            levels.append((length, starts, blocks))
            length *= 2
        for length, starts, blocks in reversed(levels):
            can_extend = (matches.lengths > length) & (
                matches.lengths + length <= max_words
            )
            self._extend(matches, np.flatnonzero(can_extend), starts, blocks)
        return matches

    def _extend(
        self, matches: Ranges, suffixes: np.ndarray, starts: np.ndarray, blocks: Ranges
    ) -> None:
        """Extend each suffix's match in place by the next block, if the result still matches."""
        ends = suffixes + matches.lengths[suffixes]
        block_idx = np.minimum(np.searchsorted(starts, ends), len(starts) - 1)
        has_block = starts[block_idx] == ends
        suffixes = suffixes[has_block]
        blocks = blocks.take(block_idx[has_block])
        depths, low, high = matches.take(suffixes)
        low = self._first_from(blocks.low, depths, low, high)
        high = self._first_from(blocks.high, depths, low, high)
        for field, values in zip(matches, (depths + blocks.lengths, low, high)):
            field[suffixes[low < high]] = values[low < high]

    def _first_from(
        self, ranks: np.ndarray, depths: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of ``ranks`` in each range, skipping ``depths`` words per suffix."""
        last = high - 1
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = np.minimum((low + high) >> 1, last)
            is_below = self._ranks[self.order[middle] + depths] < ranks
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low
