"""Vectorized tokenization of text chunks, without creating a Python object per word."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    counts_to_offsets,
    spread,
    text_slices,
)

SPACE = ord(" ")

# Mask n sets all but the first n of eight bytes to 0xFF, which never occurs in UTF-8.
PADDING_MASKS = np.array([(1 << 64) - (1 << 8 * n) for n in range(9)], np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte table that maps the ASCII ``separators`` to spaces and lowercases A-Z."""
    table = bytearray(range(256)).lower()
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in encoded])) + 1
    n_words = np.diff(np.searchsorted(starts, text_starts))

    # Hash each word in eight-byte blocks and sum the block hashes.
    n_blocks = (ends - starts + 7) >> 3
    word_idx, block_idx = spread(n_blocks)
    block_starts = starts[word_idx] + 8 * block_idx
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = (
        uint64_view[block_starts]
        | PADDING_MASKS[np.minimum(ends[word_idx] - block_starts, 8)]
    )
    hashes = mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(hashes, counts_to_offsets(n_blocks)[:-1]), n_words


class Tokens:
    """Dictionary-encoded, whitespace-delimited tokens for computing per-text statistics.

    Properties are computed once per distinct token in ``forms``. For each token, ``codes`` holds
    its index into ``forms`` and ``owners`` holds the index of its text.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        self.forms = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.owners = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def each(self, form_values: pa.Array) -> np.ndarray:
        """Expand one value per distinct form into one value per token."""
        return form_values.to_numpy(zero_copy_only=False)[self.codes]

    def count(self, selected: np.ndarray) -> np.ndarray:
        """Count the ``selected`` tokens in each text."""
        return np.bincount(self.owners[selected], minlength=len(self.counts))

    def share(self, selected: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens that are ``selected``, or 0 if it has none."""
        return self.count(selected) / np.maximum(self.counts, 1)

    def shares_matching(self, patterns: dict[str, str]) -> dict[str, np.ndarray]:
        """For each named regex, return the fraction of each text's tokens that contain a match."""
        return {
            name: self.share(self.each(pc.match_substring_regex(self.forms, pattern)))
            for name, pattern in patterns.items()
        }


def text_features(
    feature_fn: Callable[[pa.Array], dict[str, np.ndarray]], text: Column | str
) -> Column:
    """Return a feature array for each text by applying ``feature_fn`` to chunks of texts."""

    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        chunks = (feature_fn(texts[chunk_slice]) for chunk_slice in text_slices(texts))
        matrix = np.concatenate(
            [np.column_stack([*chunk.values()]) for chunk in chunks]
        )
        return list_array(np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel())

    return features(text)
