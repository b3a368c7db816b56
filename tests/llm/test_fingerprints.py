"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.arrays import GOLDEN_GAMMA, mix64
from shelfcast.llm.fingerprints import OrderMinHash, fingerprint_documents
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


def mix_hash(value: int) -> int:
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(text: str, minhash: OrderMinHash) -> str:
    kmer_counts, kmer_hashes = Counter(), []
    for start in range(max(len(text) - minhash.k + 1, 1)):
        kmer, code = text[start : start + minhash.k], 1
        for character in kmer:
            code = code * int(GOLDEN_GAMMA) + ord(character)
        kmer_hashes.append(
            (mix_hash(code), mix_hash(mix_hash(code) + kmer_counts[kmer]) >> 32)
        )
        kmer_counts[kmer] += 1
    slots = []
    for slot in range(minhash.slots):
        multiplier = mix_hash(mix_hash(minhash.seed) + slot) >> 32 | 1
        ranked = sorted(
            range(len(kmer_hashes)),
            key=lambda pos: kmer_hashes[pos][1] * multiplier % 2**32,
        )
        slot_hash = slot
        for pos in sorted(ranked[: minhash.tuple_size]):
            slot_hash = mix_hash(slot_hash + kmer_hashes[pos][0])
        slots.append(f"{slot_hash >> 32:08x}")
    return "".join(slots)


def compute_similarities(
    spark, minhash: OrderMinHash, text: str, others: list[str]
) -> list[float]:
    pairs = spark.createDataFrame(
        [(text, other) for other in others], "a string, b string"
    )
    fingerprints = pairs.select(
        minhash.fingerprint("a").alias("a"), minhash.fingerprint("b").alias("b")
    )
    return [row[0] for row in fingerprints.select(minhash.likeness("a", "b")).collect()]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "a",
        "\0",
        "abcd",
        "abcde",
        "ab" * 40,
        "żółć 😀 " * 9,
        generate_text(1, 60),
    ]
    minhash = OrderMinHash(k=4, tuple_size=3, slots=6, seed=5)
    for row in fingerprint_documents(documents(spark, texts), minhash).collect():
        assert row.fingerprint == reference_fingerprint(row.text or "", minhash)


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(2, 600)
    edited = [
        "".join(c if i % interval else "#" for i, c in enumerate(text))
        for interval in (300, 60, 20)
    ]
    scores = compute_similarities(
        spark, OrderMinHash(slots=256), text, [text, *edited, generate_text(3, 600)]
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.02
    )


def test_reordering_passages_lowers_similarity_unlike_plain_minhash(spark):
    passages = [generate_text(seed, 80) for seed in range(12)]
    text = " ".join(passages)
    reordered = " ".join(random.Random(0).sample(passages, 12))
    plain_similarity, ordered_similarity = (
        compute_similarities(
            spark, OrderMinHash(tuple_size=size, slots=256), text, [reordered]
        )[0]
        for size in (1, 3)
    )
    assert plain_similarity > 0.9 and ordered_similarity < 0.5


def test_similarity_reflects_repeated_and_appended_content_in_long_text(spark):
    text = generate_text(4, 60_000)
    minhash = OrderMinHash(tuple_size=1, slots=256)
    doubled, extended = compute_similarities(
        spark, minhash, text, [text + text, text + generate_text(5, 60_000)]
    )
    assert doubled == pytest.approx(0.5, abs=0.1) and extended == pytest.approx(
        0.5, abs=0.1
    )


def test_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, ["same", "same", None, ""], [1, 1, None, 2])
    )
    rows = fingerprint_documents(
        docs.withColumnRenamed("lang", "fingerprint")
    ).collect()
    assert_clashing_columns_kept(rows)
    assert sorted(Counter(row.fingerprint for row in rows).values()) == [2, 2]
    assert fingerprint_documents(documents(spark, [])).collect() == []
