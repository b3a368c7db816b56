"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    *(
        "_salt",
        "_key",
        "_rank",
        "_firsts",
        "_removed",
        "_spans",
        "_site",
        "_totals",
        "_verdict",
    ),
    *("_doc", "_path", "_plan", "_epoch", "_features", "_suffix_0", "_rate_0"),
    *("label", "features", "fold", "digest", "count", "bucket", "weight", "a.b"),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable = ()
) -> DataFrame:
    """Create a documents DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    texts = list(texts)
    id_text_pairs = zip(list(ids) or range(len(texts)), texts)
    rows = [
        (i, text, "en", "src0", None if text is None else len(text))
        for i, text in id_text_pairs
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "on", "re", "in", "ed", "nd", "ha", "at", "en", "es"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment cards."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1]))
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, using its name as the literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(rows: list) -> None:
    """Assert that ``rows`` is non-empty and every clashing column is unchanged."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
