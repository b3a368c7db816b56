"""Format-preserving PII pseudonymization using only built-in Spark SQL functions.

Each value that passes its format's validation is replaced with another valid value of the same
format, chosen by a keyed permutation. A value maps to the same pseudonym in every document
regardless of punctuation, distinct values never collide, and anyone with the key can restore the
originals. No mapping table or shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    regexp_extract_all,
    regexp_like,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfcast.functions.hints import let
from shelfcast.llm.documents import with_text
from shelfcast.llm.personal_formats import PII_FORMATS, PiiFormat

FEISTEL_ROUNDS = 10

# Don't match inside a longer word, number, version or code. An ISO 8601 "T" time suffix is allowed.
LEFT_BOUNDARY_PATTERN = r"(?<![A-Za-z0-9_])(?<![0-9][.-])"
RIGHT_BOUNDARY_PATTERN = r"(?:(?![A-Za-z0-9_])(?![.-][0-9])|(?=T[0-9]{2}:))"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation over mixed-radix arrays, where each symbol is less than its radix.

    The symbols at even and odd indices form the two Feistel halves. Each round adds an offset to
    every symbol in one half, derived with SHA-256 from the key and the other half.

    The key appears as a literal in the query plan, so treat plans and event logs as secret too.
    """

    key: str
    inverse: bool = False

    def __call__(self, tweak: str, symbols: Column, radices: Column) -> Column:
        """Apply the cipher to ``symbols``. Each ``tweak`` selects an independent permutation."""
        derived_key = sha2(lit(f"{tweak}:{self.key}"), 256)
        rounds = sequence(lit(0), lit(FEISTEL_ROUNDS - 1))

        def apply_round(radices: Column, state: Column, round_number: Column) -> Column:
            def update_symbol(
                other_half: Column, symbol: Column, index: Column
            ) -> Column:
                message = concat_ws(
                    ":", derived_key, round_number, index, size(state), other_half
                )
                offset = conv(substring(sha2(message, 256), 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    symbol - offset if self.inverse else symbol + offset, radices[index]
                )
                return when(
                    (index + round_number) % 2 == 0, shifted.cast("int")
                ).otherwise(symbol)

            unchanged_half = F.filter(
                state, lambda _, index: (index + round_number) % 2 == 1
            )
            return let(
                unchanged_half.cast("array<string>"),
                lambda half: transform(
                    state, lambda symbol, index: update_symbol(half, symbol, index)
                ),
            )

        return let(
            radices,
            lambda bound_radices: aggregate(
                reverse(rounds) if self.inverse else rounds,
                symbols.cast("array<int>"),
                lambda state, round_number: apply_round(
                    bound_radices, state, round_number
                ),
            ),
        )


def pseudonymize(text: Column | str, key: str) -> Column:
    """Replace every valid PII value in ``text`` with its pseudonym.

    Value lengths are preserved, except for dates with a month name or without leading zeros.
    """
    return _replace_pii(text, FeistelCipher(key))


def restore(text: Column | str, key: str) -> Column:
    """Recover the original text from the output of ``pseudonymize``, given the same key."""
    return _replace_pii(text, FeistelCipher(key, inverse=True))


def extract_pii(text: Column | str) -> Column:
    """Return the ``kind`` and ``value`` of each valid PII match, in order of appearance."""
    candidates = transform(
        _extract_candidates(text),
        lambda value: struct(
            _dispatch_by_format(value, lambda fmt: lit(fmt.kind)).alias("kind"),
            value.alias("value"),
        ),
    )
    valid_matches = F.filter(
        candidates, lambda candidate: candidate["kind"].isNotNull()
    )
    return when(_may_contain_pii(text), valid_matches).otherwise(array())


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize each document's text and add ``pii_kinds``, the kind of each replaced value.

    Rows are processed independently, so ids are ignored and duplicate rows get identical results.
    Null and empty texts are unchanged and get an empty ``pii_kinds``. ``n_chars`` is updated if
    present.
    """
    return with_text(
        docs, pseudonymize("text", key), pii_kinds=extract_pii("text")["kind"]
    )


def _candidate_pattern() -> str:
    return f"{LEFT_BOUNDARY_PATTERN}(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)}){RIGHT_BOUNDARY_PATTERN}"


def _extract_candidates(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_candidate_pattern()), 0)


def _may_contain_pii(text: Column | str) -> Column:
    return regexp_like(text, lit("[0-9@]"))


def _dispatch_by_format(
    value: Column, handler: Callable[[PiiFormat], Column]
) -> Column:
    """Apply ``handler`` to the first format that matches and validates ``value``; null if none."""
    return coalesce(
        *(
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                when(fmt.is_valid(value), handler(fmt)),
            )
            for fmt in PII_FORMATS
        )
    )


def _replace_pii(text: Column | str, cipher: FeistelCipher) -> Column:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")

    def replace_value(value: Column) -> Column:
        permuted = _dispatch_by_format(
            value, lambda fmt: fmt.permuted(value, partial(cipher, fmt.kind))
        )
        return coalesce(permuted, value, lit(""))

    def rewrite_line(line: Column) -> Column:
        segments = zip_with(
            split(line, _candidate_pattern()),
            _extract_candidates(line),
            lambda prefix, value: concat(prefix, replace_value(value)),
        )
        return when(_may_contain_pii(line), array_join(segments, "")).otherwise(line)

    # Process line by line: matches never span lines, and a cheap pre-check skips most lines.
    return array_join(transform(split(text, "\n"), rewrite_line), "\n")
