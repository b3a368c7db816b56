"""Tests for format-preserving, consistent, reversible pseudonymization. All PII is synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.pseudonyms import (
    FeistelCipher,
    pseudonymize,
    pseudonymize_documents,
    restore,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    passes_luhn,
    generate_text,
    with_clashing_columns,
)

KEY = "a key made up for the test"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9000000000000001": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "667-45-6789": "ssn",
    "+1 (316) 555-2121": "phone",
    "316.555.2121": "phone",
    "116-555-2121": "phone",
    "+13165552121": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.41": "ip_address",
    "Ann.lee7@mail.example.com": "email",
    "2000-02-29": "date",
    "02/29/2000": "date",
    "29.02.2000": "date",
}
INVALID_IDENTIFIERS = [
    *("4111111111111112", "DE88 3704 0044 0532 0130 00", "666-45-6789", "123-00-6789"),
    *(
        "316-555-21210",
        "192.0.2.256",
        "1.2.3.4.5",
        "2001-02-29",
        "1850-01-01",
        "13/13/2000",
    ),
    *("x4111111111111111", "version 4.0.", "a@b", "12345"),
]


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    values = [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    docs = documents(spark, [f"See {value}, now." for value in values])
    rows = pseudonymize_documents(docs, KEY).collect()
    return {values[row.doc_id]: (row.text[4:-6], row.pii_kinds) for row in rows}


def test_replaces_only_valid_identifiers_and_preserves_format(replaced):
    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym, kinds = replaced[value]
        assert (
            pseudonym != value and shape(pseudonym) == shape(value) and kinds == [kind]
        )
    assert all(replaced[value] == (value, []) for value in INVALID_IDENTIFIERS)


def test_pseudonyms_pass_independent_validation(replaced):
    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym = replaced[value][0]
        if kind == "card":
            assert passes_luhn(digits(pseudonym))
        elif kind == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
            )
        elif kind == "ip_address":
            assert str(ip_address(pseudonym)) == pseudonym


def test_pseudonyms_are_consistent_across_formats(replaced):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in replaced.items()}
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (316) 555-2121"]) == "1" + digits(
        pseudonyms["316.555.2121"]
    )
    expected_date = date.fromisoformat(pseudonyms["2000-02-29"])
    assert (
        datetime.strptime(pseudonyms["02/29/2000"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["29.02.2000"], "%d.%m.%Y").date() == expected_date
    )


def test_feistel_cipher_is_an_invertible_permutation(spark):
    radices = lit([7, 10, 9])
    domain = spark.range(630).selectExpr(
        "array(id % 7, id div 7 % 10, id div 70) AS symbols"
    )
    encrypted = domain.withColumn(
        "permuted", FeistelCipher(KEY)("test", col("symbols"), radices)
    )
    decrypted = encrypted.withColumn(
        "back", FeistelCipher(KEY, inverse=True)("test", col("permuted"), radices)
    )
    rows = decrypted.collect()
    assert sorted(row.permuted for row in rows) == sorted(row.symbols for row in rows)
    assert all(row.back == row.symbols for row in rows)
    assert sum(row.permuted == row.symbols for row in rows) < 8


def test_restoring_long_text_requires_the_correct_key(spark):
    dates = [
        str(date.fromordinal(date(1900, 1, 1).toordinal() + 397 * n))
        for n in range(185)
    ]
    text = "\n".join(
        [
            generate_text(1, 50_000),
            " and ".join([*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS, *dates]),
            "",
            "1" * 20_000,
        ]
    )
    pseudonymized = (
        documents(spark, [text]).select(pseudonymize("text", KEY)).first()[0]
    )
    restored = documents(spark, [pseudonymized]).select(
        restore("text", KEY), restore("text", "another")
    )
    correct_key_text, wrong_key_text = restored.first()
    assert (
        correct_key_text == text
        and wrong_key_text != text
        and len(pseudonymized) == len(text)
    )


def test_edge_case_rows_and_clashing_columns(spark):
    texts = [None, "", "192.0.2.41", "192.0.2.41"]
    result = pseudonymize_documents(
        with_clashing_columns(documents(spark, texts, [None] * 4)), KEY
    )
    rows = result.collect()
    assert_clashing_columns_kept(rows)
    assert [(row.text, row.pii_kinds) for row in rows[:2]] == [(None, []), ("", [])]
    assert rows[2] == rows[3] and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(result)
    )
    assert pseudonymize_documents(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize("text", "")
