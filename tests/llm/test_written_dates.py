"""Tests for format-preserving date pseudonymization. All values are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from shelfcast.llm.pseudonyms import pseudonymize_documents, restore
from shelfcast.llm.written_dates import LAYOUTS, DateLayout
from tests.llm.corpus import documents

KEY = "a key made up for the test"
SAMPLE_DATES = [
    date(1900, 1, 1),
    date(2099, 12, 31),
    date(2000, 2, 29),
    date(1999, 12, 25),
]
SAMPLE_DATES += [date(1987, 1, 1) + timedelta(11 * step) for step in range(34)]
INVALID_DATES = [
    "30 February 2020",
    "June 31, 2020",
    "May 2th, 2020",
    "31/31/2020",
    "Room 5, 2020",
]
EMBEDDED_DATES = ["1999-12-25T10:30:00Z", "+44 20 7946 0958 25 December 1999"]


def format_date(layout: DateLayout, value: date) -> str:
    fields = {
        "Y": str(value.year),
        "M": layout.months.split()[value.month - 1],
        "D": layout.days.split()[value.day - 1],
    }
    return "".join(fields.get(char, char) for char in layout.template)


def read(text: str) -> tuple[DateLayout, date]:
    for layout in LAYOUTS:
        if match := re.fullmatch(
            re.sub("[YMD]", r"(?P<\g<0>>\\w+)", layout.template), text
        ):
            try:
                month = layout.months.split().index(match["M"]) + 1
                parsed = date(
                    int(match["Y"]), month, layout.days.split().index(match["D"]) + 1
                )
            except ValueError:
                continue
            if 1900 <= parsed.year < 2100 and format_date(layout, parsed) == text:
                return layout, parsed
    raise AssertionError(f"{text} is no date")


@pytest.fixture(scope="module")
def dates() -> list[str]:
    return sorted(
        {format_date(layout, day) for layout in LAYOUTS for day in SAMPLE_DATES}
    )


@pytest.fixture(scope="module")
def replaced(spark, dates) -> dict:
    texts = [*dates, *INVALID_DATES, *EMBEDDED_DATES]
    rows = pseudonymize_documents(documents(spark, texts), KEY).collect()
    return {texts[row.doc_id]: row for row in rows}


def test_pseudonyms_preserve_layout_and_are_unique(dates, replaced):
    for text in dates:
        row = replaced[text]
        assert row.text != text and read(row.text)[0] == read(text)[0]
        assert row.pii_kinds == ["date"] and row.n_chars == len(row.text)
    assert len({replaced[text].text for text in dates}) == len(dates)


def test_pseudonym_is_consistent_across_compatible_layouts(dates, replaced):
    for layout in LAYOUTS:
        for day in SAMPLE_DATES:
            pseudonym = date.fromisoformat(replaced[day.isoformat()].text)
            before = format_date(layout, day)
            after = format_date(layout, pseudonym)
            if read(before)[0] == read(after)[0] == layout:
                assert replaced[before].text == after
    long_form = datetime.strptime(replaced["December 25, 1999"].text, "%B %d, %Y")
    assert long_form.date().isoformat() == replaced["1999-12-25"].text


def test_invalid_dates_are_unchanged(replaced):
    assert all(
        (replaced[text].text, replaced[text].pii_kinds) == (text, [])
        for text in INVALID_DATES
    )


def test_detects_dates_in_timestamps_and_after_phone_numbers(replaced):
    timestamp_row, phone_row = (replaced[text] for text in EMBEDDED_DATES)
    assert timestamp_row.text == replaced["1999-12-25"].text + "T10:30:00Z"
    assert phone_row.pii_kinds == ["phone", "date"]
    assert phone_row.text.endswith(" " + replaced["25 December 1999"].text)


def test_restore_round_trips_every_layout(spark, replaced):
    pseudonymized_df = documents(spark, [row.text for row in replaced.values()])
    assert [
        row[0] for row in pseudonymized_df.select(restore("text", KEY)).collect()
    ] == list(replaced)
