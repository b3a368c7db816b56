"""Parse dates in free text and format replacement dates in the same layout."""

import re
from collections.abc import Callable
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    create_map,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    expr,
    floor,
    get,
    lit,
    printf,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    try_make_timestamp_ntz,
    when,
)

from shelfcast.functions.hints import let

# The years 1900 through 2099 contain 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
N_DAYS = DAY_RADICES[0] * DAY_RADICES[1]

# Three nested loops of 42 iterations are enough to cycle-walk the entire date range.
WALK_LOOPS, WALK_TURNS = 3, 42

# Month names by language.
ENGLISH_MONTHS = "January February March April May June July August September October November December"
ENGLISH_SHORT_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"

# The numbers from 1 to 31, for days and months.
PADDED_NUMBERS = " ".join(f"{n:02}" for n in range(1, 32))
UNPADDED_NUMBERS = " ".join(f"{n}" for n in range(1, 32))
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
ENGLISH_ORDINALS = " ".join(f"{n}{ORDINAL_SUFFIXES.get(n, 'th')}" for n in range(1, 32))
FRENCH_ORDINALS = UNPADDED_NUMBERS.replace("1", "1er", 1)

FIELD_PATTERN = r"[0-9]+[a-z]*|\p{L}{3,}"


class DateLayout(NamedTuple):
    """A date format: a ``template`` with Y, M and D placeholders, plus month and day tokens."""

    template: str
    months: str
    days: str

    def pattern(self) -> str:
        """Return a regular expression that matches every date in this layout."""
        month_names_pattern = f"(?:{self.months.replace(' ', '|')})"
        field_patterns = {
            "Y": "(?:19|20)[0-9]{2}",
            "M": "[0-9]{1,2}" if self.months[0].isdigit() else month_names_pattern,
            "D": "[0-9]{1,2}(?:st|nd|rd|th|er)?",
        }
        return "".join(
            field_patterns.get(char) or re.escape(char) for char in self.template
        )

    def sql(self) -> str:
        """Return a SQL struct of the format string (``frame``), field positions and tokens."""
        field_order = re.findall("[YMD]", self.template)
        return (
            f"struct('{re.sub('[YMD]', '%s', self.template)}' AS frame, "
            f"{field_order.index('Y')} AS year, {field_order.index('M')} AS month, {field_order.index('D')} AS day, "
            f"split('{self.months}', ' ') AS months, split('{self.days}', ' ') AS days)"
        )


# The first layout that yields a valid date takes precedence, so 03/04/2020 parses as March 4.
NUMERIC_LAYOUTS = tuple(
    DateLayout(template, digits, digits)
    for template in ("Y-M-D", "Y/M/D", "M/D/Y", "D/M/Y", "D.M.Y", "D-M-Y", "M-D-Y")
    for digits in (PADDED_NUMBERS, UNPADDED_NUMBERS)
)
NAMED_LAYOUTS = tuple(
    DateLayout(*parts)
    for parts in (
        *product(
            ["M D, Y", "M D Y", "D M Y"],
            [ENGLISH_MONTHS, ENGLISH_SHORT_MONTHS],
            [UNPADDED_NUMBERS, PADDED_NUMBERS, ENGLISH_ORDINALS],
        ),
        *product(["D-M-Y"], [ENGLISH_SHORT_MONTHS], [PADDED_NUMBERS, UNPADDED_NUMBERS]),
        *product(["D. M Y"], [GERMAN_MONTHS], [UNPADDED_NUMBERS, PADDED_NUMBERS]),
        *product(
            ["D M Y"],
            [FRENCH_MONTHS],
            [FRENCH_ORDINALS, UNPADDED_NUMBERS, PADDED_NUMBERS],
        ),
        *product(["D de M de Y"], [SPANISH_MONTHS], [UNPADDED_NUMBERS, PADDED_NUMBERS]),
    )
)
LAYOUTS = NUMERIC_LAYOUTS + NAMED_LAYOUTS

DATE_PATTERN = "|".join(dict.fromkeys(layout.pattern() for layout in LAYOUTS))
NAMED_DATE_PATTERN = "|".join(
    dict.fromkeys(layout.pattern() for layout in NAMED_LAYOUTS)
)


def is_date(value: Column) -> Column:
    """Check whether a ``DATE_PATTERN`` match is a valid calendar date."""
    return _parse_date(value).isNotNull()


def permuted_date(value: Column, permute: Callable[[Column, Column], Column]) -> Column:
    """Pseudonymize a date with ``permute``, preserving its layout.

    A date maps to the same pseudonym in every layout unless the formatted result is ambiguous: in a
    day-first layout, 3 April would parse as 4 March. In that case the date is permuted again until
    it round-trips, which keeps each layout's mapping a permutation. This is cycle walking; see
    Black and Rogaway, "Ciphers with arbitrary finite domains", CT-RSA 2002.
    """
    low_radix = DAY_RADICES[1]

    def permute_offset(day_offset: Column) -> Column:
        permuted_digits = permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit(list(DAY_RADICES)),
        )
        return let(permuted_digits, lambda digits: digits[0] * low_radix + digits[1])

    def pseudonymize(parsed: Column) -> Column:
        def build_state(day_offset: Column) -> Column:
            text = let(
                _format_date(parsed["layout"], day_offset),
                lambda candidate: when(
                    _parse_date(candidate)["rank"] == parsed["rank"], candidate
                ),
            )
            return struct(day_offset.alias("number"), text.alias("text"))

        initial_state = struct(
            parsed["number"].alias("number"), lit(None).cast("string").alias("text")
        )
        return _cycle_walk(
            initial_state,
            lambda state: let(permute_offset(state["number"]), build_state),
        )["text"]

    return let(_parse_date(value), pseudonymize)


def _cycle_walk(
    initial_state: Column, step: Callable[[Column], Column], depth: int = WALK_LOOPS
) -> Column:
    """Apply ``step`` until ``text`` is set. SQL has no early exit, so skip inner loops instead."""
    if not depth:
        return step(initial_state)
    return aggregate(
        sequence(lit(1), lit(WALK_TURNS)),
        initial_state,
        lambda state, _: when(
            state["text"].isNull(), _cycle_walk(state, step, depth - 1)
        ).otherwise(state),
    )


def _parse_date(value: Column) -> Column:
    """Return the first valid ``layout``, its ``rank`` and the date's day offset (``number``)."""
    layouts = expr(f"array({', '.join(layout.sql() for layout in LAYOUTS)})")

    def parse_all_layouts(tokenized: Column) -> Column:
        def parse_with_layout(layout: Column, rank: Column) -> Column:
            year, month, day = (
                tokenized["fields"][layout[name]] for name in ("year", "month", "day")
            )
            timestamp = try_make_timestamp_ntz(
                year.try_cast("int"),
                array_position(layout["months"], month),
                array_position(layout["days"], day),
                *[lit(0)] * 3,
            )
            day_offset = datediff(timestamp.cast("date"), lit(FIRST_DAY))
            parsed = struct(
                layout.alias("layout"), rank.alias("rank"), day_offset.alias("number")
            )
            return when(layout["frame"] == tokenized["frame"], parsed)

        candidates = transform(layouts, parse_with_layout)
        return F.filter(
            candidates, lambda parsed: parsed["number"].between(0, N_DAYS - 1)
        )

    fields = regexp_extract_all(value, lit(FIELD_PATTERN), 0)
    tokenized = struct(
        fields.alias("fields"),
        regexp_replace(value, FIELD_PATTERN, "%s").alias("frame"),
    )
    return get(let(tokenized, parse_all_layouts), 0)


def _format_date(layout: Column, day_offset: Column) -> Column:
    date_col = date_add(lit(FIRST_DAY), day_offset)
    fields_by_position = create_map(
        *(layout["year"], F.year(date_col).cast("string")),
        *(layout["month"], element_at(layout["months"], F.month(date_col))),
        *(layout["day"], element_at(layout["days"], dayofmonth(date_col))),
    )
    return let(
        fields_by_position,
        lambda fields: printf(layout["frame"], fields[0], fields[1], fields[2]),
    )
