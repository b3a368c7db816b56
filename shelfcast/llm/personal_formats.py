"""PII formats: detection patterns, validators and format-preserving permutations.

Each format encodes a valid value as symbols such that every combination of symbols decodes to a
valid value. Permuting the symbol arrays therefore permutes the format's valid values.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from shelfcast.functions.hints import let
from shelfcast.llm.written_dates import (
    DATE_PATTERN,
    NAMED_DATE_PATTERN,
    is_date,
    permuted_date,
)

Permute = Callable[[Column, Column], Column]

# Minimum value and number of possible values for one-, two- and three-digit octets.
OCTET_BASES = [0, 10, 100]
OCTET_RADICES = [10, 90, 156]
OCTET_PATTERN = "(?:0|[1-9][0-9]{0,2})"

# Start indices of the area code and the exchange code in a North American phone number.
PHONE_CODE_STARTS = (0, 3)

UNUSED_SSN_AREA = 666


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. Its callables only receive matches of ``pattern``."""

    kind: str
    pattern: str
    permuted: Callable[[Column, Permute], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]+"), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    segments = zip_with(
        split(value, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)))


def _permute_with_offsets(
    offsets: Column, values: Column, radices: Column, permute: Permute
) -> Column:
    """Permute values whose ranges start at ``offsets`` instead of 0."""
    symbols = permute(
        zip_with(values, offsets, lambda value, offset: value - offset), radices
    )
    return zip_with(symbols, offsets, lambda symbol, offset: symbol + offset)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return (
        aggregate(
            transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""
    digits = _extract_digits(value)
    account = _permute_digits(F.slice(digits, 2, size(digits) - 2), permute)

    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, (10 - _luhn_remainder(array_append(payload, 0))) % 10
        )

    return _replace_matches(
        value, "[0-9]", let(array_prepend(account, digits[0]), append_check_digit)
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
    )


def _is_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & substring(value, 3, 2).between("02", "98")


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Permute an IBAN, keeping the country code and letters and recomputing the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    return let(
        _replace_matches(
            account, "[0-9]", _permute_digits(_extract_digits(account), permute)
        ),
        build_iban,
    )


def _is_ssn(value: Column) -> Column:
    numbers = _extract_numbers(value)
    return (
        (array_min(numbers) > 0) & (numbers[0] < 900) & (numbers[0] != UNUSED_SSN_AREA)
    )


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    contiguous_parts = array(area - (area > UNUSED_SSN_AREA).cast("int"), group, serial)

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + (parts[0] >= UNUSED_SSN_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, parts[1], parts[2])

    return let(
        _permute_with_offsets(
            lit([1, 1, 1]), contiguous_parts, lit([898, 99, 9999]), permute
        ),
        format_ssn,
    )


def _pseudonymize_north_american_phone(value: Column, permute: Permute) -> Column:
    """Permute a North American number, preserving the validity of its area and exchange codes.

    A valid leading digit (2-9) stays valid, and an invalid one (0-1) stays invalid.
    """
    digits = _extract_digits(value)
    national_digits = F.slice(digits, -10, 10)

    def map_digits(if_valid_start: int, if_invalid_start: int, default: int) -> Column:
        return transform(
            national_digits,
            lambda digit, index: when(~index.isin(*PHONE_CODE_STARTS), default)
            .when(digit >= 2, if_valid_start)
            .otherwise(if_invalid_start),
        )

    permuted = _permute_with_offsets(
        map_digits(2, 0, 0), national_digits, map_digits(8, 2, 10), permute
    )
    return _replace_matches(
        value, "[0-9]", concat(F.slice(digits, 1, size(digits) - 10), permuted)
    )


def _pseudonymize_international_phone(value: Column, permute: Permute) -> Column:
    """Permute all digits except the first two, which cover all or most of the country code."""
    digits = _extract_digits(value)
    permuted = _permute_digits(F.slice(digits, 3, size(digits)), permute)
    return _replace_matches(value, "[0-9]", concat(F.slice(digits, 1, 2), permuted))


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def lookup_by_width(table: list[int]) -> Column:
        return transform(
            split(value, r"\."), lambda octet: lit(table)[length(octet) - 1]
        )

    octets = _permute_with_offsets(
        lookup_by_width(OCTET_BASES),
        _extract_numbers(value),
        lookup_by_width(OCTET_RADICES),
        permute,
    )
    return array_join(octets.cast("array<string>"), ".")


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Permute an email address, preserving the top-level domain, character classes and case."""
    prefix, tld = (regexp_extract(value, r"(.*)(\.\w+)", group) for group in (1, 2))
    chars = regexp_extract_all(prefix, lit("[A-Za-z0-9]"), 0)
    ascii_codes = transform(chars, lambda char: F.ascii(char))
    offsets = transform(
        chars,
        lambda char: when(char >= "a", ord("a"))
        .when(char >= "A", ord("A"))
        .otherwise(ord("0")),
    )
    radices = transform(chars, lambda char: when(char >= "A", 26).otherwise(10))
    permuted = transform(
        _permute_with_offsets(offsets, ascii_codes, radices, permute),
        lambda code: F.char(code),
    )
    return concat(_replace_matches(prefix, "[A-Za-z0-9]", permuted), tld)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
        _is_iban,
    ),
    PiiFormat(
        "card",
        "[0-9]{4}(?:[ -]?[0-9]{4}){3}|[2-6][0-9]{3}(?:[0-9]{9,15}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _pseudonymize_card,
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
    ),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn, _is_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1 ?[0-9]{10}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        rf"\+[2-9](?:(?! (?:{NAMED_DATE_PATTERN}))[ .-]?\(?[0-9]\)?){{7,14}}",
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "ip_address",
        rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
        _pseudonymize_ip_address,
        lambda value: array_max(_extract_numbers(value)) <= 255,
    ),
    PiiFormat("date", DATE_PATTERN, permuted_date, is_date),
)
