"""PII formats supported for pseudonymization, defined as column expressions.

A value is parsed into a list of mixed-radix *symbols*, each less than its own *radix*. Every such list encodes a valid
value of the same format.
"""

import unicodedata
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    concat,
    concat_ws,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    length,
    lit,
    make_date,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Country calling codes, keyed by the typical (min, max) number of digits that follow them.
NATIONAL_NUMBER_LENGTHS = {
    (6, 10): (358,),
    (7, 9): (46, 353),
    (7, 11): (49,),
    (7, 12): (43,),
    (8, 8): (45, 47, 65, 852),
    (8, 9): (32, 36, 51, 66, 886, 971, 972),
    (8, 10): (60, 64, 82, 234),
    (8, 12): (62,),
    (9, 9): (27, 31, 33, 34, 40, 41, 48, 56, 61, 212, 254, 351, 380, 420, 966),
    (9, 10): (20, 39, 44, 63, 81, 84, 92),
    (10, 10): (7, 30, 52, 57, 90, 91, 98, 880),
    (10, 11): (54, 55, 86),
}


class PiiFormat(NamedTuple):
    """Defines how a PII type is matched, validated, parsed into (symbol, radix) pairs and rebuilt from new symbols."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _symbol(symbol: Column, radix: Column | int) -> Column:
    return struct(
        symbol.cast("int").alias("symbol"), lit(radix).cast("int").alias("radix")
    )


def extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_each(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match with the n-th replacement."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda gap, repl: concat_ws("", gap, repl),
        ),
        "",
    )


def _extract_digits(value: Column) -> Column:
    return extract_all_matches(value, "[0-9]").cast("array<int>")


def _numbers(value: Column) -> Column:
    return extract_all_matches(value, "[0-9]+").cast("array<int>")


def _replace_numbers(value: Column, numbers: Column) -> Column:
    """Replace the numbers in a value, zero-padding each to its original width."""
    padded = zip_with(
        extract_all_matches(value, "[0-9]+"),
        numbers.cast("array<string>"),
        lambda old, new: concat(repeat(lit("0"), length(old) - length(new)), new),
    )
    return _replace_each(value, "[0-9]+", padded)


# Card numbers keep their network prefix (one digit, or two if the first is 2) and get a valid Luhn check digit.

# Prefixes of the major card networks.
CARD_NETWORK_PATTERN = "^(?:[3-6]|2[2-7])"


def _luhn_remainder(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _network_prefix_length(value: Column) -> Column:
    return when(value.startswith("2"), 2).otherwise(1)


def _parse_card(value: Column) -> Column:
    digits = _extract_digits(value)
    prefix_len = _network_prefix_length(value)
    return transform(
        F.slice(digits, prefix_len + 1, size(digits) - prefix_len - 1),
        lambda digit: _symbol(digit, 10),
    )


def _format_card(value: Column, symbols: Column) -> Column:
    payload = concat(
        F.slice(_extract_digits(value), 1, _network_prefix_length(value)), symbols
    )
    check_digit = (10 - _luhn_remainder(array_append(payload, 0))) % 10
    return _replace_each(value, "[0-9]", array_append(payload, check_digit))


# Phone numbers keep their country code, or three digits if it is not listed. A match consumes as many complete digit
# groups as its country allows; if none fit, it falls back to the international maximum of 15 digits.


def _regex_alternation(codes: Iterable[int]) -> str:
    return f"(?:{'|'.join(map(str, codes))})"


_COUNTRY_PHONE_PATTERNS = [
    rf"\+{_regex_alternation(codes)}(?:[ -]?\d){{{min_len},{max_len}}}"
    for (min_len, max_len), codes in NATIONAL_NUMBER_LENGTHS.items()
]


def _country_code_length(value: Column) -> Column:
    known_code = regexp_extract(
        value,
        rf"^\+({_regex_alternation(chain(*NATIONAL_NUMBER_LENGTHS.values()))})",
        1,
    )
    intl_code_length = when(known_code == "", 3).otherwise(length(known_code))
    return when(value.rlike(r"^\+[2-9]"), intl_code_length).otherwise(
        size(_extract_digits(value)) - 10
    )


def _parse_phone(value: Column) -> Column:
    return transform(
        F.slice(_extract_digits(value), _country_code_length(value) + 1, 15),
        lambda digit: _symbol(digit, 10),
    )


def _format_phone(value: Column, symbols: Column) -> Column:
    return _replace_each(
        value,
        "[0-9]",
        concat(
            F.slice(_extract_digits(value), 1, _country_code_length(value)), symbols
        ),
    )


# A social security number has an area of 1 to 899 but not 666, a group of 1 to 99 and a serial of 1 to 9999.


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (_numbers(value)[i] for i in range(3))
    return array(
        _symbol(area - 1 - (area > 666).cast("int"), 898),
        _symbol(group - 1, 99),
        _symbol(serial - 1, 9999),
    )


def _format_ssn(value: Column, symbols: Column) -> Column:
    area, group, serial = (symbols[i] + 1 for i in range(3))
    return _replace_numbers(
        value, array(area + (area >= 666).cast("int"), group, serial)
    )


# Each octet of an IP address keeps its digit count.


def _select_by_digit_count(
    octet: Column, if_one: int, if_two: int, if_three: int
) -> Column:
    return when(octet < 10, if_one).when(octet < 100, if_two).otherwise(if_three)


def _parse_ip(value: Column) -> Column:
    return transform(
        _numbers(value),
        lambda octet: _symbol(
            octet - _select_by_digit_count(octet, 0, 10, 100),
            _select_by_digit_count(octet, 10, 90, 156),
        ),
    )


def _format_ip(value: Column, symbols: Column) -> Column:
    octets = zip_with(
        _numbers(value),
        symbols,
        lambda octet, symbol: _select_by_digit_count(octet, 0, 10, 100) + symbol,
    )
    return _replace_numbers(value, octets)


# Dates keep their century, which has 92 * 397 days, or 75 * 487 if its first year is a leap year.


def _select_by_date_format(
    value: Column, year_first: Column, day_first: Column, month_first: Column
) -> Column:
    return (
        when(value.rlike("^[0-9]{4}"), year_first)
        .when(value.contains("."), day_first)
        .otherwise(month_first)
    )


def _to_date(value: Column) -> Column:
    first, second, third = (_numbers(value)[i] for i in range(3))
    parts = _select_by_date_format(
        value, _numbers(value), array(third, second, first), array(third, first, second)
    )
    return concat_ws("-", parts).try_cast("date")


def _century_start_and_radices(value: Column) -> tuple[Column, Column, Column]:
    """Return the first day of a date's century and two radices whose product is the century's length in days."""
    year = regexp_extract(value, "([0-9]{2})[0-9]{2}", 1).cast("int") * 100
    is_leap = year % 400 == 0
    return (
        make_date(year, lit(1), lit(1)),
        when(is_leap, 75).otherwise(92),
        when(is_leap, 487).otherwise(397),
    )


def _parse_date(value: Column) -> Column:
    century_start, high_radix, low_radix = _century_start_and_radices(value)
    day_offset = datediff(_to_date(value), century_start)
    return array(
        _symbol(floor(day_offset / low_radix), high_radix),
        _symbol(day_offset % low_radix, low_radix),
    )


def _format_date(value: Column, symbols: Column) -> Column:
    def render_date(date: Column) -> Column:
        year = F.year(date)
        month = F.month(date)
        day = F.day(date)
        field_orders = (
            array(year, month, day),
            array(day, month, year),
            array(month, day, year),
        )
        return _replace_numbers(value, _select_by_date_format(value, *field_orders))

    century_start, _, low_radix = _century_start_and_radices(value)
    return let(
        date_add(century_start, symbols[0] * low_radix + symbols[1]), render_date
    )


# An email address keeps its domain and punctuation. Each letter or digit stays in its *alphabet*: the contiguous range
# of code points with the same Unicode category, such as a-z, 0-9, lowercase Cyrillic or the common CJK ideographs.

_LOCAL_PART_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}](?=.*@)"

# These scripts need no space before an address, so a local part must use them either exclusively or not at all.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHangul}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_LOCAL_PART_CHAR_CLASSES = (
    rf"[\p{{L}}\p{{M}}\p{{N}}_.%+\-&&[^{_UNSPACED_SCRIPTS}]]",
    f"[{_UNSPACED_SCRIPTS}]",
)
EMAIL_PATTERN = (
    f"(?:{'|'.join(f'(?<!{char_class}){char_class}{{1,64}}+' for char_class in _LOCAL_PART_CHAR_CLASSES)})"
    r"@(?:[\p{L}\p{M}\p{N}-]{1,63}+\.){1,8}(?:[A-Za-z]{2,24}|[\p{L}\p{M}]{2})"
)


@cache
def _alphabet_boundaries(limit: int) -> str:
    """Return the comma-separated start and exclusive end code points of each alphabet below ``limit``.

    The Unicode version is pinned to keep pseudonyms stable across upgrades. A run of letters with alternating case
    forms a single alphabet.
    """
    categories = [
        unicodedata.ucd_3_2_0.category(chr(code)) for code in range(limit + 1)
    ]

    def get_category(code: int) -> str:
        return (
            categories[code]
            if categories[code] in (categories[code - 1], categories[code + 1])
            else categories[code][0]
        )

    runs = (
        list(codes)
        for category, codes in groupby(range(1, limit), get_category)
        if category[0] in "LMN"
    )
    return ",".join(f"{run[0]},{run[-1] + 1}" for run in runs)


def _parse_letter(code: Column) -> Column:
    def to_symbol(insertion_idx: Column) -> Column:
        start = get(bounds, insertion_idx - 1)
        end = get(bounds, insertion_idx)
        return when(
            insertion_idx % 2 == 1, _symbol(code - start, end - start)
        ).otherwise(_symbol(lit(0), 1))

    ascii_bounds, bounds = (
        split(lit(_alphabet_boundaries(limit)), ",").cast("array<int>")
        for limit in (0x80, 0x30000)
    )
    search_bounds = when(code < 0x80, ascii_bounds).otherwise(bounds)
    return let(size(F.filter(search_bounds, lambda bound: bound <= code)), to_symbol)


def _parse_email(value: Column) -> Column:
    return transform(
        transform(
            extract_all_matches(value, _LOCAL_PART_CHAR_PATTERN),
            lambda char: F.ascii(char),
        ),
        _parse_letter,
    )


def _format_email(value: Column, symbols: Column) -> Column:
    shifts = zip_with(
        symbols, _parse_email(value)["symbol"], lambda new, old: new - old
    )
    old_chars = extract_all_matches(value, _LOCAL_PART_CHAR_PATTERN)
    new_chars = zip_with(
        old_chars, shifts, lambda old, shift: format_string("%c", F.ascii(old) + shift)
    )
    return _replace_each(value, _LOCAL_PART_CHAR_PATTERN, new_chars)


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex for any of ``patterns``, except inside a word or longer dotted number. A time may follow a date."""
    return rf"(?=[\d(+])(?<![\dA-Za-z])(?<!\d\.)(?:{'|'.join(patterns)})(?!(?!T\d\d:)[\dA-Za-z]|\.\d)"


PII_FORMATS = (
    PiiFormat(
        "email",
        EMAIL_PATTERN,
        lambda value: value.rlike(_LOCAL_PART_CHAR_PATTERN),
        _parse_email,
        _format_email,
    ),
    PiiFormat(
        "phone",
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
            r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}",
            *_COUNTRY_PHONE_PATTERNS,
            r"\+[2-9](?:[ -]?\d){7,14}",
        ),
        lambda value: size(_extract_digits(value)).between(9, 15),
        _parse_phone,
        _format_phone,
    ),
    PiiFormat(
        "card",
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
        _parse_card,
        _format_card,
    ),
    PiiFormat(
        "ssn",
        _build_number_pattern(r"\d{3}-\d\d-\d{4}"),
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        _parse_ssn,
        _format_ssn,
    ),
    PiiFormat(
        "ip",
        _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        lambda value: array_max(_numbers(value)) <= 255,
        _parse_ip,
        _format_ip,
    ),
    PiiFormat(
        "date",
        _build_number_pattern(
            r"[12]\d{3}(?:-\d\d-\d\d|/\d\d?/\d\d?)",
            r"\d\d?(?:\.\d\d?\.|/\d\d?/)[12]\d{3}",
        ),
        lambda value: _to_date(value).isNotNull(),
        _parse_date,
        _format_date,
    ),
)
