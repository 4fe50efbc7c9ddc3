"""Tests for format-preserving, deterministic, reversible pseudonymization. All PII and keys are synthetic."""

import hashlib
import random
import re
from datetime import date, datetime, timedelta

import pytest

from shoptrail.llm.corpus import read_documents
from shoptrail.llm.pseudonyms import PII_FORMATS, pseudonymize, restore
from shoptrail.llm.queries import SECRET_CONF_KEY, pseudonymized_documents
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, sort_rows
from tests.support.compare import rows
from tests.support.plans import physical_plan

KEY = "made-up key"
PII_VALUES = {
    "email": ["Ann.Lee_42@mail.example.com", "ann.lee_42@example.org"],
    "phone": ["+1 (212) 555-0142", "212.555.0142", "+44 20 7946 0958"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["667-12-3456"],
    "ip": ["192.0.2.44", "010.001.255.100"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024"],
}
PII_NEAR_MISSES = "4111111111111112 666-12-3456 1.2.3.256 1.2.3.4.5 2023-02-29 13/01/2024 ab4111111111111111 v4.0 ...@x.org"


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


def passes_luhn(number):
    digits = re.findall("[0-9]", number)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def get_pseudonyms(spark, values, key=KEY):
    lines = [
        " ; ".join(values[start : start + 2000])
        for start in range(0, len(values), 2000)
    ]
    rewritten = rows(
        pseudonymize(make_corpus(spark, enumerate(lines)), key), "doc_id", "text"
    )
    return dict(
        zip(
            values,
            (value for _, line in rewritten for value in line.split(" ; ")),
            strict=True,
        )
    )


def test_pseudonyms_are_valid_format_preserving_and_consistent_across_notations(spark):
    values = [value for examples in PII_VALUES.values() for value in examples]
    pseudonyms = get_pseudonyms(spark, values)
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    emails, phones, cards, _, addresses, dates = (
        [pseudonyms[value] for value in examples] for examples in PII_VALUES.values()
    )
    assert emails[0].lower().replace("mail.example.com", "example.org") == emails[1]
    assert re.sub(r"\D", "", phones[0]) == "1" + phones[1].replace(".", "") and phones[
        2
    ].startswith("+44")
    assert (
        all(map(passes_luhn, cards))
        and cards[0] == cards[1].replace(" ", "")
        and cards[2].startswith("3")
    )
    assert all(
        int(octet) <= 255 for address in addresses for octet in address.split(".")
    )
    assert (
        len(set(map(datetime.strptime, dates, ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])))
        == 1
    )
    assert (
        not pseudonyms.items()
        & get_pseudonyms(spark, values, "another made-up key").items()
    )


def test_pseudonym_is_independent_of_adjacent_numbers(spark):
    card = "4111 1111 1111 1111"
    phone = "+44 20 7946 0958"
    contexts = [f"in {year} {{}} was charged" for year in range(2020, 2030)] + [
        "{} 24 hours",
        "{} 2024",
        "1 {} 1",
    ]
    pseudonyms = get_pseudonyms(
        spark,
        [
            context.format(value)
            for value in (card, phone)
            for context in ["{}", *contexts]
        ],
    )
    assert pseudonyms[card] != card and pseudonyms[phone] != phone
    assert all(
        pseudonyms[context.format(value)] == context.format(pseudonyms[value])
        for value in (card, phone)
        for context in contexts
    )
    assert any(passes_luhn(f"{year} {card}"[:19]) for year in range(2020, 2030))


def test_unicode_email_local_parts_are_fully_replaced_and_restored(spark):
    addresses = [
        "josé@example.com",
        "müller@example.com",
        "Иван.Петров@пример.рф",
        "用户名字@例子.广告",
        "a-1.2.3.4@example.com",
    ]
    pseudonyms = get_pseudonyms(spark, [*addresses, "请联系josé@example.com谢谢"])
    for address in addresses:
        (old, domain), (new, new_domain) = address.split("@"), pseudonyms[
            address
        ].split("@")
        assert new_domain == domain and [*map(str.isalnum, new)] == [
            *map(str.isalnum, old)
        ]
        assert new[:2] != old[:2] and new[-2:] != old[-2:]
    assert (
        pseudonyms["请联系josé@example.com谢谢"]
        == f"请联系{pseudonyms[addresses[0]]}谢谢"
    )
    assert rows(
        restore(make_corpus(spark, enumerate(pseudonyms.values())), KEY),
        "doc_id",
        "text",
    ) == list(enumerate(pseudonyms))


def reference_feistel(format_name, symbols, radixes):
    secret = hashlib.sha256(KEY.encode()).hexdigest() + format_name
    for round_index in range(10):
        context = [
            secret,
            round_index,
            len(symbols),
            *radixes,
            *symbols[1 - round_index % 2 :: 2],
        ]
        for i in range(round_index % 2, len(symbols), 2):
            shift = int(
                hashlib.sha256(":".join(map(str, [*context, i])).encode()).hexdigest()[
                    :15
                ],
                16,
            )
            symbols[i] = (symbols[i] + shift) % radixes[i]
    return symbols


def replace_digits(value, digits):
    remaining = iter(digits)
    return re.sub("[0-9]", lambda _: str(next(remaining)), value)


def reference_score_and_pseudonym(value):
    """Return (confidence, pseudonym) if the entire string is a valid phone number, card number or date, else None."""
    digits = list(map(int, re.findall("[0-9]", value)))
    if re.fullmatch(r"\+44( ?\d){10}|\+33( ?\d){9}", value):
        return 1, replace_digits(
            value,
            digits[:2] + reference_feistel("phone", digits[2:], [10] * len(digits[2:])),
        )
    if re.fullmatch(r"\d{13,19}|\d{4}([ -]\d{4}){3}", value) and passes_luhn(value):
        prefix_length = 1 + (digits[0] == 2)
        payload = digits[:prefix_length] + reference_feistel(
            "card", digits[prefix_length:-1], [10] * len(digits[prefix_length:-1])
        )
        return int("22" <= value[:2] <= "27" or "3" <= value[0] <= "6"), next(
            filter(
                passes_luhn,
                (
                    replace_digits(value, [*payload, check_digit])
                    for check_digit in range(10)
                ),
            )
        )
    if re.fullmatch(r"19\d\d-(0[1-9]|1[0-2])-(0[1-9]|1\d)", value):
        row, column = reference_feistel(
            "date",
            [*divmod((date.fromisoformat(value) - date(1900, 1, 1)).days, 397)],
            [92, 397],
        )
        return 1, str(date(1900, 1, 1) + timedelta(397 * row + column))
    return None


def plain_pseudonymize(whole):
    """Pseudonymize by brute force, checking every substring that neither starts nor ends inside a run of digits."""
    starts, ends = (
        [match.start() for match in re.finditer(boundary_pattern, whole)]
        for boundary_pattern in (r"(?<!\d)[+\d]", r"(?<=\d)(?!\d)")
    )
    candidates = [
        (start, end, *detection)
        for start in starts
        for end in ends
        if (detection := reference_score_and_pseudonym(whole[start:end]))
    ]
    result, cursor = "", 0
    for start, end, confidence, pseudonym in candidates:
        if start >= cursor and not any(
            start < other[0] < end and other[2] > confidence for other in candidates
        ):
            result = result + whole[cursor:start] + pseudonym
            cursor = end
    return result + whole[cursor:]


def test_adjacent_numbers_match_reference_detector_and_feistel_network(spark):
    rng = random.Random(0)

    def fill_random_digits(template):
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    def random_fragment():
        if rng.random() < 0.3:
            payload = fill_random_digits(
                rng.choice(
                    ["4### #### #### ###", "####-####-####-###", "5##############"]
                )
            )
            return next(
                filter(
                    passes_luhn,
                    (f"{payload}{check_digit}" for check_digit in range(10)),
                )
            )
        return fill_random_digits(
            rng.choice(
                [
                    "####",
                    "####",
                    "##",
                    "and",
                    "+44 ## #### ####",
                    "+33 # ## ## ## ##",
                    "19##-0#-1#",
                ]
            )
        )

    texts = [" ".join(random_fragment() for _ in range(12)) for _ in range(300)]
    actual = rows(
        pseudonymize(make_corpus(spark, enumerate(texts)), KEY), "doc_id", "text"
    )
    assert actual == list(enumerate(map(plain_pseudonymize, texts)))


def test_pseudonymization_is_bijective_within_a_format(spark):
    dates = [str(date(1900, 1, 1) + timedelta(day)) for day in range(36_524)]
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    pseudonyms = get_pseudonyms(spark, dates + addresses)
    assert sorted(pseudonyms.values()) == sorted(pseudonyms)
    assert sum(old == new for old, new in pseudonyms.items()) < 12


def test_edge_case_rows_are_unchanged_and_all_rows_round_trip(spark):
    input_rows = [
        (doc_id, f"Ünï {' and '.join(examples)}, then {PII_NEAR_MISSES}.")
        for doc_id, examples in enumerate(PII_VALUES.values())
    ]
    input_rows += [
        (6, f"{LONG_TEXT} 2001-09-30T10:00"),
        (7, "1" * 50_000 + " " + "a." * 50_000 + "@"),
    ]
    docs = make_corpus(spark, input_rows + EDGE_CASE_ROWS)
    result = rows(pseudonymize(docs, KEY))

    counts = {row[0]: row[2:] for row in result}
    for doc_id, name in enumerate(PII_VALUES):
        assert counts[doc_id] == tuple(
            len(PII_VALUES[name]) * (pii_format.name == name)
            for pii_format in PII_FORMATS
        )
    assert counts[6] == (0, 0, 0, 0, 0, 1)
    assert all(
        row[1].endswith(f"then {PII_NEAR_MISSES}.")
        for row in result
        if row[0] in range(6)
    )
    unchanged = [row for row in result if row[0] not in range(7)]
    assert unchanged == sort_rows(
        (*row[:2], 0, 0, 0, 0, 0, 0) for row in input_rows[7:] + EDGE_CASE_ROWS
    )
    restored = restore(make_corpus(spark, [row[:2] for row in result]), KEY)
    assert rows(restored, "doc_id", "text") == rows(docs, "doc_id", "text")


def test_replaces_all_pii_in_real_corpus_without_python_udfs(
    spark, medium_shop, configure
):
    configure({SECRET_CONF_KEY: KEY})
    result = pseudonymized_documents(spark, medium_shop)
    assert not re.search(f"Python|Arrow|Exchange|{KEY}", physical_plan(result))
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+")
    before, after = (
        {value for (text,) in rows(df, "text") for value in pii_pattern.findall(text)}
        for df in (read_documents(spark, medium_shop), result)
    )
    assert len(before) == len(after) > 20 and not before & after


def test_empty_corpus_returns_no_rows_and_empty_key_raises(spark):
    assert rows(pseudonymize(make_corpus(spark, []), KEY)) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_corpus(spark, []), "")
