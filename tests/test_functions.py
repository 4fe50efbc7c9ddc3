"""Tests for the column expressions that parse raw log fields. The malformed values are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from shoptrail.functions import clock, lists
from shoptrail.functions.buckets import rounded_ratio
from shoptrail.sources.tables import create_small_df
from tests.support.compare import rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(function, values, data_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(rows(input_df.withColumn("result", function(col("value")))))

    return apply


def test_date_parsing_requires_valid_date_in_exact_format(evaluate):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-3-09",
        "2024/03/09",
        "2024-03-09\n",
        " 2024-03-09",
        "2024",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate(clock.valid_date, expected) == expected


def test_timestamp_parsing_is_strict_except_for_single_digit_hours(evaluate):
    invalid_times = [
        "T07:05:09",
        " 7:05",
        " 7:5:09",
        " 24:00:00",
        " 23:59:60",
        "  7:05:09",
        " 7:05:09.1",
        " 7:05:09Z",
    ]
    expected = {
        "2024-03-09 7:05:09": datetime(2024, 3, 9, 7, 5, 9),
        "2024-03-09 07:05:09": datetime(2024, 3, 9, 7, 5, 9),
        **{f"2024-03-09{text}": None for text in invalid_times},
    }
    assert evaluate(clock.valid_time, expected) == expected


def test_time_functions_ignore_dst_gap_in_session_time_zone(evaluate):
    time = datetime(2024, 3, 10, 2, 30)

    def apply_to_time(function):
        return evaluate(function, [time], "timestamp_ntz")[time]

    assert apply_to_time(clock.hour_start) == datetime(2024, 3, 10, 2)
    assert apply_to_time(clock.hour_label) == "2024-03-10_02"
    assert apply_to_time(clock.week_start) == date(2024, 3, 4)
    assert (
        apply_to_time(
            lambda value: clock.from_epoch_seconds(clock.to_epoch_seconds(value))
        )
        == time
    )
    assert (
        apply_to_time(
            lambda value: clock.seconds_between(
                value, clock.start_of_day(date(2024, 3, 11))
            )
        )
        == 77_400
    )


def test_id_list_parsing_matches_reference_parser(evaluate):
    rng = random.Random(0)
    boundary_ids = [
        sign * 2**63 + step * 10**power
        for sign in (1, -1)
        for step in (-1, 0, 1)
        for power in range(20)
    ]
    tokens = [
        "",
        "x",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "-",
        "1-",
        "1.5",
        "１",
        "0",
        "-0",
        "0" * 30 + "7",
        *map(str, boundary_ids),
    ]
    texts = {*tokens, *(",".join(rng.choices(tokens, k=4)) for _ in range(500))}

    def parse_ids(text):
        numbers = [
            int(token) for token in text.split(",") if re.fullmatch("-?[0-9]+", token)
        ]
        return [number for number in numbers if -(2**63) <= number < 2**63]

    assert evaluate(lists.ids, texts) == {text: parse_ids(text) for text in texts}
    assert evaluate(lists.has_id, texts) == {
        text: bool(parse_ids(text)) for text in texts
    }
    malformed = {
        text for text in texts if text and len(parse_ids(text)) <= text.count(",")
    }
    assert evaluate(lists.has_junk, texts) == {
        text: text in malformed for text in texts
    }
    assert evaluate(lists.is_id, tokens) == {
        token: bool(parse_ids(token)) for token in tokens
    }


def test_long_id_list_is_parsed_without_truncation(evaluate):
    numbers = list(range(50_000))
    text = ",".join(map(str, numbers))
    assert evaluate(lists.ids, [text]) == {text: numbers}
    assert evaluate(lists.has_junk, [text, None]) == {text: False, None: False}


def test_ratio_rounds_half_up(spark):
    input_df = create_small_df(
        spark, [(3, 40), (29, 200), (1, 3), (0, 0)], "part long, whole long"
    )
    result_df = input_df.withColumn("share", rounded_ratio("part", "whole"))
    assert rows(result_df) == [
        (0, 0, None),
        (1, 3, 0.33),
        (3, 40, 0.08),
        (29, 200, 0.15),
    ]
