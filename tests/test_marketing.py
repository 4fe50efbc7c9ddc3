"""Tests for campaign attribution, traffic alerts and spelling corrections."""

import random

from pytest import approx

from shoptrail.plans.journeys.campaigns import campaign_attribution
from shoptrail.plans.journeys.spelling import keyword_spelling_corrections
from shoptrail.plans.reports.alerts import category_traffic_alerts
from tests.support.compare import rows
from tests.support.shop import DAY, action, at


def test_purchase_is_attributed_to_touches_in_inclusive_seven_day_window(spark, shop):
    log = [
        action("old", -7 * DAY - 1, page_id=103),
        *[action(None, -7 * DAY, page_id=101)] * 2,
        action("a", 0, page_id=102, pay_category_ids="1"),
        action("a", 0, page_id=100, pay_category_ids="2"),
        action("b", 1, pay_category_ids="1"),
        action("c", 1, user_id=2, pay_category_ids="1"),
    ]
    assert rows(campaign_attribution(spark, shop(log=log))) == [
        (100, 1, 1, 0, approx(1 / 3 + 1 / 2)),
        (101, 1, 1, 0, approx(1 / 3)),
        (102, 1, 0, 2, approx(1 / 3 + 1 / 2)),
        (103, 1, 0, 0, 0.0),
        (None, 0, 1, 1, 1.0),
    ]


def test_alerts_flag_zero_traffic_as_drop_and_first_burst_as_spike(spark, shop):
    clicks = {
        1: [12, 11, 13, 12, 90, 12, 11, 0],
        2: [0] * 7 + [10],
        3: [0] * 7 + [9],
        4: [0, 2, 4, 6, 8, 10, 12, 26],
    }
    log = [
        action("a", day * DAY, click_category_id=category)
        for category, daily_counts in clicks.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    expected = [(1, at(7 * DAY), 0, 12, 1, "drop"), (2, at(7 * DAY), 10, 0, 0, "spike")]
    assert rows(category_traffic_alerts(spark, shop(log=log))) == expected


def distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def test_spelling_corrections_match_brute_force(spark, shop):
    rng = random.Random(0)
    alphabet = "abAé 茶😀"
    counts = {}
    for length in [*range(1, 15), *range(1, 15), 23, 40]:
        counts[original := "".join(rng.choices(alphabet, k=length))] = rng.choice(
            [5, 10, 25]
        )
        for _ in range(20):
            typo = original
            for _ in range(rng.randint(1, 3)):
                position = rng.randint(0, len(typo))
                typo = (
                    typo[:position]
                    + rng.choice(["", "", *alphabet])
                    + typo[position + rng.randint(0, 1) :]
                )
            counts.setdefault(typo, rng.choice([1, 1, 1, 2, 5]))

    def find_correction(keyword, count):
        candidates = [
            (distance(keyword, other), -n, other)
            for other, n in counts.items()
            if other and n >= 5 * count
        ]
        matches = [
            (other, edits, -n)
            for edits, n, other in sorted(candidates)
            if edits <= min(2, len(keyword) / 3)
        ]
        return keyword, count, *(matches[0] if matches else (None, None, None))

    source = shop(
        log=[
            action("a", search_keyword=keyword)
            for keyword, count in counts.items()
            for _ in range(count)
        ]
    )
    expected = sorted(
        find_correction(keyword, count) for keyword, count in counts.items() if keyword
    )
    assert rows(keyword_spelling_corrections(spark, source)) == expected


def test_long_keyword_is_compared_without_truncation(spark, shop):
    original = "green tea " * 400
    log = [
        action("a", search_keyword=keyword)
        for keyword in [*[original] * 5, f"x{original[:-1]}", f"{original}xyz"]
    ]
    assert rows(
        keyword_spelling_corrections(spark, shop(log=log)), "edit_distance"
    ) == [(2,), (None,), (None,)]
