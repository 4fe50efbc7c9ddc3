"""Hand-computed test cases for search suggestions, payment rate significance and time to first payment."""

from math import sqrt

from pytest import approx

from shoptrail.plans.journeys.first_payments import time_to_first_payment
from shoptrail.plans.journeys.suggestions import search_suggestions
from shoptrail.plans.tasks.significance import audience_pay_significance
from tests.support.compare import assert_matches_definition, rows
from tests.support.shop import DAY, action, task, user


def searches(keywords):
    return [
        action(f"s{i}", search_keyword=keyword) for i, keyword in enumerate(keywords)
    ]


def test_prefix_is_listed_only_if_parent_suggestions_are_truncated(spark, shop, output):
    log = [
        *searches(["tea", "tea", "teal", "team", "toy", "😀x", ""]),
        action(None, search_keyword="tab"),
    ]
    assert rows(
        search_suggestions(spark, shop(log=log + log[2:3] * 5), output, size=2)
    ) == [
        ("t", 1, "tea", 2, 4),
        ("t", 2, "teal", 1, 4),
        ("te", 1, "tea", 2, 3),
        ("te", 2, "teal", 1, 3),
        ("tea", 1, "tea", 2, 3),
        ("tea", 2, "teal", 1, 3),
        ("teal", 1, "teal", 1, 1),
        ("team", 1, "team", 1, 1),
        ("to", 1, "toy", 1, 1),
        ("😀", 1, "😀x", 1, 1),
    ]


def test_long_common_prefixes_are_fully_expanded_and_rerun_overwrites_table(
    spark, shop, output
):
    prefixes = ["a" * 8, "b" * 9, "c" * 31, "é" * 140]
    source = shop(
        log=searches(
            prefix + suffix
            for prefix in prefixes
            for suffix in ["", *map(str, range(11))]
        )
    )
    assert_matches_definition(
        search_suggestions(spark, source, output), source, "search_suggestions"
    )
    assert rows(search_suggestions(spark, shop(), output)) == []


def test_significance_drops_when_one_user_has_all_paying_sessions(spark, shop):
    def compute_significance(payers):
        log = [action(f"idle{i}", user_id=i) for i in range(60)]
        log += [
            action(f"paid{i}", user_id=payer, pay_category_ids="1")
            for i, payer in enumerate(payers)
        ]
        users = [user(i, sex="female" if i < 30 else None, age=i) for i in range(60)]
        tasks = [
            task(1, sex=["female"]),
            task(2, startAge=[0], endAge=[28]),
            task(3, "2020-01-01", "2020-01-02"),
        ]
        return rows(
            audience_pay_significance(spark, shop(log=log, users=users, tasks=tasks))
        )

    distinct_payers, too_few_users, empty_audience = compute_significance(range(10))
    assert distinct_payers == (
        1,
        40,
        30,
        0.25,
        0.0,
        approx(sqrt(10 * 0.5**2 + 20 * 0.25**2) / 40),
        True,
    )
    assert too_few_users[-2:] == (None, None) and empty_audience == (
        3,
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert compute_significance([0] * 10)[0] == (
        1,
        40,
        30,
        0.25,
        0.0,
        approx(sqrt(7.25**2 + 29 * 0.25**2) / 40),
        False,
    )


def test_non_paying_users_are_censored_at_end_of_log(spark, shop):
    first_seen = {1: 0, 2: 0, 3: 10, 4: 4 * DAY, 5: 0}
    paid_at = {1: 0, 2: DAY, 3: DAY + 10, 5: 3 * DAY, None: 5 * DAY}
    log = [action("s", second, user_id) for user_id, second in first_seen.items()]
    log += [
        action(None, second, user_id, pay_category_ids="1")
        for user_id, second in paid_at.items()
    ]
    log.append(action("s", user_id=4, action_time="never", pay_category_ids="1"))
    assert rows(time_to_first_payment(spark, shop(log=log))) == [
        (0, 5, 1, approx(0.2)),
        (DAY, 4, 2, approx(0.6)),
        (3 * DAY, 1, 1, 1.0),
    ]
