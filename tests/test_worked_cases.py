"""Small test cases with expected results computed by hand, independently of the SQL definitions."""

from datetime import date
from math import sqrt

from pytest import approx

from shoptrail.plans.journeys.searches import failed_searches
from shoptrail.plans.mining.baskets import frequent_category_sets
from shoptrail.plans.mining.page_paths import frequent_page_paths
from shoptrail.plans.reports.categories import (
    top_categories_per_city,
    top_products_per_category,
)
from shoptrail.plans.reports.users import segment_session_cube, user_activity_profile
from shoptrail.plans.tasks.comparisons import (
    distinctive_categories,
    tasks_on_historic_profiles,
    top_category_growth,
)
from shoptrail.plans.tasks.filters import task_filter_breakdown
from shoptrail.plans.upkeep.accounts import sessions_with_profile_at_start
from shoptrail.plans.upkeep.quality import action_log_audit, collapse_resent_actions
from tests.support.compare import rows
from tests.support.shop import DAY, action, at, change, task, user

USERS = [user(1), user(2, city="Brenn", age=47)]
ALDBY_TASKS = [task(first="2024-03-09", last="2024-03-09", cities=["Aldby"])]


def clicks(session_id, user_id, *category_ids, second=0):
    return [
        action(session_id, second, user_id, click_category_id=category_id)
        for category_id in category_ids
    ]


def test_category_is_distinctive_when_clicks_exceed_shop_baseline(spark, shop):
    source = shop(
        log=clicks("a", 1, 7, 7, 7, 8) + clicks("b", 2, 7, 8, 8, 8),
        users=USERS,
        tasks=ALDBY_TASKS,
    )
    actual = rows(
        distinctive_categories(spark, source),
        "category_id",
        "click_count",
        "expected_clicks",
        "surprise",
    )
    assert actual == [(7, 3, 2.0, approx(1 / sqrt(2)))]


def test_growth_compares_same_segment_with_previous_period(spark, shop):
    prior_log = (
        clicks("b", 1, 7, 7, second=-DAY)
        + clicks("c", 2, 7, second=-DAY)
        + clicks("d", 1, 8, second=-2 * DAY)
    )
    source = shop(
        log=clicks("a", 1, 7, 7, 7, 8) + prior_log, users=USERS, tasks=ALDBY_TASKS
    )
    actual = rows(
        top_category_growth(spark, source),
        "category_id",
        "click_count",
        "clicks_before",
        "growth",
    )
    assert actual == [(7, 3, 2, 0.5), (8, 1, 0, None)]


def test_snapshot_misclassifies_sessions_after_city_change(spark, shop):
    log = [
        action("before", 0, 1),
        action("after", 20, 1),
        action("new", 20, 2),
        action("again", 30, 2),
    ]
    city_changes = [change(1, 10, 1, city="Brenn"), change(2, 10, 2, city="Aldby")]
    result_df = tasks_on_historic_profiles(
        spark, shop(log=log, users=USERS, tasks=ALDBY_TASKS, changes=city_changes)
    )
    count_columns = (
        "snapshot_sessions",
        "historic_sessions",
        "missed_sessions",
        "wrongly_included",
    )
    assert rows(result_df, *count_columns) == [(2, 3, 2, 1)]


def test_joins_profile_as_of_session_start(spark, shop):
    log = [
        action("early", 9),
        action("early", 15),
        action("tied", 10),
        action("closed", 20),
    ]
    changes = [
        change(5, 10, 1, city="Corby"),
        change(4, 10, 1, city="Brenn"),
        change(3, 20, 1, "delete"),
    ]
    result_df = sessions_with_profile_at_start(
        spark, shop(log=log, users=USERS, changes=changes)
    )
    assert rows(result_df, "session_id", "change_id", "city") == [
        ("early", None, "Aldby"),
        ("tied", 5, "Corby"),
    ]


def test_retried_or_abandoned_search_counts_as_failed(spark, shop):
    searches = [("a", 0, "tae"), ("a", 1, "tea"), ("b", 0, "tae")]
    log = [
        action(session_id, second, search_keyword=keyword)
        for session_id, second, keyword in searches
    ]
    result_df = failed_searches(spark, shop(log=log + clicks("a", 1, 7, second=2)))
    assert rows(result_df) == [("tae", 2, 1, 1, "tea", 1)]


def test_filter_breakdown_counts_each_filter_independently(spark, shop):
    log = [
        *clicks("a", 1, 7),
        *clicks("b", 2, 7, 7),
        *clicks("c", 2, 8),
        action("stranger", 0, 9),
        action(None),
    ]
    source = shop(
        log=log,
        users=USERS,
        tasks=[task(cities=["Aldby"], categoryIds=["7"], startAge=["40"])],
    )
    assert rows(task_filter_breakdown(spark, source)) == [
        (1, 6, 4, 3, 3, 3, 1, 3, 3, 2, 1)
    ]


def test_audit_counts_each_data_quality_issue(spark, shop):
    log = [
        *[action(None)] * 3,
        action("a", user_id=None),
        action("a", user_id=9),
        action("a", action_time="noon"),
        action("a", -DAY, date="2024-03-09"),
        action("a", order_category_ids="1,", click_category_id=0),
        action("a", date="9 March"),
    ]
    expected = [
        (date(2024, 3, 9), 8, 3, 1, 1, 1, 1, 1, 1, 2),
        (None, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(action_log_audit(spark, shop(log=log, users=USERS))) == expected


def test_deduplicates_across_dates_and_distinguishes_empty_string_from_null(
    spark, shop
):
    log = [
        action("a", date="2024-03-10"),
        action("a"),
        action("a", date=None),
        action("a", search_keyword=""),
    ]
    actual = rows(
        collapse_resent_actions(spark, shop(log=log)),
        "log_date",
        "search_keyword",
        "copies",
    )
    assert actual == [("2024-03-09", "", 1), ("2024-03-09", None, 3)]


def test_cube_counts_distinct_users_in_each_subtotal(spark, shop):
    log = [
        *clicks("a", 1, 7, 7),
        action("b", pay_category_ids="7"),
        action("c", 0, 2),
        action("stranger", 0, 9),
    ]
    cube_rows = rows(segment_session_cube(spark, shop(log=log, users=USERS)))
    assert len(cube_rows) == 4 * 1 + 12 * 2
    assert [row for row in cube_rows if row[0] in (11, 15)] == [
        (11, None, 30, None, None, 2, 1, 3, 1),
        (11, None, 40, None, None, 1, 1, 1, 0),
        (15, None, None, None, None, 3, 2, 4, 1),
    ]


def test_activity_profile_includes_full_sessions_and_inactive_users(spark, shop):
    log = [
        *clicks("a", 1, 7),
        *clicks("a", None, 8, second=5),
        action("b", DAY, pay_category_ids="8"),
        action(None),
    ]
    assert rows(user_activity_profile(spark, shop(log=log, users=USERS))) == [
        (1, 2, 3, 1, 2, at(0), at(DAY), at(DAY), 8),
        (2, 0, 0, 0, 0, None, None, None, None),
    ]


def test_action_is_attributed_to_city_of_session_user(spark, shop):
    log = [
        *clicks("a", 1, 7),
        *clicks("a", 2, 8),
        action("a", order_category_ids="8,8"),
        *clicks("b", 2, 7),
    ]
    expected = [
        ("Aldby", 7, 1, 0, 0, 2),
        ("Aldby", 8, 1, 2, 0, 1),
        ("Brenn", 7, 1, 0, 0, 1),
    ]
    assert rows(top_categories_per_city(spark, shop(log=log, users=USERS))) == expected


def test_product_is_ranked_by_total_clicks_in_its_most_frequent_category(spark, shop):
    click_pairs = [(8, 1), (8, 1), (7, 1), (9, 2), (8, 2), (None, 2), (None, 3)]
    log = [
        action("a", click_category_id=category, click_product_id=product)
        for category, product in click_pairs
    ]
    source = shop(log=[*log, action("a", order_product_ids="2,3")])
    assert rows(top_products_per_category(spark, source)) == [
        (8, 1, 3, 0, 0, 2),
        (8, 2, 3, 1, 0, 1),
    ]


def test_frequent_itemsets_require_min_support_of_ten_baskets(spark, shop):
    baskets = ["10,2,2"] * 10 + ["2,3"] * 9 + ["4", "junk"]
    log = [
        action(f"s{i}", order_category_ids=basket) for i, basket in enumerate(baskets)
    ]
    expected = [("10", 1, 10, 0.5), ("2", 1, 19, 0.95), ("2,10", 2, 10, 0.5)]
    assert rows(frequent_category_sets(spark, shop(log=log))) == expected


def test_sequential_patterns_allow_gaps_and_ignore_page_reloads(spark, shop):
    paths = {"a": [1, 2, 1], "b": [1, 1, 2]}
    log = [
        action(session, second, page_id=page)
        for session, path in paths.items()
        for second, page in enumerate(path)
    ]
    expected = [
        ("1,1", 2, 1, 0.5),
        ("1,2", 2, 2, 1.0),
        ("1,2,1", 3, 1, 0.5),
        ("2,1", 2, 1, 0.5),
    ]
    assert rows(frequent_page_paths(spark, shop(log=log))) == expected
