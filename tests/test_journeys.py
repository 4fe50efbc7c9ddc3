"""Hand-computed edge cases for analyses that depend on event order."""

from datetime import date

import pytest

from shoptrail.plans.journeys.funnels import flow_conversion, funnel_counts
from shoptrail.plans.journeys.pages import page_entry_exit_counts, transition_metrics
from shoptrail.plans.journeys.purchases import overdue_products
from shoptrail.plans.journeys.searches import attribute_to_last_search
from shoptrail.plans.journeys.visits import sessionize_visits
from shoptrail.schemas import LOG, USERS
from shoptrail.sources.tasks import Task
from tests.support.compare import rows
from tests.support.shop import DAY, action, at, make_input_df, user

SEARCH = {"search_keyword": "tea"}
CLICK = {"click_category_id": 0}
ORDER = {"order_category_ids": "1"}
PAY = {"pay_category_ids": "2"}
MARCH = (date(2024, 3, 1), date(2024, 3, 31))


@pytest.fixture(params=[0, 500], ids=["as hot sessions", "as ordinary sessions"])
def log_of(spark, request):
    """Return a log factory. Null-timestamp padding keeps test sessions from being hot keys without affecting paths."""
    padding = [
        action(f"filler {i}", user_id=None, action_time=None, **CLICK)
        for i in range(request.param)
    ]
    return lambda actions: make_input_df(spark, LOG, [*actions, *padding])


def path(session_id, pages, interval_seconds=400):
    return [
        action(session_id, i * interval_seconds, page_id=page)
        for i, page in enumerate(pages)
    ]


def test_transitions_break_ties_by_page_and_count_duplicates(log_of):
    actions = [
        action("a", 0, page_id=2),
        action("a", 0, page_id=1),
        *[action("a", DAY, page_id=2)] * 3,
    ]
    assert rows(transition_metrics(log_of(actions))) == [
        (1, 2, 1, 1, 1.0, 0.0),
        (2, 2, 3, 1, 1.0, DAY / 3),
    ]


def test_page_flow_matches_at_any_offset_but_must_be_contiguous(spark, log_of):
    actions = (
        path("late start", [3, 3, 3, 5, 6])
        + path("gap", [3, 3, 9, 5])
        + path("copies", [3] * 9 + [5], 0)
    )
    tasks = [Task(1, *MARCH, page_flow=[3, 3, 5, 7, 3])]
    conversion = flow_conversion(
        log_of(actions), make_input_df(spark, USERS, [user(1)]), tasks
    )
    assert [row[3:] for row in rows(conversion)] == [
        (3, None),
        (3, 1.0),
        (2, 2 / 3),
        (0, 0.0),
        (0, None),
    ]


def test_funnel_stages_must_occur_in_order(spark, log_of):
    journeys = {
        "all at once": [SEARCH | CLICK | ORDER | PAY],
        "early order does not block": [ORDER, SEARCH, CLICK, ORDER, PAY, ORDER],
        "pays before the order that counts": [SEARCH, ORDER, CLICK, PAY, ORDER],
        "orders before clicking": [SEARCH, ORDER, CLICK, PAY],
        "clicks before searching": [CLICK, SEARCH, ORDER, PAY],
        "never searches": [CLICK, ORDER, PAY],
    }
    actions = [
        action(name, second, **step)
        for name, steps in journeys.items()
        for second, step in enumerate(steps)
    ]
    funnel = funnel_counts(
        log_of(actions), make_input_df(spark, USERS, [user(1)]), [Task(1, *MARCH)]
    )
    assert rows(funnel) == [(1, 6, 5, 4, 3, 2)]


def test_last_search_attribution_breaks_ties_by_smallest_keyword(log_of):
    actions = [
        action("a", 0, **CLICK),
        action("a", 1, search_keyword="b", **CLICK),
        action("a", 1, search_keyword="B"),
        action("a", DAY, **ORDER),
        action("a", DAY + 1, search_keyword="c", **PAY),
    ]
    assert rows(attribute_to_last_search(log_of(actions))) == [
        ("B", 1, 1, 1, 1, 0),
        ("b", 1, 1, 0, 0, 0),
        ("c", 1, 1, 0, 0, 1),
    ]


def test_payment_without_page_id_is_attributed_to_landing_page(spark):
    log = make_input_df(
        spark,
        LOG,
        [
            action("a", page_id=5),
            action("a", 9, page_id=None, **PAY),
            *path("b", [5, 1]),
        ],
    )
    assert rows(page_entry_exit_counts(log)) == [(1, 1, 0, 1, 0, 0), (5, 2, 2, 1, 1, 1)]


def test_payment_window_bounds_are_inclusive(spark):
    payments = {1: -1, 2: 0, 3: DAY, 4: DAY + 1}
    log = [
        action(None, second, pay_product_ids=str(product))
        for product, second in payments.items()
    ]
    log += [
        action("a", 0, order_product_ids="1,2,3,4,4"),
        action("a", 2, order_product_ids="5"),
    ]
    assert rows(
        overdue_products(make_input_df(spark, LOG, log)),
        "product_id",
        "paid_later_at",
        "still_open",
    ) == [
        (1, None, False),
        (4, at(DAY + 1), False),
        (5, None, True),
    ]


def test_new_visit_starts_only_after_gap_over_30_minutes(spark):
    log = make_input_df(
        spark,
        LOG,
        [action("a", 0), action("b", 1800), action(None, 3600), action("b", 5401)],
    )
    assert rows(sessionize_visits(log)) == [
        (1, 1, at(0), at(3600), 3, 2),
        (1, 2, at(5401), at(5401), 1, 1),
    ]
