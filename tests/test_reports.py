"""Edge-case tests for the full-log reports, with hand-computed expected values."""

from datetime import date

from shoptrail.operators.sessions import timed_sessions
from shoptrail.plans.reports.categories import (
    daily_rank_changes,
    rank_with_and_without_robots,
)
from shoptrail.plans.reports.traffic import daily_metrics, hourly_peak_concurrency
from shoptrail.plans.reports.users import cohort_retention, rolling_user_counts
from shoptrail.schemas import LOG
from tests.support.compare import rows
from tests.support.shop import DAY, action, at, make_input_df


def make_log_from_spans(spark, spans):
    return make_input_df(
        spark,
        LOG,
        [action(f"s{i}", second) for i, span in enumerate(spans) for second in span],
    )


def test_peak_concurrency_includes_sessions_started_in_previous_hour(spark):
    log_df = make_log_from_spans(
        spark, [(10, 3600), (20, 3700), (20, 20), (4000, 9000)]
    )
    assert rows(hourly_peak_concurrency(timed_sessions(log_df))) == [
        (at(0), 3, 3, at(20)),
        (at(3600), 1, 2, at(3600)),
    ]


def test_median_is_interpolated_for_even_counts(spark):
    log_df = make_log_from_spans(
        spark,
        [(0, 0), (0, 1), (0, 4), (0, 90), (DAY, DAY), (DAY, DAY + 7), (DAY, DAY + 7)],
    )
    assert [row[-1] for row in rows(daily_metrics(log_df))] == [2.5, 7.0]


def test_rolling_windows_end_on_report_date(spark):
    log_df = make_input_df(
        spark, LOG, [action(None, day * DAY, user_id=day) for day in (0, 6, 7, 27, 28)]
    )
    assert [row[3:] for row in rows(rolling_user_counts(log_df))] == [
        (1, 1),
        (2, 2),
        (2, 3),
        (1, 4),
        (2, 4),
    ]


def test_cohort_retention_includes_weeks_with_no_active_users(spark):
    log_df = make_input_df(
        spark,
        LOG,
        [
            action(None, 0, user_id=1),
            action(None, DAY, user_id=2),
            action(None, 9 * DAY),
        ],
    )
    monday = date(2024, 3, 4)
    assert rows(cohort_retention(log_df)) == [
        (monday, 0, 2, 2, 1.0),
        (monday, 1, 2, 0, 0.0),
        (monday, 2, 2, 1, 0.5),
    ]


def test_previous_rank_uses_full_ranking_of_previous_calendar_day(spark):
    clicks = [(0, 1), (0, 2), (0, 3), (1, 3), (3, 3)]
    log_df = make_input_df(
        spark,
        LOG,
        [
            action(None, day * DAY, click_category_id=category)
            for day, category in clicks
        ],
    )
    assert [row[-2:] for row in rows(daily_rank_changes(log_df, size=1))] == [
        (None, None),
        (3, 2),
        (None, None),
    ]


def test_bots_are_detected_by_action_count_or_rate(spark):
    steps_and_seconds = [(30, 0), (31, 61), (31, 62), (1000, 2000), (1001, 9000)]
    log = [
        action(f"s{category}", seconds if step else 0, click_category_id=category)
        for category, (steps, seconds) in enumerate(steps_and_seconds)
        for step in range(steps)
    ]
    ranking_df = rank_with_and_without_robots(make_input_df(spark, LOG, log))
    assert [row[-3:] for row in rows(ranking_df)] == [
        (0, 3, 5),
        (31, 4, 3),
        (0, 2, 4),
        (0, 1, 2),
        (1001, 5, 1),
    ]
