"""Tests for the four task analyses, using datasets small enough to verify by hand."""

from collections import Counter
from pathlib import Path

import pytest

from shoptrail.operators.sampling import draw_stratified_sample, hourly_quotas
from shoptrail.plans.tasks import filters, lengths, rankings, samples, single
from shoptrail.schemas import (
    RESULT_SCHEMAS,
    SESSION_DETAIL,
    SESSION_SAMPLE,
    SESSION_STATS,
    TOP_CATEGORIES,
    TOP_SESSIONS,
)
from shoptrail.sources.tables import create_small_df
from shoptrail.sources.tasks import TASKS_PER_PASS, TaskError
from tests.support.compare import rows
from tests.support.results import EXAMPLE_LOG, EXAMPLE_USERS, read_stored_results
from tests.support.shop import DAY, action, at, task, user


def starts(spark, offsets):
    sessions = [(1, f"s{i}", at(offset)) for i, offset in enumerate(offsets)]
    return create_small_df(
        spark, sessions, "task_id long, session_id string, start_time timestamp_ntz"
    )


def test_run_task_writes_all_five_result_tables(spark, shop, output):
    summary_df = single.run_task(
        spark, shop(log=EXAMPLE_LOG, users=EXAMPLE_USERS), output
    )
    assert rows(summary_df) == [(1, 4, 4, "1,12,0,2,3", 4, 5, 10, 11)]

    results = read_stored_results(spark, output)
    assert results[SESSION_STATS] == [
        (1, 4, 0.25, 0, 0, 0.25, 0, 0, 0, 0, 0.25, 0.75, 0.25, 0, 0, 0, 0)
    ]
    assert results[SESSION_SAMPLE] == [
        (1, "s1", "2024-01-01 07:00:00", "green tea,tea", "1,12"),
        (1, "s2", "2024-01-01 07:10:00", None, "1"),
        (1, "s3", "2024-01-01 09:00:00", None, None),
        (1, "s4", "2024-01-01 23:59:00", None, "0"),
    ]
    assert results[TOP_CATEGORIES] == [
        (1, 0, 1, 0, 0),
        (1, 1, 3, 1, 0),
        (1, 2, 0, 2, 0),
        (1, 3, 0, 0, 1),
        (1, 12, 1, 1, 1),
    ]
    assert results[TOP_SESSIONS] == [
        (1, 0, "s4", 1),
        (1, 1, "s1", 1),
        (1, 1, "s2", 2),
        (1, 12, "s1", 1),
    ]
    assert Counter(row[2] for row in results[SESSION_DETAIL]) == {
        "s1": 4,
        "s2": 3,
        "s3": 1,
        "s4": 3,
    }


FILTER_CASES = [
    ({"startAge": ["20"], "endAge": ["30"]}, ["s1", "s2"]),
    ({"startAge": ["31"]}, ["s1", "s2", "s3", "s4"]),
    ({"startAge": ["31"], "endAge": ["20"]}, []),
    ({"professionals": ["teacher,pilot"]}, ["s1", "s3"]),
    ({"cities": ["city1", "city2"]}, ["s1"]),
    ({"cities": [""], "sex": []}, ["s1", "s2", "s3", "s4"]),
    ({"cities": [","]}, []),
    ({"cities": ["city2"], "sex": ["male"]}, ["s3"]),
    ({"keywords": ["tea"], "categoryIds": ["1"]}, ["s1"]),
    ({"keywords": ["green"]}, []),
    ({"categoryIds": ["0"]}, ["s4"]),
    ({"categoryIds": ["2,3"]}, []),
    ({"categoryIds": ["x"]}, []),
]


def test_filters_sessions_across_multiple_task_batches(spark, shop):
    cases = list(enumerate(FILTER_CASES * 6))
    assert len(cases) > TASKS_PER_PASS
    source = shop(
        log=EXAMPLE_LOG,
        users=EXAMPLE_USERS,
        tasks=[task(i, **fields) for i, (fields, _) in cases],
    )
    assert rows(filters.filter_sessions(spark, source), "task_id", "session_id") == [
        (i, session_id) for i, (_, expected_ids) in cases for session_id in expected_ids
    ]


@pytest.mark.parametrize(("fields", "passing"), FILTER_CASES)
def test_filters_sessions_for_single_task(spark, shop, fields, passing):
    source = shop(log=EXAMPLE_LOG, users=EXAMPLE_USERS, tasks=[task(**fields)])
    assert [
        session_id
        for (session_id,) in rows(filters.filter_sessions(spark, source), "session_id")
    ] == passing


def test_date_range_truncates_session(spark, shop):
    source = shop(
        log=EXAMPLE_LOG,
        users=EXAMPLE_USERS[3:],
        tasks=[task(1), task(2, last="2024-01-01")],
    )
    assert rows(filters.filter_sessions(spark, source)) == [
        (1, "s4", 4, 1801, 3),
        (2, "s4", 4, 31, 2),
    ]


def test_histogram_bucket_boundaries(spark, shop):
    durations = [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
    ]
    step_counts = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    log = [
        action(f"visit {duration}", offset)
        for duration in durations
        for offset in (0, duration)
    ]
    log += [
        action(f"steps {step_count}", action_time=None)
        for step_count in step_counts
        for _ in range(step_count)
    ]
    histograms_df = lengths.session_length_histograms(
        spark, shop(log=log, users=[user(1)])
    )
    counts = dict(rows(histograms_df, "bucket", "session_count"))
    assert counts == dict.fromkeys(counts, 2) | {
        "30m": 1,
        "60": 1,
        "1_3": 2 + len(durations),
    }


def test_rankings_break_ties_by_lowest_id_without_exceeding_top_n(spark, shop):
    log = [
        action(f"s{session:02}", click_category_id=category)
        for session in range(12)
        for category in range(12)
    ]
    ranked_df = rankings.all_tasks_rankings(spark, shop(log=log, users=[user(1)]))
    assert rows(
        ranked_df, "category_rank", "category_id", "session_rank", "session_id"
    ) == [
        (category + 1, category, session + 1, f"s{session:02}")
        for category in range(10)
        for session in range(10)
    ]


def test_categories_sort_by_clicks_then_orders_then_payments(spark, shop):
    counts = {1: (2, 3, 9), 2: (3, 0, 0), 3: (2, 4, 1), 4: (2, 4, 2)}
    log = []
    for category, (clicks, orders, payments) in counts.items():
        log += [action("a", click_category_id=category)] * clicks
        log.append(
            action(
                "a",
                order_category_ids=f"{category}," * orders,
                pay_category_ids=f"{category}," * payments,
            )
        )
    sorted_df = rankings.categories_sorted(spark, shop(log=log, users=[user(1)]))
    assert [row.category_id for row in sorted_df.collect()] == [2, 4, 3, 1]


def test_quotas_are_floored_in_double_precision(spark):
    assert rows(
        hourly_quotas(starts(spark, [0] * 29 + [3600] * 71)), "start_hour", "quota"
    ) == [(12, 28), (13, 71)]


def test_sample_is_empty_when_day_count_exceeds_sample_size(spark, shop):
    source = shop(
        log=[action(f"s{day}", day * DAY) for day in range(101)], users=[user(1)]
    )
    assert samples.stratified_session_sample(spark, source).isEmpty()


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sessions_df = starts(spark, [0] * 750 + [3600] * 250)
    sampled_rows = rows(draw_stratified_sample(sessions_df))
    assert Counter(int(session_id[1:]) < 750 for _, session_id in sampled_rows) == {
        True: 75,
        False: 25,
    }
    assert rows(draw_stratified_sample(sessions_df.repartition(7))) == sampled_rows
    assert (
        len(set(rows(draw_stratified_sample(sessions_df, seed=7))) & set(sampled_rows))
        < 30
    )


def test_rerun_overwrites_only_its_task_partition_even_with_empty_results(
    spark, shop, output
):
    tasks = [task(1), task(2)]
    source = shop(log=EXAMPLE_LOG, users=EXAMPLE_USERS, tasks=tasks)
    single.run_task(spark, source, output, task_id=2)
    task2_rows = read_stored_results(spark, output)
    single.run_task(spark, source, output, task_id=1)
    combined_rows = read_stored_results(spark, output)

    single.run_task(spark, source, output, task_id=1)
    assert read_stored_results(spark, output) == combined_rows

    summary_df = single.run_task(spark, shop(tasks=tasks), output, task_id=1)
    assert rows(summary_df) == [(1, 0, 0, None, 0, 0, 0, 0)]
    empty_report = [(1, 0, *[None] * 15)]
    assert read_stored_results(spark, output) == task2_rows | {
        SESSION_STATS: empty_report + task2_rows[SESSION_STATS]
    }


def test_empty_results_expose_declared_columns_to_plain_parquet_reader(
    spark, empty_shop, output
):
    single.run_task(spark, empty_shop, output)
    for name, schema in RESULT_SCHEMAS.items():
        assert spark.read.parquet(f"{output}/{name}").columns == [
            *schema.names[1:],
            "task_id",
        ]


def test_unknown_task_fails_before_any_write(spark, shop, output):
    with pytest.raises(TaskError):
        single.run_task(spark, shop(), output, task_id=404)
    assert not Path(output).exists()


def test_write_error_fails_job(spark, shop, output):
    Path(output).mkdir()
    (Path(output) / TOP_SESSIONS).write_text("a file where the table's folder belongs")
    with pytest.raises(Exception, match=TOP_SESSIONS):
        single.run_task(spark, shop(log=EXAMPLE_LOG, users=EXAMPLE_USERS), output)
