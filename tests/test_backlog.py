"""Tests for processing the task backlog and refreshing results after late-arriving actions."""

import pytest

from shoptrail.plans.journeys import funnels
from shoptrail.plans.tasks import comparisons, filters, lengths, rankings
from shoptrail.plans.tasks.backlog import FINISHED, REJECTED, run_task_backlog
from shoptrail.plans.tasks.refresh import refresh, refresh_stale_tasks
from shoptrail.plans.tasks.single import run_task
from shoptrail.schemas import LOG, SESSION_STATS, TOP_CATEGORIES, TOP_SESSIONS
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import TASKS_PER_PASS
from shoptrail.storage.results import TaskTable, result_tables
from tests.support.compare import assert_matches_definition, list_data_files, rows
from tests.support.plans import count_rows_read
from tests.support.results import (
    EXAMPLE_LOG,
    EXAMPLE_USERS,
    stopped_at,
    read_stored_results,
)
from tests.support.shop import DAY, action, make_input_df, message, task, user


def list_task_files(output, task_id):
    return {
        path
        for path in list_data_files(output)
        if path.parent.name == f"task_id={task_id}"
    }


def test_restart_skips_finished_tasks_and_completes_pending_tasks(
    spark, shop, output, tmp_path
):
    source = shop(
        log=EXAMPLE_LOG,
        users=EXAMPLE_USERS,
        tasks=[task(1), task(2, "never"), task(3, sex=["male"])],
    )

    def should_fail_write(_table, result, task_ids):
        return (
            task_ids == [3]
            and result.columns
            == result_tables(spark, output)[TOP_SESSIONS].read().columns
        )

    with stopped_at(TaskTable, "replace", should_fail_write):
        run_task_backlog(spark, source, output, tasks_per_pass=2)
    assert rows(spark.read.parquet(f"{output}/{FINISHED}")) == [(1,)]
    files_before = list_task_files(output, 1)

    assert_matches_definition(
        run_task_backlog(spark, source, output), source, "run_task_backlog"
    )
    assert list_task_files(output, 1) == files_before
    assert rows(spark.read.parquet(f"{output}/{REJECTED}")) == [
        (2, "startDate is missing or no valid date")
    ]

    sequential_output = str(tmp_path / "one_by_one")
    for task_id in (1, 3):
        run_task(spark, source, sequential_output, task_id)
    assert read_stored_results(spark, output) == read_stored_results(
        spark, sequential_output
    )


def test_refresh_overwrites_only_stale_tasks_even_with_empty_results(
    spark, shop, output
):
    log = [
        action("old", -DAY, click_category_id=1),
        action("new", 0, click_category_id=2),
    ]
    source = shop(
        log=log,
        users=[user(1)],
        tasks=[task(1, last="2024-03-08"), task(2, first="2024-03-09")],
    )
    run_task_backlog(spark, source, output)
    files_before = list_task_files(output, 1)

    late_df = make_input_df(
        spark, LOG, [action("new", 5, user_id=0), action(None, -DAY)]
    )
    tables = {
        name: result_tables(spark, output)[name]
        for name in (SESSION_STATS, TOP_CATEGORIES)
    }
    for _ in range(2):
        refresh(
            read_log(spark, source),
            late_df,
            read_users(spark, source),
            read_tasks(spark, source),
            tables,
        )
        assert rows(tables[SESSION_STATS].read(), "task_id", "session_count") == [
            (1, 1),
            (2, 0),
        ]
        assert rows(tables[TOP_CATEGORIES].read()) == [(1, 1, 1, 0, 0)]
        assert list_task_files(output, 1) == files_before


def test_pre_and_post_refresh_results_share_two_log_scans(spark, shop):
    log = [action("a", click_category_id=1)] * 2000
    feed = [message(1, action("b", click_category_id=2))]
    source = shop(log=log, users=[user(1)], feed=feed)
    summary = []
    rows_read = count_rows_read(
        spark, lambda: summary.extend(rows(refresh_stale_tasks(spark, source)))
    )
    assert summary == [(1, 1, True, 1, 2, "1", "1,2")]
    assert len(log) <= rows_read < 3 * len(log)


def test_edge_case_late_actions_count_only_after_refresh_in_every_batch(spark, shop):
    log = [
        *[action("passes", -DAY, click_category_id=1)] * 2,
        action("fails", -DAY, click_category_id=2),
        action("signs in", user_id=None, order_category_ids="3,3,x"),
        action("unchanged", click_category_id=4, action_time=None),
        action(None, click_category_id=5),
    ]
    late = [
        action("passes", search_keyword="tea"),
        action("fails", user_id=0),
        *[action("signs in", click_category_id=6)] * 2,
        action("unchanged", date=None, click_category_id=7),
        action(None, -DAY, click_category_id=8),
    ]
    tasks = [task(1), task(2, keywords=["tea"]), task(3, last="2024-03-08")]
    tasks += [
        *(task(4 + i, "never") for i in range(TASKS_PER_PASS)),
        task(100, first="2024-03-09"),
    ]
    source = shop(
        log=log,
        users=[user(1)],
        tasks=tasks,
        feed=[message(*entry) for entry in enumerate(late)] * 2,
    )
    assert_matches_definition(
        refresh_stale_tasks(spark, source), source, "refresh_stale_tasks"
    )


def test_refresh_without_late_actions_reports_all_stored_tasks_as_unchanged(
    spark, shop, output
):
    for task_id in (1, 2):
        source = shop(
            log=[action("a", click_category_id=task_id)],
            users=[user(1)],
            tasks=[task(task_id)],
        )
        summary = rows(refresh_stale_tasks(spark, source, output))
    assert summary == [(1, 0, False, 1, 1, "1", "1"), (2, 0, False, 1, 1, "2", "2")]


@pytest.mark.parametrize(
    "job",
    [
        comparisons.top_category_growth,
        filters.task_filter_breakdown,
        funnels.page_flow_conversion,
        funnels.purchase_funnel,
        lengths.session_length_histograms,
        rankings.top_session_actions,
        refresh_stale_tasks,
    ],
)
def test_job_returns_no_rows_without_runnable_tasks(spark, shop, job):
    assert job(
        spark, shop(log=EXAMPLE_LOG, users=EXAMPLE_USERS, tasks=[task(1, "never")])
    ).isEmpty()
