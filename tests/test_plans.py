"""Tests for the physical plans of queries that are performance-critical at scale."""

import re
from dataclasses import replace
from datetime import date

import pytest

from shoptrail.plans.journeys.pages import page_transitions
from shoptrail.plans.reports.sessions import session_rollup
from shoptrail.plans.tasks.analysis import Analysis
from shoptrail.plans.tasks.filters import filter_sessions
from shoptrail.schemas import LOG, RESULT_SCHEMAS, TOP_CATEGORIES, TOP_SESSIONS
from shoptrail.sources.tables import read_log, read_users
from shoptrail.sources.tasks import Task
from tests.support.compare import rows
from tests.support.plans import physical_plan
from tests.support.results import EXAMPLE_LOG, EXAMPLE_USERS
from tests.support.shop import task

TASK = Task(
    1, date(2024, 3, 8), date(2024, 3, 10), start_age=18, end_age=60, sex="male"
)


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def find_log_scans(plan):
    return [block for block in plan.split("\n\n") if f"{LOG}.parquet" in block]


@pytest.fixture
def analysis(spark, small_shop, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Analysis(read_log(spark, small_shop), read_users(spark, small_shop), [TASK])


@pytest.mark.parametrize("table", RESULT_SCHEMAS)
def test_task_queries_push_down_filters_and_stay_distributed(analysis, table):
    plan = physical_plan(analysis.result(table))
    assert find_log_scans(plan)
    for scan in find_log_scans(plan):
        assert (
            "GreaterThanOrEqual(date,2024-03-08), LessThanOrEqual(date,2024-03-10)"
            in scan
        )
    assert "GreaterThanOrEqual(age,18)" in plan and "EqualTo(sex,male)" in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert all(
        "hour_sessions" in block
        for block in plan.split("\n\n")
        if "SinglePartition" in block
    )


def test_category_ranking_prunes_unused_columns(analysis):
    scans = "".join(find_log_scans(physical_plan(analysis.result(TOP_CATEGORIES))))
    assert "click_category_id" in scans
    assert not re.search("action_time|search_keyword|product|page_id", scans)


def test_top_n_limit_is_applied_before_shuffle(analysis):
    plan = physical_plan(analysis.result(TOP_SESSIONS))
    assert re.search(r"click_count#\d+L DESC.*row_number\(\), 10, Partial", plan)


def test_category_mentions_are_joined_before_aggregation(analysis):
    plan = physical_plan(analysis.result(TOP_CATEGORIES))
    assert (
        "hashpartitioning(date" not in plan
        and get_plan_operators(plan).count("Exchange") <= 7
    )


def test_session_mentions_are_not_duplicated_for_identical_tasks(analysis):
    multi_task = Analysis(
        analysis.log,
        analysis.users,
        [replace(TASK, task_id=task_id) for task_id in range(63)],
    )
    assert multi_task.session_mentions.count() == analysis.session_mentions.count() > 0
    assert rows(multi_task.category_counts.drop("task_id")) == sorted(
        rows(analysis.category_counts.drop("task_id")) * 63
    )


def test_all_tasks_share_one_log_scan(spark, small_shop):
    assert len(find_log_scans(physical_plan(filter_sessions(spark, small_shop)))) == 1


def test_tasks_with_same_date_range_avoid_nested_loop_join(spark, shop):
    source = shop(
        log=EXAMPLE_LOG,
        users=EXAMPLE_USERS,
        tasks=[task(1, sex=["male"]), task(2, sex=["female"])],
    )
    assert "NestedLoop" not in physical_plan(filter_sessions(spark, source))


def test_session_rollup_uses_partial_aggregation_and_one_shuffle(spark, small_shop):
    plan = physical_plan(session_rollup(spark, small_shop))
    assert get_plan_operators(plan).count("Exchange") == 1
    assert "partial_min" in plan


def test_only_hot_sessions_are_partitioned_by_time_slice(spark, medium_shop, odd_shop):
    unskewed_plan = physical_plan(page_transitions(spark, medium_shop))
    assert len(re.findall(r"hashpartitioning\(session_id", unskewed_plan)) == 1
    assert "_slice" not in unskewed_plan
    assert re.search(
        r"hashpartitioning\(session_id#\d+, _slice",
        physical_plan(page_transitions(spark, odd_shop)),
    )
