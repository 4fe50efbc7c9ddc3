"""Tests for the nightly warehouse cycle, checked against reference task queries on tables updated with plain SQL."""

import re
from datetime import date

import pytest

from shoptrail.definitions import sql_definition
from shoptrail.operators import joins
from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.plans.upkeep.day_files import DayFiles
from shoptrail.plans.upkeep.nightly import run_nightly_cycle
from shoptrail.schemas import FEED, INPUT_SCHEMAS, LOG, SESSION_DETAIL, TASKS, USERS
from shoptrail.sources.tables import read_log, create_small_df
from shoptrail.storage.files import Location
from shoptrail.storage.results import TaskTable
from shoptrail.storage.rewrites import Rewriter
from tests.support.compare import list_data_files, get_reference_rows, rows, sql
from tests.support.plans import physical_plan, count_rows_read
from tests.support.results import stopped_at, read_stored_results
from tests.support.shop import DAY, action, make_input_df, message, task, user

# Fail between writing the log and its completion marker, during erasure, and before writing the first result.
FAILURE_POINTS = [
    (Location, "publish_text", lambda file, _: file.path.endswith("load_done")),
    (DayFiles, "_overwrite"),
    (TaskTable, "replace"),
]


def to_records(table, table_rows):
    return [
        dict(zip(INPUT_SCHEMAS[table].names, row, strict=False)) for row in table_rows
    ]


@pytest.mark.parametrize(
    ("tables", "stops"), [("small_shop", []), ("odd_shop", FAILURE_POINTS)]
)
def test_nightly_cycle_matches_reference_with_and_without_failures(
    spark, request, shop, output, tables, stops
):
    source = request.getfixturevalue(tables)
    for failure_point in stops:
        with stopped_at(*failure_point):
            run_nightly_cycle(spark, source, output)
        assert not any(read_stored_results(spark, output).values())
    metrics = rows(run_nightly_cycle(spark, source, output))

    retained = get_reference_rows(source, "log_and_feed_without_closed_accounts")
    updated_source = shop(
        log=to_records(LOG, retained),
        users=to_records(USERS, get_reference_rows(source, "upsert_user_info")),
        tasks=to_records(TASKS, sql(source, "FROM task")),
    )
    actions_sql, details_sql, top_sessions_sql, metrics_sql = map(
        sql_definition,
        ("task_actions", "stored_details", "leading_sessions", "task_figures"),
    )
    assert metrics == sql(
        updated_source,
        f"""
        SELECT task_id, coalesce(in_range, 0), session_count, sampled_sessions, top_category_ids, top_session_clicks,
          coalesce(of_top_sessions, 0)
        FROM ({metrics_sql})
          LEFT JOIN (SELECT task_id, count(*) AS in_range FROM ({actions_sql}) GROUP BY ALL) USING (task_id)
          LEFT JOIN (
            SELECT task_id, count(*) AS of_top_sessions
            FROM ({details_sql}) SEMI JOIN ({top_sessions_sql}) USING (task_id, session_id) GROUP BY ALL
          ) USING (task_id)
    """,
    )
    assert read_stored_results(spark, output)[SESSION_DETAIL] == get_reference_rows(
        updated_source, "stored_details"
    )
    table = ActionTable(spark, output).active
    assert rows(read_log(spark, table.source)) == retained and {
        file_count for file_count, _ in table.sizes().values()
    } == {1}


def test_erased_rows_are_not_reloaded_and_their_session_stays_erased(spark, output):
    retained = [action("shared", user_id=2), action("other", user_id=None)]
    messages = [
        message(1, action("shared", DAY, user_id=1)),
        message(2, action("shared", user_id=None)),
    ]
    table = ActionTable(spark, output)
    closed_accounts_df = create_small_df(spark, [(1,)], "user_id long")
    table.load(
        make_input_df(spark, LOG, [*retained, action("shared", user_id=None)]),
        make_input_df(spark, FEED, messages),
    )
    table.erase(closed_accounts_df)
    table.add_feed(make_input_df(spark, FEED, messages))
    assert rows(table.active.log()) == rows(make_input_df(spark, LOG, retained))

    table.add_feed(
        make_input_df(
            spark, FEED, [message(3, action("shared", 2 * DAY, user_id=None))]
        )
    )
    table.erase(closed_accounts_df)
    assert rows(table.active.log()) == rows(make_input_df(spark, LOG, retained))


@pytest.mark.parametrize(("broadcast_rows", "shuffled"), [(2, False), (0, True)])
def test_erasing_account_with_many_sessions_does_not_force_shuffle(
    spark, output, configure, monkeypatch, broadcast_rows, shuffled
):
    retained = [action("other", user_id=None), action("s0", user_id=2)]
    plans = []
    original_run = Rewriter.run
    erased = [action("s0", user_id=None), *(action(f"s{i}") for i in range(20))]

    def capture_plan_and_run(rewriter, **kwargs):
        plans.append(physical_plan(kwargs["rows"]))
        original_run(rewriter, **kwargs)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(Rewriter, "run", capture_plan_and_run)
    table = ActionTable(spark, output)
    table.load(make_input_df(spark, LOG, retained + erased))
    table.erase(create_small_df(spark, [(1,)], "user_id long"))
    assert [bool(re.search(r"\bExchange", plan)) for plan in plans] == [shuffled]
    assert rows(table.active.log()) == rows(make_input_df(spark, LOG, retained))


def test_erasure_can_leave_table_empty(spark, output):
    table = ActionTable(spark, output)
    table.load(make_input_df(spark, LOG, [action("a"), action("a", date=None)]))
    table.erase(create_small_df(spark, [(1,)], "user_id long"))
    assert rows(table.actions()) == []


def test_erasure_scans_table_at_most_three_times(spark, output):
    table = ActionTable(spark, output)
    retained = [action("open", user_id=2), action("open", user_id=None)] * 1000
    table.load(make_input_df(spark, LOG, [*retained, action("closed", DAY)]))
    assert (
        len(retained)
        <= count_rows_read(
            spark, lambda: table.erase(create_small_df(spark, [(1,)], "user_id long"))
        )
        < 7000
    )
    assert table.actions().count() == len(retained)


def test_erasure_handles_edge_cases_in_active_and_archive_and_rewrites_only_affected_partitions(
    spark, output
):
    retained = [
        action(None, user_id=None),
        action("a", -DAY, user_id=2),
        *[action("b", date="", user_id=None)] * 2,
    ]
    erased = [
        action(None),
        *[action("a", -DAY)] * 2,
        action("a", date=None, user_id=None),
    ]
    table = ActionTable(spark, output)
    late_action = action("c", -DAY, user_id=2)
    table.load(make_input_df(spark, LOG, retained + erased))
    table.active.move_to(table.archive, date(2024, 3, 9))
    table.add_feed(
        make_input_df(
            spark,
            FEED,
            [message(1, late_action), message(2, action("a", DAY, user_id=None))],
        )
    )
    unaffected_files = list_data_files(
        f"{table.active.folder.path}/log_date=2024-03-08"
    )

    table.erase(create_small_df(spark, [(1,), (1,), (None,)], "user_id long"))
    assert rows(table.active.log().union(table.archive.log())) == rows(
        make_input_df(spark, LOG, [*retained, late_action])
    )
    assert rows(spark.read.parquet(f"{output}/erased_message")) == [(2,)]
    assert unaffected_files and unaffected_files <= list_data_files(output)


def test_nightly_metrics_count_edge_case_rows_without_rescanning_actions(
    spark, shop, output
):
    log = [action(None)] * 1000 + [
        action("a", date=date_str)
        for date_str in ("2024-02-30", "2025-01-01", "", None)
    ]
    metrics_df = run_nightly_cycle(
        spark,
        shop(log=log, users=[user(1)], tasks=[task(), task(2, "2024-04-01")]),
        output,
    )
    assert count_rows_read(spark, metrics_df.collect) < len(log)
    assert rows(metrics_df, "task_id", "action_rows") == [(1, 1001), (2, 0)]
