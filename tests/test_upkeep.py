"""Tests for maintenance jobs: idempotency, recovery after interruption and out-of-order input."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from shoptrail.operators import joins
from shoptrail.plans.tasks import single
from shoptrail.plans.tasks.analysis import Analysis
from shoptrail.plans.upkeep.accounts import UserTable, user_profile_history
from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.plans.upkeep.category_totals import DailyCategoryCounts
from shoptrail.plans.upkeep.erasure import CLEANED_FOLDER, erase_closed_accounts
from shoptrail.plans.upkeep.ingest import ingest_action_feed
from shoptrail.plans.upkeep.session_table import SessionTable
from shoptrail.plans.upkeep.typed_log import load_action_log, read_typed_log
from shoptrail.schemas import FEED, LOG, SESSION_STATS, USER_CHANGES, USERS
from shoptrail.sources.tables import read_feed, read_log, read_users
from shoptrail.sources.tasks import Task
from shoptrail.storage.files import Location
from tests.support.compare import assert_matches_definition, list_data_files, rows
from tests.support.plans import physical_plan
from tests.support.results import stopped_at, unreadable
from tests.support.shop import (
    DAY,
    action,
    add_file,
    at,
    change,
    make_input_df,
    message,
    task,
    user,
)


def test_typed_log_reload_is_idempotent_and_preserves_undated_rows(spark, shop, output):
    first_batch = [
        action("a"),
        action("a"),
        action("bad", date="someday"),
        action("bad", date="someday"),
    ]
    second_batch = [action("b", DAY), action("worse", date=None)]
    for log in (first_batch, second_batch, first_batch):
        stored_df = load_action_log(spark, shop(log=log), output, strict=True)
    combined_source = shop(log=first_batch + second_batch)
    assert_matches_definition(stored_df, combined_source, "typed_actions")
    assert_matches_definition(
        load_action_log(spark, combined_source, output),
        combined_source,
        "typed_actions",
    )


def test_tasks_prune_typed_log_partitions_without_changing_results(
    spark, shop, odd_shop, output
):
    log = [
        *(row.asDict() for row in read_log(spark, odd_shop).collect()),
        action("odd", date="2024-03-09?"),
    ]
    source = shop(
        log=log,
        users=[user(user_id) for user_id in range(9)],
        tasks=[task(1, "2024-03-08", "2024-03-10")],
    )
    load_action_log(spark, source, output)
    pruned_files = [
        file
        for file in list_data_files(output)
        if not re.search("03-(08|09|10)|HIVE_DEFAULT", file.parent.name)
    ]
    with unreadable(pruned_files):
        for name in (
            "session_stats_report",
            "session_sample_extract",
            "top_categories",
            "top_sessions_per_category",
        ):
            assert_matches_definition(
                getattr(single, name)(spark, source, typed_log=output), source, name
            )

    sale_task = Task(1, date(2024, 3, 8), date(2024, 3, 10))
    plan = physical_plan(
        Analysis(
            read_typed_log(spark, output), read_users(spark, source), [sale_task]
        ).result(SESSION_STATS)
    )
    assert (
        pruned_files
        and re.search("PartitionFilters: .*log_date.* >= 2024-03-08", plan)
        and "RLIKE" not in plan
    )


@pytest.mark.parametrize(
    ("column", "value"), [("action_time", "noon"), ("pay_product_ids", "1,x")]
)
def test_strict_load_fails_on_invalid_value_and_leaves_table_unchanged(
    spark, shop, output, column, value
):
    valid_df = load_action_log(spark, shop(log=[action("a")]), output)
    with pytest.raises(Exception, match=f"Bad {column}: {value}"):
        load_action_log(
            spark, shop(log=[action("b", **{column: value})]), output, strict=True
        )
    assert rows(valid_df, "session_id") == [("a",)]


def test_ingest_resumes_after_interruption_and_is_idempotent(spark, odd_shop, output):
    ActionTable(spark, output).add_feed(
        read_feed(spark, odd_shop).where(col("message_id") < 100)
    )
    with stopped_at(
        DataFrameWriter, "parquet", lambda _, path: path.endswith("quarantine")
    ):
        ingest_action_feed(spark, odd_shop, output)
    assert_matches_definition(
        ingest_action_feed(spark, odd_shop, output), odd_shop, "ingest_action_feed"
    )
    files = list_data_files(output)
    ingest_action_feed(spark, odd_shop, output)
    assert list_data_files(output) == files


def test_ingested_actions_are_readable_as_log(spark, output):
    actions = [
        action("a", search_keyword='"as is" '),
        action(None, DAY, date="someday", order_category_ids=""),
    ]
    table = ActionTable(spark, output)
    table.add_feed(
        make_input_df(
            spark,
            FEED,
            [message(message_id, row) for message_id, row in enumerate(actions)],
        )
    )
    assert rows(read_log(spark, table.active.source)) == rows(
        make_input_df(spark, LOG, actions)
    )


def test_quarantine_preserves_raw_line(spark, output):
    # Both lines are intentionally malformed.
    messages = [
        message(1, action("a", page_id="")),
        message(2, action("a", search_keyword="stray\ttab")),
    ]
    table = ActionTable(spark, output)
    table.add_feed(make_input_df(spark, FEED, messages))
    assert rows(table.quarantine(), "message_id", "status", "line") == [
        (1, "bad_number", messages[0]["line"]),
        (2, "field_count", messages[1]["line"]),
    ]


def test_session_merge_handles_overlapping_feeds_and_interruptions(
    spark, odd_shop, output
):
    feed_df = read_feed(spark, odd_shop)
    sessions = SessionTable(spark, output)
    sessions.load(read_log(spark, odd_shop))
    for table in ("from_feed", "message"):
        with stopped_at(
            Location,
            "publish_text",
            lambda file, _, table=table: f"/{table}/" in file.path,
        ):
            sessions.add_feed(feed_df)
    assert_matches_definition(
        sessions.read().drop("feed_steps"), odd_shop, "session_rollup"
    )
    for batch_df in (
        feed_df.where(col("message_id") >= 200),
        feed_df.where(col("message_id") < 300),
        feed_df,
    ):
        sessions.add_feed(batch_df)
    assert_matches_definition(sessions.read(), odd_shop, "merge_feed_into_sessions")


def test_feed_rewrites_only_affected_partitions_without_double_counting(spark, output):
    counts = DailyCategoryCounts(spark, output)
    counts.load(
        make_input_df(
            spark,
            LOG,
            [action("a", day * DAY, click_category_id=day) for day in range(3)],
        )
    )
    initial_files = set(counts.read().inputFiles())
    feed_df = make_input_df(
        spark,
        FEED,
        [message(1, action("b", DAY, click_category_id=2, order_category_ids="1"))],
    )
    with stopped_at(Location, "publish_text", lambda file, _: "/message/" in file.path):
        counts.add_feed(feed_df)
    counts.add_feed(feed_df)
    files = list_data_files(output)
    counts.add_feed(feed_df)

    assert list_data_files(output) == files
    assert [
        "2024-03-10" in path for path in initial_files - set(counts.read().inputFiles())
    ] == [True]
    assert rows(counts.leaders(date(2024, 3, 10), date(2024, 3, 11))) == [
        (1, 1, 1, 0, 2),
        (2, 2, 0, 0, 1),
    ]


def test_small_batches_do_not_read_existing_session_or_user_files(spark, output):
    sessions = SessionTable(spark, output)
    users = UserTable(spark, output)
    sessions.load(
        make_input_df(spark, LOG, [action(f"s{day}", day * DAY) for day in range(30)])
    )
    users.load(make_input_df(spark, USERS, [user(user_id) for user_id in range(30)]))
    with unreadable(list_data_files(output)):
        sessions.add_feed(
            make_input_df(spark, FEED, [message(1, action("s3", 31 * DAY))])
        )
        users.apply(make_input_df(spark, USER_CHANGES, [change(1, 0, 3, "delete")]))
    assert rows(
        sessions.read().where("visit_length > 0"),
        "session_id",
        "step_length",
        "feed_steps",
    ) == [("s3", 2, 1)]
    assert rows(users.read(), "user_id") == [
        (user_id,) for user_id in range(30) if user_id != 3
    ]


def test_stale_update_does_not_reopen_closed_account(spark, output):
    table = UserTable(spark, output)
    table.load(make_input_df(spark, USERS, [user(1), user(2), user(3)]))
    deletes_df = make_input_df(
        spark, USER_CHANGES, [change(1, 10, 1, "delete"), change(2, 10, 2, "delete")]
    )
    for batch_df in (
        deletes_df,
        make_input_df(
            spark, USER_CHANGES, [change(3, 5, 1), change(4, 10, 2, city=None)]
        ),
        deletes_df,
    ):
        table.apply(batch_df)
    assert rows(table.read(), "user_id", "city", "last_changed_at") == [
        (2, None, at(10)),
        (3, "Aldby", None),
    ]


def test_profile_history_skips_noop_changes_and_leaves_gaps_for_closures(
    spark, shop, output
):
    changes = [
        change(1, 1000, 1, name="renamed"),
        change(2, 2000, 1, age=31),
        change(3, 2000, 1, age=32),
        change(4, 3000, 1, "delete"),
        change(5, 4000, 1, age=32),
    ]
    history_df = user_profile_history(
        spark, shop(users=[user(1)], changes=changes), output
    )
    assert rows(history_df, "version", "valid_from", "valid_to", "age") == [
        (1, None, at(2000), 30),
        (2, at(2000), at(3000), 32),
        (3, at(4000), None, 32),
    ]


def test_erasure_preserves_other_users_and_is_idempotent(spark, shop, output):
    retained_rows = [
        action("shared", user_id=2),
        action("shared", user_id=2),
        action(None, user_id=None),
    ]
    erased_rows = [
        action("shared", user_id=1),
        action("shared", user_id=None),
        action(None, user_id=1),
    ]
    retained_rows.append(action("1", user_id=None, date=""))
    changes = [change(1, 0, 1, "delete"), change(2, 0, 2, "delete"), change(3, 1, 2)]
    source = shop(log=retained_rows + erased_rows, changes=changes)
    for _ in range(2):
        assert rows(erase_closed_accounts(spark, source, output)) == [
            (date(2024, 3, 9), 6, 3, 3, 1),
            (None, 1, 0, 1, 0),
        ]

    cleaned_path = f"{output}/{CLEANED_FOLDER}"
    assert rows(read_log(spark, cleaned_path)) == rows(
        make_input_df(spark, LOG, retained_rows)
    )
    earlier_dates_df = read_log(spark, cleaned_path).where("date < '2024-03-09'")
    with unreadable(
        file for file in list_data_files(output) if "2024-03-09" in file.parent.name
    ):
        assert rows(earlier_dates_df, "session_id") == [("1",)]
    add_file(cleaned_path, USER_CHANGES, changes)
    assert rows(
        erase_closed_accounts(spark, cleaned_path, f"{output}/again"), "rows_removed"
    ) == [(0,), (0,)]
    with pytest.raises(ValueError, match="its own input"):
        erase_closed_accounts(spark, cleaned_path, output)


def test_erasure_handles_closed_accounts_above_broadcast_limit(
    spark, odd_shop, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_matches_definition(
        erase_closed_accounts(spark, odd_shop), odd_shop, "erase_closed_accounts"
    )
