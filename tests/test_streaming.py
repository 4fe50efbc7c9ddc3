"""Tests for the streaming jobs with multiple micro-batches, out-of-order input, and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.upkeep.session_table import SessionTable
from shoptrail.schemas import FEED, LOG
from shoptrail.storage import batch_table
from shoptrail.storage.files import Location
from shoptrail.storage.results import TaskTable
from shoptrail.streaming import (
    blacklist,
    feed,
    keyed_state,
    live_sessions,
    live_tasks,
    orders,
    windows,
)
from shoptrail.streaming.runner import StreamOptions
from tests.support.compare import assert_matches_definition, list_data_files, rows
from tests.support.odd_shop import make_edge_case_tables
from tests.support.plans import physical_plan
from tests.support.results import stopped_at, unreadable
from tests.support.shop import DAY, action, add_file, at, message, task, user

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

STREAMS = [
    (feed, "stream_feed_ingest", "stream_feed_ingest"),
    (windows, "stream_hourly_category_counts", "stream_hourly_category_counts"),
    (windows, "stream_trending_keywords", "stream_trending_keywords"),
    (windows, "stream_city_traffic", "stream_city_traffic"),
    (orders, "stream_order_payments", "stream_order_payments"),
    (live_sessions, "stream_session_timeouts", "stream_session_timeouts"),
    (live_sessions, "stream_session_rollup", "session_rollup"),
    (live_tasks, "stream_task_report", "stream_task_report"),
    (live_tasks, "stream_task_top_categories", "top_categories"),
    (blacklist, "stream_click_blacklist", "stream_click_blacklist"),
]


def fail_after_second_batch(run_stream):
    """Wrap run_stream to fail after the second batch is written but before Spark commits it, so a restart replays it."""

    def run(stream, folder, handle, options, **kwargs):
        def handle_then_fail(batch_id, batch_df):
            handle(batch_id, batch_df)
            if batch_id == 1:
                raise OSError("stopped by the test")

        run_stream(stream, folder, handle_then_fail, options, **kwargs)

    return run


@pytest.mark.parametrize(
    ("module", "name", "definition"), STREAMS, ids=[name for _, name, _ in STREAMS]
)
def test_stream_matches_reference_after_out_of_order_batches_and_restart(
    spark, shop, output, monkeypatch, module, name, definition
):
    tables = make_edge_case_tables(seed=2, days=range(-1, 2))
    source = shop(
        users=tables["users"],
        tasks=tables["tasks"],
        log=tables["log"][::3],
        feed=tables["feed"][::3],
    )
    for offset in (1, 2):
        add_file(source, LOG, tables["log"][offset::3])
        add_file(source, FEED, tables["feed"][offset::3])

    job = getattr(module, name)
    monkeypatch.setattr(batch_table, "REWRITE_BATCHES", 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        runner = module if hasattr(module, "run_stream") else keyed_state
        patch.setattr(runner, "run_stream", fail_after_second_batch(runner.run_stream))
        job(spark, source, output, ONE_FILE_PER_BATCH)
    assert_matches_definition(
        job(spark, source, output, ONE_FILE_PER_BATCH), source, definition
    )


@pytest.mark.parametrize(
    ("module", "name", "definition"),
    STREAMS[4:],
    ids=[name for _, name, _ in STREAMS[4:]],
)
def test_incremental_batch_does_not_read_or_rewrite_history(
    spark, shop, output, module, name, definition
):
    def make_purchase(session, second):
        return action(
            session,
            second,
            click_category_id=second % 7,
            order_product_ids="1,2",
            pay_product_ids="1",
        )

    history = [make_purchase(f"s{i % 500}", i // 20 * DAY + i % 20) for i in range(600)]
    source = shop(
        log=history,
        users=[user(1)],
        feed=[message(*id_and_action) for id_and_action in enumerate(history)],
    )
    job = getattr(module, name)
    job(spark, source, output)
    existing_files = list_data_files(output)

    batch = [make_purchase("s0", 31 * DAY), make_purchase("new", 31 * DAY)]
    add_file(source, LOG, batch)
    add_file(
        source,
        FEED,
        [message(*id_and_action) for id_and_action in enumerate(batch, 600)],
    )
    # The job may read only the small per-task totals and results.
    with unreadable(
        file for file in existing_files if not re.search("/total/|/task_id=", str(file))
    ):
        result_df = job(spark, source, output)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(output) - existing_files
        )
        <= 30
    )
    assert_matches_definition(result_df, source, definition)


def test_in_order_batches_across_midnight_do_not_trigger_recount(
    spark, shop, output, monkeypatch
):
    seconds = [0, DAY // 2 + 600, DAY // 2 - 60, DAY // 2 + 10_200]
    messages = [
        message(i, action("a", second, click_category_id=1), 900)
        for i, second in enumerate(seconds)
    ]
    source = shop(feed=messages[:2])
    add_file(
        source,
        FEED,
        [
            *messages[2:],
            message(9, action("replayed", -9 * DAY, click_category_id=1), 10 * DAY),
        ],
    )
    monkeypatch.setattr(windows.WindowedCount, "_recount", None)
    counts_df = windows.stream_hourly_category_counts(
        spark, source, output, ONE_FILE_PER_BATCH
    )
    assert_matches_definition(counts_df, source, "stream_hourly_category_counts")


def test_session_is_counted_only_while_it_matches_task_filters(spark, shop, output):
    log = [
        action("a", click_category_id=1),
        action("b", search_keyword="tea", click_category_id=2),
    ]
    source = shop(log=log, users=[user(1)], tasks=[task(keywords=["tea"])])

    def run_ranking():
        return rows(
            live_tasks.stream_task_top_categories(spark, source, output),
            "category_id",
            "click_count",
        )

    assert run_ranking() == [(2, 1)]
    add_file(source, LOG, [action("a", search_keyword="tea", click_category_id=1)])
    with stopped_at(TaskTable, "replace"):
        run_ranking()
    assert run_ranking() == [(1, 2), (2, 1)]
    add_file(source, LOG, [action("a", user_id=0, click_category_id=2)])
    with stopped_at(Location, "publish_text"):
        run_ranking()
    assert run_ranking() == [(2, 1)]


@pytest.mark.parametrize(
    "job", [live_tasks.stream_task_report, live_tasks.stream_task_top_categories]
)
def test_streaming_task_does_not_use_python_workers(
    spark, shop, output, monkeypatch, capsys, job
):
    original_write = DataFrameWriter.parquet
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: print(physical_plan(writer._df))
        or original_write(writer, path),
    )
    monkeypatch.setattr(
        StreamingQuery, "stop", lambda query: query.explain() or original_stop(query)
    )
    job(spark, shop(log=[action("a", click_category_id=1)], users=[user(1)]), output)
    plans = capsys.readouterr().out
    assert "StateStoreSave" in plans and not re.search("Python|Arrow|Pandas", plans)


def test_out_of_order_action_merges_two_session_windows(spark, shop, output):
    source = shop(
        feed=[
            message(1, action("a", 0)),
            message(2, action("a", 3600, pay_category_ids="1")),
        ]
    )
    assert live_sessions.stream_session_timeouts(spark, source, output).count() == 2
    add_file(source, FEED, [message(3, action("a", 1800, user_id=0), delay=3000)])
    assert rows(live_sessions.stream_session_timeouts(spark, source, output)) == [
        ("a", at(0), at(3600), 0, 3, True)
    ]


def test_payments_match_orders_across_batches_and_partitions(spark, shop, output):
    first_batch = [
        message(1, action("a", -10, order_product_ids="1,2")),
        message(2, action("a", 5, pay_product_ids="3")),
    ]
    source = shop(feed=first_batch)
    at_deadline = action("a", 1790, pay_product_ids="1")
    after_deadline = action("a", 1791, pay_product_ids="2")
    add_file(source, FEED, [message(3, at_deadline), message(4, after_deadline)])
    add_file(source, FEED, [message(5, action("a", -5, order_product_ids="3"))])
    matched_df = orders.stream_order_payments(spark, source, output, ONE_FILE_PER_BATCH)
    assert rows(matched_df, "product_id", "pay_time") == [
        (1, at(1790)),
        (2, None),
        (3, at(5)),
    ]


def test_watermark_evicts_state_without_dropping_late_messages(spark, shop, output):
    old, older, recent = (
        action("a", second, click_category_id=1)
        for second in (0, -DAY // 2 - 1, 30 * DAY)
    )
    source = shop(feed=[message(1, old), message(2, recent)])
    windows.stream_hourly_category_counts(spark, source, output)
    for operator_id in (0, 1):
        state_reader = spark.read.format("statestore").option("operatorId", operator_id)
        assert (
            state_reader.load(f"{output}/hourly_category_count/checkpoint").count() == 1
        )

    add_file(
        source,
        FEED,
        [
            message(1, old),
            message(3, old),
            message(4, older, delay=7200),
            message(2, recent),
        ],
    )
    counts_df = windows.stream_hourly_category_counts(spark, source, output)
    assert rows(counts_df, "hour_start", "click_count") == [
        (at(-13 * 3600), 1),
        (at(0), 2),
        (at(30 * DAY), 1),
    ]


def test_running_stream_processes_new_files_until_stopped(spark, shop, output):
    source = shop(log=[action("a")])

    def wait_for_steps(steps):
        deadline = time.monotonic() + 120
        while rows(SessionTable(spark, output).read(), "step_length") != [(steps,)]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = StreamOptions(interval=0.5)
        future = pool.submit(
            live_sessions.stream_session_rollup, spark, source, output, options
        )
        try:
            wait_for_steps(1)
            add_file(source, LOG, [action("a", 60)])
            wait_for_steps(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert rows(future.result(), "visit_length") == [(60,)]


def test_late_click_backdates_block_and_rejects_previously_accepted_clicks(
    spark, shop, output
):
    def make_click(message_id, second, category, user_id=1):
        return message(
            message_id, action("s", second, user_id, click_category_id=category)
        )

    first_batch = [
        make_click(1, 0, 7),
        make_click(2, DAY, 8),
        make_click(3, DAY + 1, 8),
        make_click(4, DAY + 2, 8),
        make_click(5, DAY, 8, None),
    ]
    source = shop(feed=first_batch)
    columns = "category_id", "accepted_clicks", "rejected_clicks", "blocked_users"
    before_df = blacklist.stream_click_blacklist(spark, source, output, limit=2)
    assert rows(before_df, *columns) == [(7, 1, 0, 0), (8, 3, 1, 1)]

    add_file(
        source,
        FEED,
        [
            first_batch[0],
            make_click(6, 5, 7),
            make_click(7, 5, 9),
            make_click(8, 6, 9),
            make_click(9, DAY + 3, 8),
        ],
    )
    after_df = blacklist.stream_click_blacklist(spark, source, output, limit=2)
    assert rows(after_df, *columns) == [(7, 2, 0, 1), (8, 1, 4, 0), (9, 1, 1, 0)]
    assert rows(blacklist.ClickBlacklist(spark, output).blocked_users()) == [
        (1, at(5), 7)
    ]


def test_in_order_clicks_block_user_without_reading_stored_clicks_or_blocks(
    spark, shop, output
):
    def make_clicks(seconds, user_id):
        return [
            message(
                100 * user_id + second,
                action("s", second, user_id, click_category_id=7),
            )
            for second in seconds
        ]

    source = shop(feed=make_clicks(range(8), 1) + make_clicks(range(12), 2))
    blacklist.stream_click_blacklist(spark, source, output)
    add_file(source, FEED, make_clicks(range(7, 13), 1) + make_clicks([20], 2))
    with unreadable(
        file for file in list_data_files(output) if "/message/" not in str(file)
    ):
        counts_df = blacklist.stream_click_blacklist(spark, source, output)
    assert rows(counts_df, "accepted_clicks", "rejected_clicks", "blocked_users") == [
        (20, 6, 2)
    ]
