"""Tests for publishing the action log as a catalog table, and for compacting and archiving it."""

import json
import re
from datetime import date
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.plans.tasks.filters import actions_in_date_range
from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.plans.upkeep.compaction import compact_action_table
from shoptrail.plans.upkeep.day_files import TARGET_FILE_BYTES, DayFiles
from shoptrail.plans.upkeep.ingest import ingest_action_feed
from shoptrail.plans.upkeep.warehouse import Warehouse
from shoptrail.schemas import FEED, LOG, TASKS
from shoptrail.sources.tables import read_feed, read_log
from shoptrail.storage.files import Location
from shoptrail.storage.rewrites import Rewriter
from tests.support.compare import (
    assert_matches_definition,
    list_data_files,
    get_reference_rows,
    rows,
)
from tests.support.plans import physical_plan, count_rows_read
from tests.support.results import stopped_at
from tests.support.shop import DAY, action, add_file, make_input_df, message, task


def test_publishing_appends_only_new_rows_and_preserves_values(spark, output):
    log = [
        action("a"),
        action("a"),
        action("b", DAY, search_keyword=""),
        action("c", date=""),
        action("d", date=None),
    ]
    new_rows = [action("a"), action("e", 2 * DAY), action("f", date="soon")]
    feed_rows = [action("a"), action("g", date="")]
    warehouse = Warehouse(spark, "published", output)
    warehouse.add_log(make_input_df(spark, LOG, log))
    file_snapshots = [list_data_files(output)]
    for _ in range(2):
        warehouse.add_feed(
            make_input_df(
                spark,
                FEED,
                [message(*id_and_row) for id_and_row in enumerate(feed_rows)] * 2,
            )
        )
        warehouse.add_log(make_input_df(spark, LOG, log + new_rows))
        file_snapshots.append(list_data_files(output))
    assert file_snapshots[0] < file_snapshots[1] == file_snapshots[2]
    assert rows(read_log(spark, "catalog:published")) == rows(
        make_input_df(spark, LOG, log + new_rows + feed_rows)
    )

    warehouse.replace(
        TASKS,
        make_input_df(spark, TASKS, [task(first="2024-03-10", last="2024-03-10")]),
    )
    in_range_df = actions_in_date_range(spark, "catalog:published")
    assert re.search(r"PartitionFilters: .*2024-03-10", physical_plan(in_range_df))
    assert rows(in_range_df, "session_id") == [("b",)]


def list_action_files(output):
    return list_data_files(output) - list_data_files(f"{output}/feed_quarantine")


def test_compaction_preserves_rows_and_deletes_replaced_files(
    spark, small_shop, output
):
    daily_stats = rows(
        compact_action_table(spark, small_shop, output, file_bytes=40_000)
    )
    assert [row[:3] for row in daily_stats] == get_reference_rows(
        small_shop, "active_and_archived_rows"
    )
    assert all(
        1 <= after <= min(before, ceil(size / 40_000))
        for *_, before, size, after in daily_stats
    )
    assert any(1 < after < before for *_, before, _, after in daily_stats)
    files = list_action_files(output)
    assert len(files) == sum(row[-1] for row in daily_stats)
    assert max(file.stat().st_size for file in files) <= 80_000

    rerun_stats = rows(
        compact_action_table(spark, "no such source", output, file_bytes=40_000)
    )
    assert [row[:3] for row in rerun_stats] == [row[:3] for row in daily_stats]


def test_ingested_table_supports_tasks_and_further_loads_after_compaction(
    spark, small_shop, output
):
    table = ActionTable(spark, output)
    feed_df = read_feed(spark, small_shop)
    for batch_index in range(3):
        table.add_feed(feed_df.where(f"message_id % 3 = {batch_index}"))
    daily_stats = rows(
        compact_action_table(
            spark, "no such source", output, archive_before=date(2024, 3, 18)
        )
    )

    files = list_action_files(output)
    active_count, archived_count, files_before, _, files_after = map(
        sum, list(zip(*daily_stats, strict=True))[1:]
    )
    assert (
        len(files) == files_after == len(daily_stats) < files_before
        and archived_count > 0
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in files)
        == active_count + archived_count
    )
    assert_matches_definition(
        ingest_action_feed(spark, small_shop, output), small_shop, "ingest_action_feed"
    )

    add_file(table.active.source, TASKS, [task(first="2024-03-19", last="2024-03-19")])
    in_range_df = actions_in_date_range(spark, table.active.source)
    assert re.search(r"PartitionFilters: .*2024-03-19", physical_plan(in_range_df))
    assert (
        in_range_df.count()
        == {day: active_count for day, active_count, *_ in daily_stats}[
            date(2024, 3, 19)
        ]
    )


def test_interrupted_compaction_resumes_and_skips_compacted_partitions(spark, output):
    old_rows = [action("a", -DAY, page_id=page) for page in (1, 1, 2)]
    recent_rows = [
        action("b", search_keyword=""),
        *(action("c", date="", page_id=page) for page in (1, 2, 3)),
    ]
    messages = [
        message(*id_and_row)
        for id_and_row in enumerate([old_rows[2], *recent_rows[2:]])
    ]
    ActionTable(spark, output).load(
        make_input_df(spark, LOG, old_rows[:2] + recent_rows[:2]),
        make_input_df(spark, FEED, messages[:2]),
    )
    (compacted_file,) = (
        file for file in list_data_files(output) if "2024-03-09" in str(file)
    )
    for target_cls, method in (Location, "publish_text"), (DayFiles, "_overwrite"):
        with stopped_at(target_cls, method):
            ActionTable(spark, output).compact(date(2024, 3, 9))
    # An interrupted overwrite can destroy its date partition, so corrupt these files to simulate that.
    for file in list_data_files(f"{output}/ingested/{LOG}.parquet") - {compacted_file}:
        file.write_bytes(b"")

    table = ActionTable(spark, output)
    table.add_feed(make_input_df(spark, FEED, messages))
    table.compact(date(2024, 3, 9))
    assert rows(read_log(spark, table.active.source)) == rows(
        make_input_df(spark, LOG, recent_rows)
    )
    assert rows(read_log(spark, table.archive.source)) == rows(
        make_input_df(spark, LOG, old_rows)
    )
    assert compacted_file.exists() and len(table.actions().inputFiles()) == 3


def test_compaction_reads_each_row_only_for_staging_and_write_back(spark, output):
    log = [
        action(None),
        action("a", DAY),
        action("a", date=""),
        action("a", user_id=None, date=None),
    ]
    table = ActionTable(spark, output)
    table.load(make_input_df(spark, LOG, log))
    table.active.append(table.active.read())
    stored_rows = rows(table.actions())
    assert count_rows_read(spark, lambda: table.compact(date(2024, 3, 10))) == 2 * len(
        stored_rows
    )
    assert (
        rows(table.actions()) == stored_rows and len(table.actions().inputFiles()) == 3
    )


@pytest.mark.parametrize("older_release", [False, True])
def test_resumes_interrupted_rewrite_that_empties_partition(
    spark, output, older_release
):
    retained_rows = [action("a", DAY), action("a", date=None)] * 2
    table = ActionTable(spark, output)
    table.load(make_input_df(spark, LOG, [action(None), *retained_rows]))
    with stopped_at(Rewriter, "_install_from"):
        table.active.rewrite(
            table.active.sizes(),
            TARGET_FILE_BYTES,
            lambda df: df.dropna(subset="session_id"),
        )
    if older_release:
        (manifest_path,) = Path(output).rglob("ready.json")
        frames, metadata = json.loads(manifest_path.read_text())
        manifest_path.write_text(
            json.dumps([frames, {key: metadata[key] for key in ("days", "files")}])
        )
        manifest_path.with_name(".ready.json.crc").unlink()
    table.finish_rewrites()
    assert rows(table.active.log()) == rows(make_input_df(spark, LOG, retained_rows))


def test_date_ordered_log_loads_and_compacts_without_shuffle(
    spark, shop, output, monkeypatch
):
    source = shop()
    plans = []
    original_write = DataFrameWriter.parquet
    for i in range(6):
        add_file(source, LOG, [action(f"s{i}", i // 3 * DAY)] * 2)

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table = ActionTable(spark, output)
    table.load(read_log(spark, source))
    table.active.append(table.active.read())
    table.compact()
    assert len(plans) == 4 and not any(re.search(r"\bExchange", plan) for plan in plans)
    assert [file_count for file_count, _ in table.active.sizes().values()] == [1, 1]
    assert rows(table.active.log()) == sorted(
        rows(read_log(spark, source)) * 2, key=lambda row: row[:3]
    )


def test_unordered_log_loads_into_one_file_per_date_partition(spark, output):
    log_df = make_input_df(
        spark, LOG, [action(f"s{i}", day * DAY) for i in range(40) for day in range(20)]
    )
    table = ActionTable(spark, output)
    table.load(log_df.repartition(8, "session_id"))
    assert [file_count for file_count, _ in table.active.sizes().values()] == [1] * 20
