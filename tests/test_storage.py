"""Tests for batch- and date-partitioned tables, table rewrites, and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit

from shoptrail.sources.tables import create_small_df
from shoptrail.storage import batch_table
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.day_table import DayTable
from shoptrail.storage.files import Location
from shoptrail.storage.rewrites import Rewriter
from shoptrail.storage.scratch import scratch_tables, get_shared_folder
from tests.support.compare import list_data_files, rows
from tests.support.results import stopped_at

SCHEMA = "key string, hour long, amount long"
INITIAL_ROWS = [("a", 1, 10), ("b", 2, 20), ("c", 30, 30)]


def summed(parts):
    return parts.groupBy("key", "hour").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, *records):
    return create_small_df(spark, records, SCHEMA)


def make_loaded_table(spark, output):
    table = BatchTable(spark, f"{output}/amount", SCHEMA, summed, col("hour"))
    table.load(make_amounts_df(spark, *INITIAL_ROWS))
    return table


def test_replayed_batch_overwrites_its_partition(spark, output):
    make_loaded_table(spark, output)
    initial_files = list_data_files(output)
    for change in (("a", 1, 99), ("b", 2, 1), ("b", 2, 1)):
        (table := make_loaded_table(spark, output)).add(
            7, make_amounts_df(spark, change)
        )
    assert rows(table.read()) == [("a", 1, 10), ("b", 2, 21), ("c", 30, 30)]
    assert (
        rows(table.read([2, 3])) == [("b", 2, 21)]
        and rows(table.read(before=7)) == INITIAL_ROWS
    )
    assert rows(
        spark.read.parquet(f"{output}/amount").where("batch = 7"), "key", "amount"
    ) == [("b", 1)]
    assert initial_files < list_data_files(output) and table.next_batch() == 8


def test_uncommitted_batch_is_ignored(spark, output):
    table = make_loaded_table(spark, output)
    with stopped_at(Location, "publish_text"):
        table.add(0, make_amounts_df(spark, ("a", 1, 1)))
    assert rows(table.read()) == INITIAL_ROWS and table.next_batch() == 0


def test_batches_are_compacted_periodically_across_writer_instances(
    spark, output, monkeypatch
):
    monkeypatch.setattr(batch_table, "REWRITE_BATCHES", 4)
    for batch_id in range(7):
        (table := make_loaded_table(spark, output)).add(
            batch_id, make_amounts_df(spark, ("a", 1, 1))
        )
    assert rows(table.read()) == [("a", 1, 17), *INITIAL_ROWS[1:]]
    assert table.batches() == [5, 6] and len(list_data_files(output)) == 4


def test_interrupted_compaction_fails_reads_until_next_writer_recovers_it(
    spark, output
):
    table = make_loaded_table(spark, output)
    table.add(0, make_amounts_df(spark, ("a", 1, 1)))
    with stopped_at(
        Location, "publish_text", lambda file, _: file.path.endswith("_complete")
    ):
        table.rewrite(before=1)
    with pytest.raises(RuntimeError, match="being rewritten"):
        table.read()
    for batch_id in (1, 2):
        make_loaded_table(spark, output).add(
            batch_id, make_amounts_df(spark, ("a", 1, 1))
        )
    assert rows(table.read()) == [("a", 1, 13), *INITIAL_ROWS[1:]]


def test_upsert_rewrites_only_affected_date_partitions(spark, output):
    table = DayTable(
        spark,
        f"{output}/amount",
        SCHEMA,
        date_add(lit(date(2024, 3, 9)), expr("int(hour div 24)")),
    )
    table.overwrite(make_amounts_df(spark, *INITIAL_ROWS))
    unaffected_files = table.read([date(2024, 3, 10)]).inputFiles()
    merged_df = table.with_changes(
        make_amounts_df(spark, ("b", 2, 1), ("d", 50, 1)), ["key"], summed
    )
    Rewriter(spark, f"{output}/copies", table.overwrite).run(rows=merged_df)
    assert rows(table.read()) == [
        ("a", 1, 10),
        ("b", 2, 21),
        ("c", 30, 30),
        ("d", 50, 1),
    ]
    assert (
        table.read([date(2024, 3, 10)]).inputFiles() == unaffected_files
        and len(list_data_files(output)) == 3
    )


def test_publish_text_does_not_overwrite_existing_file(spark, output):
    Location(spark, f"{output}/note").publish_text("first")
    with pytest.raises(FileExistsError):
        Location(spark, f"{output}/note").publish_text("second")
    assert Location(spark, f"{output}/note").read_text() == "first"


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        (file,) = (
            Path(urlparse(uri).path)
            for uri in materialize(spark.range(0, 3, 1, 1)).inputFiles()
        )
        assert file.exists() and file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
