"""Tests for the JDBC task database, using in-memory Derby so that no server is required."""

import uuid

import pytest
from pyspark.sql.functions import col
from shoptrail.plans.tasks.single import run_task
from shoptrail.schemas import RESULT_SCHEMAS, SESSION_DETAIL, TASKS, TOP_CATEGORIES
from shoptrail.sources.database import SETTING_PREFIX, Database
from shoptrail.sources.tables import create_small_df
from shoptrail.storage.files import create_empty_df
from tests.support.compare import rows
from tests.support.plans import physical_plan
from tests.support.shop import make_input_df, task


@pytest.fixture
def database(spark, configure):
    """Create a database with valid task 7, invalid task 8 and five empty result tables with renamed columns."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    configure(
        {
            f"{SETTING_PREFIX}url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
        }
    )
    database = Database.from_settings(spark)
    database.create(TASKS, make_input_df(spark, TASKS, [task(7), task(8, "never")]))
    for name, schema in RESULT_SCHEMAS.items():
        database.create(
            name,
            create_empty_df(spark, schema).toDF(*(f"c{i}" for i in range(len(schema)))),
        )
    return database


@pytest.fixture
def one_category(spark):
    return create_small_df(
        spark, [(7, 1, 2, 3, 4)], "a long, b long, c long, d long, e long"
    )


def list_table_names(database):
    tables = rows(database.read("sys.systables"), "TABLENAME", "TABLETYPE")
    return {name.lower() for name, table_type in tables if table_type == "T"}


def test_task_id_filter_is_pushed_down(database):
    assert "EqualTo(task_id,7)" in physical_plan(
        database.read_tasks().where(col("task_id") == 7)
    )


def test_append_preserves_existing_rows_and_is_atomic(database, one_category):
    for _ in range(2):
        database.append({TOP_CATEGORIES: one_category})
    with pytest.raises(Exception, match="NO_SUCH_TABLE"):
        database.append({TOP_CATEGORIES: one_category, "no_such_table": one_category})
    assert rows(database.read(TOP_CATEGORIES)) == [(7, 1, 2, 3, 4)] * 2
    assert list_table_names(database) == {TASKS, *RESULT_SCHEMAS}


def test_direct_append_does_not_create_missing_table(database, one_category):
    with pytest.raises(Exception, match="(?i)no_such_table"):
        database.append_directly({"no_such_table": one_category})
    assert list_table_names(database) == {TASKS, *RESULT_SCHEMAS}


def test_retried_write_does_not_duplicate_rows(database, one_category, monkeypatch):
    original_write = Database._write
    attempt_counts = [2]

    def write_with_retry(self, table, result, mode):
        for _ in range(
            attempt_counts.pop() if mode == "append" and attempt_counts else 1
        ):
            original_write(self, table, result, mode)

    monkeypatch.setattr(Database, "_write", write_with_retry)
    database.append({TOP_CATEGORIES: one_category})
    assert not attempt_counts
    assert rows(database.read(TOP_CATEGORIES)) == [(7, 1, 2, 3, 4)]


def test_missing_jdbc_url_raises(spark):
    with pytest.raises(ValueError, match="spark.shoptrail.jdbc.url"):
        Database.from_settings(spark)
