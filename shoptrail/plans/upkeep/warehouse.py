"""Publishes the shop's tables to a catalog database, which downstream tasks can read as ``catalog:<database>``."""

import logging
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    xxhash64,
)

from shoptrail.functions.actions import log_date
from shoptrail.functions.logic import sums
from shoptrail.plans.tasks.filters import actions_of_task
from shoptrail.schemas import INPUT_SCHEMAS, LOG, TASKS, USERS
from shoptrail.sources.feed import parse_deduplicated_actions
from shoptrail.sources.tables import (
    CATALOG_PREFIX,
    LOG_DATE,
    read_feed,
    read_log,
    read_tasks,
    read_users,
)
from shoptrail.sources.tasks import find_task
from shoptrail.storage.files import create_empty_df
from shoptrail.storage.scratch import resolve_output_folder, scratch_tables

logger = logging.getLogger(__name__)

_COLUMNS = INPUT_SCHEMAS[LOG].names


def _day() -> Column:
    return coalesce(col(LOG_DATE).cast("string"), lit("undated"))


def _filter_by_days(df: DataFrame, days: Collection[str]) -> DataFrame:
    return df.where(_day().isin(sorted(days)))


def _compute_daily_checksums(df: DataFrame) -> dict[str, tuple]:
    """Compute an order-independent checksum of each day's rows."""
    row_hash = xxhash64(*_COLUMNS, *map(isnull, _COLUMNS)).cast("decimal(20, 0)")
    daily_checksums = df.groupBy(_day()).agg(count("*"), F.sum(row_hash))
    return {day: tuple(checksum) for day, *checksum in daily_checksums.collect()}


class Warehouse:
    """A catalog database stored at ``location``, or by default in the catalog's warehouse directory.

    The log table is partitioned by parsed date and retains the raw ``date`` string. It is append-only and loads are
    checked against its contents, so every step is idempotent and can be rerun after an interruption.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.source = f"{CATALOG_PREFIX}{database}"
        self._spark = spark
        self._database = database
        self._log = f"{database}.{LOG}"
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        params = {"name": database}
        if location is not None:
            statement = f"{statement} LOCATION :location"
            params = params | {"location": location}
        spark.sql(statement, params)
        if not spark.catalog.tableExists(self._log):
            extra_cols = {"message_id": lit(None).cast("long"), LOG_DATE: log_date()}
            empty_df = create_empty_df(spark, INPUT_SCHEMAS[LOG]).withColumns(
                extra_cols
            )
            empty_df.write.saveAsTable(self._log, "parquet", partitionBy=LOG_DATE)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, such as the user table, with a full snapshot."""
        df.write.saveAsTable(f"{self._database}.{table}", "parquet", "overwrite")

    def add_log(self, log: DataFrame) -> None:
        """Append the log rows missing from the table: all rows of new days, and additional rows of existing days.

        Duplicates within the log are preserved. Nothing is written for unchanged days.
        """
        log = log.select(*_COLUMNS, log_date().alias(LOG_DATE))
        existing_df = (
            self._spark.table(self._log).where(isnull("message_id")).select(log.columns)
        )
        existing_checksums = _compute_daily_checksums(existing_df)
        changed_days = [
            day
            for day, checksum in _compute_daily_checksums(
                _filter_by_days(log, existing_checksums)
            ).items()
            if checksum != existing_checksums[day]
        ]
        missing_df = _filter_by_days(log, changed_days).exceptAll(
            _filter_by_days(existing_df, changed_days)
        )
        self._append(
            log.where(~_day().isin(sorted(existing_checksums)))
            .union(missing_df)
            .withColumn("message_id", lit(None))
        )

    def add_feed(self, messages: DataFrame) -> None:
        """Append actions from messages not yet in the table. Only the matching date partitions are scanned."""
        with scratch_tables(self._spark) as materialize_temp:
            actions = materialize_temp(
                parse_deduplicated_actions(messages).withColumn(LOG_DATE, log_date())
            )
            days = [day for (day,) in actions.select(_day()).distinct().collect()]
            self._append(
                actions.join(
                    _filter_by_days(self._spark.table(self._log), days),
                    "message_id",
                    "left_anti",
                )
            )

    def _append(self, df: DataFrame) -> None:
        df.select(*_COLUMNS, "message_id", LOG_DATE).hint(
            "rebalance", LOG_DATE
        ).write.insertInto(self._log)


def publish_log_to_catalog(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    output: str | None = None,
    task_id: int | None = None,
) -> DataFrame:
    """Publish the log, feed, users and tasks to the catalog; return daily totals and a task's row and session counts.

    A named ``database`` is stored in the warehouse directory unless ``output`` is given. If no name is given, a new
    database is created with a generated name.
    """
    log, users, tasks, feed = (
        read(spark, source) for read in (read_log, read_users, read_tasks, read_feed)
    )
    task = find_task(tasks, task_id)
    if database is None:
        database = f"shop_{uuid.uuid4().hex[:12]}"
        output = resolve_output_folder(spark, output)
        logger.info("No database was named; publishing to %s", database)
    warehouse = Warehouse(spark, database, output and f"{output}/{database}.db")
    warehouse.replace(USERS, users)
    warehouse.replace(TASKS, tasks)
    warehouse.add_log(log)
    warehouse.add_feed(feed)

    published_log = read_log(spark, warehouse.source)
    task_actions_by_date = actions_of_task(
        published_log, read_users(spark, warehouse.source), task
    ).groupBy("date")
    task_counts = task_actions_by_date.agg(
        count("*").alias("task_rows"),
        count_distinct("session_id").alias("task_sessions"),
    )
    return (
        published_log.groupBy("date")
        .agg(count("*").alias("row_count"))
        .unionByName(task_counts, allowMissingColumns=True)
        .groupBy(col("date").alias("log_date"))
        .agg(*sums("row_count", "task_rows", "task_sessions"))
        .fillna(0)
    )
