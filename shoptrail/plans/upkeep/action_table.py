"""The stored action table shared by ingestion, erasure, compaction and analysis tasks."""

from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType

from shoptrail.functions.actions import log_date
from shoptrail.functions.clock import HOUR, time_slot_index
from shoptrail.operators.task_size import limit_task_size
from shoptrail.plans.upkeep.day_files import (
    TARGET_FILE_BYTES,
    DayFiles,
    days_of,
    is_on_days,
)
from shoptrail.plans.upkeep.erasure import (
    join_on_owner,
    build_erasure_keys,
    get_anonymous_session_rows,
)
from shoptrail.schemas import LONG, TEXT, TIME, schema_of
from shoptrail.sources.feed import is_accepted, parse_lines, received_date
from shoptrail.sources.tables import LOG_DATE, create_small_df
from shoptrail.storage.files import Location, read_or_empty
from shoptrail.storage.scratch import scratch_tables

# Small append-only auxiliary tables, each keyed by its first column.
_QUARANTINE = "feed_quarantine"
_ERASED_MESSAGES = "erased_message"
_ERASED_SESSIONS = "erased_session"
_SCHEMAS = {
    _QUARANTINE: schema_of(
        message_id=LONG,
        received_at=TIME,
        line=TEXT,
        status=TEXT,
        received_date=DateType(),
    ),
    _ERASED_MESSAGES: schema_of(message_id=LONG),
    _ERASED_SESSIONS: schema_of(session_id=TEXT),
}

_ROWS_PER_TASK = 2_000_000

# Skip the shuffle if the write would produce at most this many files times (Spark tasks + days).
_MAX_DAYS_PER_TASK = 3


def _repartition_by_day(actions: DataFrame) -> DataFrame:
    """Rebalances rows by log date, unless each Spark partition already spans only a few days."""
    dates = actions.select(spark_partition_id().alias("task"), "date").distinct()
    task_days = dates.select("task", log_date().alias(LOG_DATE)).distinct()
    num_files, num_tasks, num_days = task_days.agg(
        count("*"), count_distinct("task"), count_distinct(LOG_DATE)
    ).first()
    return (
        actions
        if num_files <= _MAX_DAYS_PER_TASK * (num_tasks + num_days)
        else actions.hint("rebalance", LOG_DATE)
    )


def _repartition_by_hour(actions: DataFrame) -> DataFrame:
    """Repartitions rows by arrival hour so that each hour is written to separate files."""
    hour = time_slot_index(col("received_at"), HOUR)
    tasks_per_hour = {
        hour_index: ceil(num_rows / _ROWS_PER_TASK)
        for hour_index, num_rows in actions.groupBy(hour).count().collect()
    }
    layout = zip(
        tasks_per_hour,
        tasks_per_hour.values(),
        accumulate(tasks_per_hour.values(), initial=0),
        strict=False,
    )
    layout_df = broadcast(
        create_small_df(
            actions.sparkSession, layout, "hour long, tasks int, first_task int"
        )
    )
    partition_id = (col("first_task") + pmod("message_id", "tasks")).cast("int")
    return actions.join(layout_df, hour == layout_df["hour"]).repartitionById(
        sum(tasks_per_hour.values()) or 1, partition_id
    )


class ActionTable:
    """The ``active`` and ``archive`` Parquet tables, partitioned by log date, plus a quarantine for malformed lines.

    Load state is derived from the tables themselves. Rerunning an interrupted step completes it, and redelivered
    messages are deduplicated with no time limit. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.active = DayFiles(spark, f"{folder}/ingested")
        self.archive = DayFiles(spark, f"{folder}/archived")
        self._spark = spark
        self._folder = Location(spark, folder)
        self._load_begun, self._load_done = (
            self._folder / "action_load_begun",
            self._folder / "action_load_done",
        )

    def actions(self) -> DataFrame:
        """Returns active and archived actions. Rows from the feed have ``message_id`` and ``received_at`` set."""
        return self.active.read().union(self.archive.read())

    def rows_per_date(self) -> DataFrame:
        """Returns the action ``count`` per raw ``date`` string. That column is scanned only for invalid dates."""
        actions, day = self.actions(), col(LOG_DATE)
        valid_date_counts = (
            actions.where(day.isNotNull())
            .groupBy(day)
            .count()
            .select(day.cast("string").alias("date"), "count")
        )
        return valid_date_counts.union(
            actions.where(day.isNull()).groupBy("date").count()
        )

    def quarantine(self) -> DataFrame:
        """Returns the raw malformed lines, with the rejection reason in ``status``."""
        return self._read(_QUARANTINE)

    def holds_log(self) -> bool:
        """Returns whether :meth:`load` has completed."""
        return self._load_done.exists()

    def exists(self) -> bool:
        """Returns whether the table has been written, not counting an interrupted initial load."""
        return self.holds_log() or (
            self.active.folder.exists() and not self._load_begun.exists()
        )

    def load(self, log: DataFrame, feed: DataFrame | None = None) -> None:
        """Runs the one-time initial load of the log, and writes any feed to separate files per arrival hour."""
        if self.holds_log():
            return
        self.finish_rewrites()
        if self._load_begun.exists():
            log = log.exceptAll(
                self.actions().where(isnull("message_id")).select(log.columns)
            )
        else:
            self._load_begun.publish_text("")
        actions = log.withColumns(
            {"message_id": lit(None), "received_at": lit(None), LOG_DATE: log_date()}
        )
        with limit_task_size(actions):
            self.active.append(_repartition_by_day(actions))
        if feed is not None:
            self.add_feed(feed, by_hour=True)
        self._load_done.publish_text("")

    def add_feed(self, messages: DataFrame, by_hour: bool = False) -> None:
        """Appends messages that are not already stored or erased, scanning only their date partitions and id range."""
        self.finish_rewrites()
        rejected_line = when(~is_accepted(), col("line"))
        columns = {
            "line": rejected_line,
            "received_date": received_date(),
            LOG_DATE: log_date(),
        }
        with scratch_tables(self._spark) as materialize_fn:
            parsed = materialize_fn(
                parse_lines(messages.distinct()).withColumns(columns)
            )
            id_ranges = (
                parsed.groupBy(LOG_DATE, "received_date")
                .agg(F.min("message_id"), F.max("message_id"))
                .collect()
            )
            if not id_ranges:
                return
            log_dates, received_dates, min_ids, max_ids = zip(*id_ranges, strict=True)
            in_id_range = col("message_id").between(min(min_ids), max(max_ids))

            seen_ids = (
                self.actions()
                .where(is_on_days(log_dates))
                .select("message_id")
                .union(self._read(_ERASED_MESSAGES))
            )
            new_actions = parsed.where(is_accepted()).join(
                seen_ids.where(in_id_range), "message_id", "left_anti"
            )
            self.active.append(
                _repartition_by_hour(new_actions) if by_hour else new_actions
            )

            quarantined = self.quarantine().where(
                in_id_range & col("received_date").isin(*received_dates)
            )
            rejected = parsed.where(~is_accepted()).join(
                quarantined, "message_id", "left_anti"
            )
            self._append(_QUARANTINE, rejected, "received_date")

    def erase(self, accounts: DataFrame, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Deletes rows with the given ``user_id`` values, and anonymous rows in their sessions, from both tables.

        The affected session and message ids are recorded first, so an erased message is never re-ingested and the next
        erasure finds late-arriving rows from those sessions.
        """
        self.finish_rewrites()
        active = self.active.read()
        archive = self.archive.read()
        actions = active.withColumn("archived", lit(False)).union(
            archive.withColumn("archived", lit(True))
        )
        key_columns = ("archived", LOG_DATE, "session_id", "message_id")
        with limit_task_size(actions), scratch_tables(self._spark) as materialize_fn:
            # These two scans cover every row to delete, so they also yield the affected partitions and message ids.
            user_rows = materialize_fn(
                join_on_owner(
                    actions, materialize_fn(build_erasure_keys(accounts)), "left_semi"
                )
                .select(*key_columns)
                .distinct()
            )
            self._note(_ERASED_SESSIONS, user_rows)
            anonymous_rows = materialize_fn(
                get_anonymous_session_rows(actions, self._read(_ERASED_SESSIONS))
                .select(*key_columns)
                .distinct()
            )
            erasure_keys = materialize_fn(build_erasure_keys(accounts, anonymous_rows))
            for table in (self.active, self.archive):
                rows_to_erase = user_rows.union(anonymous_rows).where(
                    col("archived") == (table is self.archive)
                )
                if days := days_of(rows_to_erase):
                    self._note(_ERASED_MESSAGES, rows_to_erase)
                    table.rewrite(
                        days,
                        file_bytes,
                        lambda df: join_on_owner(df, erasure_keys, "left_anti"),
                    )

    def compact(
        self, archive_before: date = date.min, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Archives partitions older than ``archive_before`` and compacts small files in both tables."""
        self.finish_rewrites()
        self.active.move_to(self.archive, archive_before)
        for table in (self.active, self.archive):
            table.merge_files(file_bytes)

    def finish_rewrites(self) -> None:
        """Completes any interrupted erasure or compaction."""
        for table in (self.active, self.archive):
            table.rewriter.finish()

    def _read(self, name: str) -> DataFrame:
        return read_or_empty(self._spark, (self._folder / name).path, _SCHEMAS[name])

    def _append(self, name: str, df: DataFrame, *partition_columns: str) -> None:
        writer = df.select(_SCHEMAS[name].names).write.partitionBy(*partition_columns)
        writer.mode("append").parquet((self._folder / name).path)

    def _note(self, name: str, df: DataFrame) -> None:
        self._append(
            name,
            df.select(_SCHEMAS[name].names)
            .dropna()
            .distinct()
            .subtract(self._read(name)),
        )
