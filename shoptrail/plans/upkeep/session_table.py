"""A session table updated incrementally with new and late-arriving actions, without re-aggregating the full log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, collect_list, flatten, sort_array

from shoptrail.functions.logic import sums
from shoptrail.operators.sessions import (
    INTEREST_COLUMNS,
    interest_aggregates,
    extent_aggregates,
    aggregate_sessions,
    with_visit_length,
)
from shoptrail.plans.upkeep.journal import MessageJournal
from shoptrail.sources.feed import parse_deduplicated_actions, received_date
from shoptrail.sources.tables import read_feed, read_log
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.scratch import resolve_output_folder

_SCHEMA = """
    session_id string, user_id long, start_time timestamp_ntz, end_time timestamp_ntz, visit_length long,
    step_length long, feed_steps long, search_keywords array<string>, click_category_ids array<long>
"""


def _aggregate_sessions(actions: DataFrame, from_feed: bool) -> DataFrame:
    return aggregate_sessions(actions, *interest_aggregates()).withColumn(
        "feed_steps", col("step_length") * int(from_feed)
    )


def _merge_partial_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session."""
    array_unions = [
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in INTEREST_COLUMNS
    ]
    return with_visit_length(
        parts.groupBy("session_id").agg(
            *extent_aggregates(), *sums("feed_steps"), *array_unions
        )
    )


class SessionTable:
    """Sessions stored as per-batch partial aggregates, so a batch never has to look up or rewrite existing rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._logged = BatchTable(
            spark, f"{folder}/session/from_log", _SCHEMA, _merge_partial_sessions
        )
        self._fed = BatchTable(
            spark, f"{folder}/session/from_feed", _SCHEMA, _merge_partial_sessions
        )
        self._journal = MessageJournal(spark, f"{folder}/session")

    def read(self) -> DataFrame:
        """Return one row per session; ``feed_steps`` counts the steps that came from the feed."""
        if committed_batches := self._journal.batches():
            log_sessions = self._logged.read()
            return _merge_partial_sessions(
                log_sessions.union(self._fed.read(before=committed_batches[-1] + 1))
            ).select(log_sessions.columns)
        return self._logged.read()

    def load(self, log: DataFrame) -> None:
        """Initialize the table from the log if it does not exist yet."""
        self._logged.load(_aggregate_sessions(log, from_feed=False))

    def add_log_rows(self, batch_id: int, batch_df: DataFrame) -> None:
        """Idempotently merge a streaming micro-batch of new log rows."""
        self._logged.add(batch_id, _aggregate_sessions(batch_df, from_feed=False))

    def add_feed(self, messages: DataFrame) -> None:
        """Merge actions from feed messages, skipping messages that were already processed."""
        actions = parse_deduplicated_actions(messages)
        self._journal.merge_once(
            actions,
            lambda batch_id, df: self._fed.add(
                batch_id, _aggregate_sessions(df, from_feed=True)
            ),
        )


def merge_feed_into_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the session table from the log, merge the feed in daily batches, and return the result."""
    log = read_log(spark, source)
    feed = read_feed(spark, source)
    sessions = SessionTable(spark, resolve_output_folder(spark, output))
    sessions.load(log)
    for (day,) in sorted(feed.select(received_date()).distinct().collect()):
        sessions.add_feed(feed.where(received_date() == day))
    return sessions.read()
