"""Streaming session rollups and inactivity-based sessionization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from shoptrail.functions.actions import is_payment
from shoptrail.operators.sessions import extent_aggregates, to_single_step_sessions
from shoptrail.operators.stretches import idle_time_bucket, sessionize_intervals
from shoptrail.plans.upkeep.journal import MessageJournal
from shoptrail.plans.upkeep.session_table import SessionTable
from shoptrail.schemas import FEED, LOG
from shoptrail.sources.feed import parse_on_time_actions
from shoptrail.sources.tables import stream_table
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.scratch import resolve_output_folder
from shoptrail.streaming.runner import CATCH_UP, StreamOptions, run_stream

_SEGMENT_SCHEMA = """
    session_id string, start_time timestamp_ntz, end_time timestamp_ntz, user_id long, step_length long,
    paid boolean
"""


def stream_session_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Incrementally update the session table from the log. The table acts as the state, so no late rows are dropped."""
    log = stream_table(spark, source, LOG, options.files_per_batch)
    output_dir = resolve_output_folder(spark, output)
    sessions = SessionTable(spark, output_dir)
    run_stream(log, f"{output_dir}/session_rollup", sessions.add_log_rows, options)
    return sessions.read().drop("feed_steps")


def _aggregate_segments(segments: DataFrame, group: str | Column) -> DataFrame:
    return segments.groupBy("session_id", group).agg(
        *extent_aggregates(), bool_or("paid").alias("paid")
    )


def _merge_segments(pieces: DataFrame) -> DataFrame:
    return _aggregate_segments(
        sessionize_intervals(pieces, "session_id", "stretch"), "stretch"
    )


def stream_session_timeouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain one row per session segment, where a segment ends after more than 30 minutes of inactivity.

    Each batch appends its own segments, which are merged with earlier ones on read or during compaction. Open
    segments are therefore visible immediately, and an out-of-order action can merge two segments no matter how
    long ago they closed.
    """
    actions = (
        parse_on_time_actions(
            stream_table(spark, source, FEED, options.files_per_batch)
        )
        .where(col("session_id").isNotNull())
        .select(
            "message_id",
            "received_at",
            "session_id",
            "user_id",
            "action_time",
            is_payment().alias("paid"),
        )
    )
    job_dir = f"{resolve_output_folder(spark, output)}/session_stretch"
    table = BatchTable(spark, f"{job_dir}/stretch", _SEGMENT_SCHEMA, _merge_segments)
    journal = MessageJournal(spark, job_dir)

    def append_segments(batch_id: int, new_actions: DataFrame) -> None:
        table.add(
            batch_id,
            _merge_segments(
                _aggregate_segments(
                    to_single_step_sessions(new_actions),
                    idle_time_bucket(col("start_time")),
                )
            ),
        )

    run_stream(
        actions,
        job_dir,
        lambda _, batch_df: journal.merge_once(batch_df.distinct(), append_segments),
        options,
    )
    return table.read()
