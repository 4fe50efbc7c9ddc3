"""Streaming ingestion of the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from shoptrail.functions.actions import action_time
from shoptrail.functions.clock import hour_start, add_seconds
from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.schemas import FEED
from shoptrail.sources.feed import ON_TIME_SECONDS
from shoptrail.sources.tables import stream_table
from shoptrail.storage.scratch import resolve_output_folder
from shoptrail.streaming.runner import CATCH_UP, StreamOptions, run_stream


def _compute_ingest_metrics(table: ActionTable) -> DataFrame:
    is_accepted = col("status").isNull()
    event_time = col("time")
    messages = (
        table.actions()
        .where(isnotnull("message_id"))
        .select("received_at", action_time().alias("time"))
        .unionByName(
            table.quarantine().select("received_at", "status"), allowMissingColumns=True
        )
    )
    return messages.groupBy(hour_start(col("received_at")).alias("received_hour")).agg(
        count("*").alias("messages"),
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("quarantined"),
        count_if(is_accepted & event_time.isNull()).alias("untimed"),
        count_if(event_time < add_seconds(col("received_at"), -ON_TIME_SECONDS)).alias(
            "late"
        ),
    )


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Stream the feed into the action and quarantine tables, and return hourly ingestion metrics.

    Redelivered messages are deduplicated against the target tables, so there is no streaming state or late-data cutoff.
    """
    messages = stream_table(spark, source, FEED, options.files_per_batch)
    output_dir = resolve_output_folder(spark, output)
    table = ActionTable(spark, output_dir)
    run_stream(
        messages,
        f"{output_dir}/feed_ingest",
        lambda _, batch_df: table.add_feed(batch_df),
        options,
    )
    return _compute_ingest_metrics(table)
