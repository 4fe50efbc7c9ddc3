"""Ingests the raw line feed into the action and quarantine tables with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.schemas import ACTION_COLUMNS
from shoptrail.sources.feed import ACCEPTED
from shoptrail.sources.tables import read_feed
from shoptrail.storage.scratch import resolve_output_folder


def ingest_action_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingests the feed and returns every stored message with its status and, if accepted, its parsed fields."""
    table = ActionTable(spark, resolve_output_folder(spark, output))
    table.add_feed(read_feed(spark, source))
    feed_actions = table.actions().where(isnotnull("message_id"))
    status = lit(ACCEPTED).alias("status")
    day = col("date").alias("log_date")
    accepted = feed_actions.select("message_id", status, day, *ACTION_COLUMNS)
    return accepted.unionByName(
        table.quarantine().select("message_id", "status"), allowMissingColumns=True
    )
