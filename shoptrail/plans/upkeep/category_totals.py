"""Pre-aggregated daily category counts for ranking any date range without scanning the log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.functions.logic import sums
from shoptrail.operators.mentions import (
    COUNTS,
    TOP_SIZE,
    count_daily_mentions,
    rank_top_categories,
)
from shoptrail.plans.upkeep.journal import MessageJournal
from shoptrail.sources.feed import parse_deduplicated_actions
from shoptrail.sources.tables import read_feed, read_log
from shoptrail.storage.day_table import DayTable
from shoptrail.storage.rewrites import Rewriter
from shoptrail.storage.scratch import resolve_output_folder, scratch_tables

_SCHEMA = "log_date date, category_id long, click_count long, order_count long, pay_count long"
_KEYS = ("log_date", "category_id")
_RUNNING_TOTALS = {
    "clicks_to_date": "click_count",
    "orders_to_date": "order_count",
    "pays_to_date": "pay_count",
}


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_KEYS).agg(*sums(*COUNTS))


class DailyCategoryCounts:
    """Click, order and payment counts per log date and category, partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = f"{folder}/daily_category_count"
        self._table = DayTable(spark, f"{folder}/count", _SCHEMA, col("log_date"))
        self._journal = MessageJournal(spark, folder)
        self._rewriter = Rewriter(spark, f"{folder}/count_rewrite", self._install)

    def read(self) -> DataFrame:
        """Returns one row per day and category with activity on that day."""
        return self._table.read()

    def leaders(
        self, start_date: date, end_date: date, top_n: int = TOP_SIZE
    ) -> DataFrame:
        """Returns the top categories from ``start_date`` to ``end_date``, inclusive."""
        days = {day for day in self._table.days() if start_date <= day <= end_date}
        return rank_top_categories(self._table.read(days), [], top_n)

    def load(self, log: DataFrame) -> None:
        """Initializes the table from the log if it does not already exist."""
        self._rewriter.finish()
        if not self._table.days():
            self._rewriter.run(counts=count_daily_mentions(log))

    def add_feed(self, messages: DataFrame) -> None:
        """Adds unprocessed messages to the counts, rewriting only the affected date partitions."""
        self._rewriter.finish()
        with scratch_tables(messages.sparkSession) as materialize_fn:
            batch = self._journal.next_batch()
            if not (
                new_actions := self._journal.unseen(
                    batch, materialize_fn(parse_deduplicated_actions(messages))
                )
            ).isEmpty():
                counts = self._table.with_changes(
                    materialize_fn(count_daily_mentions(new_actions)),
                    _KEYS,
                    _sum_counts,
                )
                self._rewriter.run(
                    counts=counts,
                    batch=batch,
                    messages=new_actions.select("message_id", "received_at"),
                )

    def _install(
        self,
        counts: DataFrame,
        batch: int | None = None,
        messages: DataFrame | None = None,
    ) -> None:
        self._table.overwrite(counts)
        if messages is not None:
            self._journal.write(batch, messages)


def daily_category_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Builds the daily counts from the log, merges in the feed, and returns them with running totals."""
    log = read_log(spark, source)
    feed = read_feed(spark, source)
    counts = DailyCategoryCounts(spark, resolve_output_folder(spark, output))
    counts.load(log)
    counts.add_feed(feed)
    window = Window.partitionBy("category_id").orderBy("log_date")
    return counts.read().withColumns(
        {name: F.sum(column).over(window) for name, column in _RUNNING_TOTALS.items()}
    )
