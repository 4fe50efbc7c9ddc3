"""Streaming counts over event-time windows.

Spark's state store holds about a day of message IDs and counts, bounded by a watermark. Each batch emits
the counts that changed and upserts them into the output table, so the tables include the latest hours
and replaying a batch is idempotent.

Actions that arrive behind the watermark are not lost. Spark drops them from the aggregation, but the job
detects them and recomputes the affected days from the feed. Nothing is recomputed unless an action is that late.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    timestamp_seconds,
    unix_seconds,
)

from shoptrail.functions.actions import is_click, is_order, is_payment, is_search
from shoptrail.functions.clock import (
    DAY,
    HOUR,
    from_epoch_seconds,
    start_of_day,
    add_seconds,
    to_epoch_seconds,
)
from shoptrail.functions.logic import any_of, sums
from shoptrail.operators.mentions import COUNTS, TOP_SIZE, count_mentions
from shoptrail.operators.ranking import top_per_group
from shoptrail.schemas import FEED
from shoptrail.sources.feed import ON_TIME_SECONDS, parse_on_time_actions
from shoptrail.sources.tables import read_feed, read_users, stream_table
from shoptrail.storage.day_table import DayTable
from shoptrail.storage.rewrites import Rewriter
from shoptrail.storage.scratch import resolve_output_folder, scratch_tables
from shoptrail.streaming.runner import CATCH_UP, StreamOptions, run_stream

WATERMARK_DAYS = 1

# Maximum gap between the start of a one-hour window and the arrival time of an on-time action in that window.
_ARRIVAL_MARGIN_SECONDS = ON_TIME_SECONDS + HOUR

TransformFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WindowedCount:
    """Incrementally maintains a table of counts from the feed, partitioned by the date of ``window_start``.

    ``count`` aggregates the actions matching ``wanted`` over an ``event_time`` window and must count all of them.
    ``prepare`` converts the counts to table rows. These replace the stored rows with the same ``keys``,
    or are combined with them by ``merge`` if it is set.
    """

    name: str
    columns: str
    keys: Sequence[str]
    wanted: Column
    count: TransformFn
    prepare: TransformFn = lambda counts: counts
    merge: TransformFn | None = None

    def run(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        options: StreamOptions,
    ) -> DataFrame:
        """Run the stream and return the output table."""
        messages = stream_table(spark, source, FEED, options.files_per_batch)
        folder = f"{resolve_output_folder(spark, output)}/{self.name}"
        schema = f"window_start timestamp_ntz, {self.columns}"
        table = DayTable(
            spark, f"{folder}/count", schema, col("window_start").cast("date")
        )
        rewriter = Rewriter(spark, f"{folder}/count_rewrite", table.overwrite)

        def upsert_batch(_: int, batch_df: DataFrame) -> None:
            rewriter.finish()
            with scratch_tables(spark) as materialize:
                batch_df, is_count = materialize(batch_df), col("time").isNull()
                late_days = _find_days_behind_watermark(
                    table, batch_df.where(~is_count)
                )
                if not (
                    changes := materialize(self.prepare(batch_df.where(is_count)))
                ).isEmpty():
                    rewriter.run(
                        rows=table.with_changes(changes, self.keys, self.merge)
                    )
            if late_days:
                rewriter.run(rows=self._recount(read_feed(spark, source), late_days))

        event_times = parse_on_time_actions(messages).where(self.wanted).select("time")
        counts_and_times = self._counts(messages).unionByName(
            event_times, allowMissingColumns=True
        )
        run_stream(counts_and_times, folder, upsert_batch, options)
        return table.read()

    def _counts(self, messages: DataFrame) -> DataFrame:
        """Deduplicate actions and count them per window, for either streaming or batch input.

        Watermarks require an instant, so wall-clock times are interpreted as UTC.
        """
        actions = (
            parse_on_time_actions(messages)
            .where(self.wanted)
            .withColumn("event_time", timestamp_seconds(to_epoch_seconds(col("time"))))
            .withWatermark("event_time", f"{WATERMARK_DAYS} days")
            .dropDuplicates(["message_id", "event_time"])
        )
        window_start = from_epoch_seconds(unix_seconds("window.start"))
        return (
            self.count(actions).withColumn("window_start", window_start).drop("window")
        )

    def _recount(self, feed: DataFrame, days: set[date]) -> DataFrame:
        in_arrival_range = any_of(map(_is_received_near, days))
        return self.prepare(
            self._counts(feed.where(in_arrival_range)).where(
                col("window_start").cast("date").isin(*days)
            )
        )


def _is_received_near(day: date) -> Column:
    earliest, latest = (
        add_seconds(start_of_day(day), seconds)
        for seconds in (-_ARRIVAL_MARGIN_SECONDS, DAY + _ARRIVAL_MARGIN_SECONDS)
    )
    return col("received_at").between(earliest, latest)


def _find_days_behind_watermark(table: DayTable, actions: DataFrame) -> set[date]:
    """Return the window start dates of actions that Spark may have dropped as late data.

    No previously processed action is later than the end of the latest stored window, which bounds the watermark
    to within an hour.
    """
    if not (stored_days := table.days()):
        return set()
    latest_window_start = (
        table.read([max(stored_days)]).agg(F.max("window_start")).scalar()
    )
    late_actions = actions.where(
        col("time") <= add_seconds(latest_window_start, HOUR - WATERMARK_DAYS * DAY)
    )
    window_starts = array(add_seconds(col("time"), 1 - HOUR), col("time"))
    return table.days_of(
        late_actions.select(explode(window_starts).alias("window_start"))
    )


def stream_hourly_category_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain hourly click, order and payment counts per category from the live feed."""
    counts = WindowedCount(
        name="hourly_category_count",
        columns=", ".join(f"{name} long" for name in ("category_id", *COUNTS)),
        keys=["window_start", "category_id"],
        wanted=is_click() | is_order() | is_payment(),
        count=lambda actions: count_mentions(actions, F.window("event_time", "1 hour")),
    )
    return counts.run(spark, source, output, options).withColumnRenamed(
        "window_start", "hour_start"
    )


def _count_searches(actions: DataFrame) -> DataFrame:
    window = F.window("event_time", "1 hour", "15 minutes")
    return actions.groupBy(window, "search_keyword").agg(
        F.count("*").alias("search_count")
    )


def _get_top_keywords(counts: DataFrame) -> DataFrame:
    order_by = [desc("search_count"), "search_keyword"]
    return top_per_group(counts, ["window_start"], order_by, TOP_SIZE, "keyword_rank")


def _merge_trends(candidates: DataFrame) -> DataFrame:
    latest_counts = candidates.groupBy("window_start", "search_keyword").agg(
        F.max("search_count").alias("search_count")
    )
    return _get_top_keywords(latest_counts)


def stream_trending_keywords(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the top ten search keywords per one-hour window, sliding every 15 minutes.

    Counts only increase, so a window's new top ten is a subset of its previous top ten and the top ten
    keywords updated by the batch. Only the top ten therefore need to be stored.
    """
    trends = WindowedCount(
        name="trending_keyword",
        columns="keyword_rank int, search_keyword string, search_count long",
        keys=["window_start"],
        wanted=is_search(),
        count=_count_searches,
        prepare=_get_top_keywords,
        merge=_merge_trends,
    )
    return trends.run(spark, source, output, options)


def _count_per_user(actions: DataFrame) -> DataFrame:
    counts = F.count("*").alias("action_count"), count_if(is_payment()).alias(
        "pay_actions"
    )
    return actions.groupBy(F.window("event_time", "1 hour"), "user_id").agg(*counts)


def stream_city_traffic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain hourly counts of actions, exact distinct users and payments per city from the live feed.

    The stream aggregates by hour and user before the city lookup, so a high-volume user is a single row in the join.
    """
    user_cities = read_users(spark, source).select("user_id", "city")
    hourly_user_counts = WindowedCount(
        name="hourly_user_traffic",
        columns="user_id long, city string, action_count long, pay_actions long",
        keys=["window_start", "user_id"],
        wanted=col("user_id").isNotNull(),
        count=_count_per_user,
        prepare=lambda counts: counts.join(user_cities, "user_id", "left"),
    )
    return (
        hourly_user_counts.run(spark, source, output, options)
        .where(col("city").isNotNull())
        .groupBy(col("window_start").alias("hour_start"), "city")
        .agg(
            *sums("action_count"),
            F.count("*").alias("user_count"),
            *sums("pay_actions"),
        )
    )
