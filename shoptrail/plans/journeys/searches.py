"""Search outcomes: clicks, purchases, retries and abandonment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, when

from shoptrail.functions.actions import (
    is_click,
    is_order,
    is_payment,
    is_search,
    keyword,
)
from shoptrail.functions.logic import any_of
from shoptrail.operators.ranking import first_per_group
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize


def attribute_to_last_search(log: DataFrame) -> DataFrame:
    """Count searches, sessions and attributed clicks, orders and payments per keyword.

    Each action is attributed to its session's latest search in the same second or earlier. Ties between
    searches in the same second go to the lexicographically smallest keyword.
    """
    outcomes = {
        "click_actions": is_click(),
        "order_actions": is_order(),
        "pay_actions": is_payment(),
    }

    def attribute_actions(df: DataFrame, lane: SkewBranch) -> DataFrame:
        flags = (condition.alias(name) for name, condition in outcomes.items())
        actions = timed_actions(df.where(any_of(outcomes.values()))).select(
            "session_id", "time", *flags
        )
        deduped_searches = (
            timed_actions(df.where(is_search()))
            .groupBy("session_id", col("time").alias("search_time"))
            .agg(F.min("search_keyword").alias("search_keyword"))
        )
        return lane.asof_join(
            lane.with_copies(actions), deduped_searches, "time", "search_time"
        )

    attributed = (
        SessionSkewSplit(log)
        .run(log, attribute_actions)
        .groupBy("search_keyword")
        .agg(*(F.sum(when(col(name), col("copies"))).alias(name) for name in outcomes))
    )
    searches = (
        timed_actions(log.where(is_search()), "session_id")
        .groupBy("search_keyword")
        .agg(
            F.count("*").alias("search_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    return searches.join(attributed, "search_keyword", "left").fillna(0)


def search_keyword_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Attribute clicks, orders and payments to the preceding search to show which keywords convert."""
    return attribute_to_last_search(read_log(spark, source))


def _searches_with_outcomes(log: DataFrame, lane: SkewBranch) -> DataFrame:
    """Return one search per session and second with its outcome: a click, another search, or neither."""
    events_per_second = (
        timed_actions(log.where(is_search() | is_click()))
        .groupBy("session_id", "time")
        .agg(
            F.min(keyword()).alias("search_keyword"),
            bool_or(is_click()).alias("clicked"),
        )
    )
    has_click = col("clicked") | (
        col("next").isNotNull() & col("next.search_keyword").isNull()
    )
    return (
        lane.timeline(["session_id"], "time")
        .backwards()
        .previous(events_per_second, "next")
        .where(col("search_keyword").isNotNull())
        .withColumns(
            {
                "answered": has_click,
                "retried_as": when(~has_click, col("next.search_keyword")),
            }
        )
        .select("search_keyword", "answered", "retried_as")
    )


def failed_searches(spark: SparkSession, source: str) -> DataFrame:
    """Report keywords with zero-click searches, and their most common rewrites as synonym candidates.

    A search is ``retried`` if another search follows before any click, and ``abandoned`` if neither follows. Searches
    are deduplicated per session and second, keeping the lexicographically smallest keyword.
    """
    log = read_log(spark, source)
    outcomes = SessionSkewSplit(log).run(log, _searches_with_outcomes)
    outcome_counts = materialize(outcomes.groupBy(outcomes.columns).count())
    count = col("count")
    is_retried = col("retried_as").isNotNull()
    totals = outcome_counts.groupBy("search_keyword").agg(
        F.sum(count).alias("searches"),
        F.sum(when(is_retried, count).otherwise(0)).alias("retried"),
        F.sum(when(~is_retried & ~col("answered"), count).otherwise(0)).alias(
            "abandoned"
        ),
    )
    rewrites = outcome_counts.where(col("retried_as") != col("search_keyword"))
    top_rewrites = first_per_group(
        rewrites, ["search_keyword"], [count.desc(), "retried_as"]
    ).select(
        "search_keyword",
        col("retried_as").alias("usual_rewrite"),
        count.alias("usual_rewrites"),
    )
    return totals.where(col("retried") + col("abandoned") > 0).join(
        top_rewrites, "search_keyword", "left"
    )
