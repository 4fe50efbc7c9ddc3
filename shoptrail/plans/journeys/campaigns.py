"""Attribute purchases to the campaign pages the user viewed beforehand.

Shared accounts can have very large numbers of touches and purchases, so the two are never joined pairwise. Instead,
each user's touches are numbered, each purchase maps to a range of those numbers, and a running total distributes the
credit over the ranges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from shoptrail.functions.actions import is_payment
from shoptrail.functions.clock import DAY, add_seconds
from shoptrail.functions.logic import sums
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.timeline import Timeline
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize, scratch_tables

FIRST_CAMPAIGN_PAGE = 100

# Use decimals so that a share added to the running total cancels exactly when its range ends.
_SHARE_TYPE = "decimal(38, 21)"
_TOUCHES_PER_SLICE = 100_000


def _number_touches(events: DataFrame, window_days: int) -> DataFrame:
    """Return touches and attribution window boundaries, with the user's running touch count as ``number``."""
    time = col("time")
    touches = events.where(isnotnull("page_id")).select(
        "user_id", "time", "page_id", lit(1).alias("turn")
    )
    window_start = struct(
        add_seconds(time, -window_days * DAY).alias("time"), lit(0).alias("turn")
    )
    window_end = struct(time, lit(2).alias("turn"))
    purchases = events.where("paid").select("user_id", "time").distinct()
    bounds = purchases.select(
        "user_id", time.alias("paid_at"), inline(array(window_start, window_end))
    )
    timeline = Timeline.by_time(["user_id"], "time", "turn", "page_id")
    return timeline.running_total(
        touches.unionByName(bounds, allowMissingColumns=True),
        col("turn") == 1,
        "number",
    )


def _credit_touches(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each touch's credit from the purchases whose ``first`` to ``last`` range includes it."""
    first, last = col("first"), col("last")
    share = lit(1).cast("decimal(1, 0)") / (last - first + 1)
    deltas = stack(
        lit(3),
        *(first, lit(1), lit(0), share),
        *(last, lit(0), lit(1), lit(None)),
        *(last + 1, lit(0), lit(0), -share),
    )
    by_number = (
        purchases.select(
            "user_id", deltas.alias("number", "first_credit", "last_credit", "change")
        )
        .unionByName(
            touches.select("user_id", "number", "page_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "number")
        .agg(
            F.max("page_id").alias("page_id"),
            *sums("first_credit", "last_credit", "change"),
        )
    )
    timeline = Timeline(
        ["user_id"], ["number"], floor(col("number") / _TOUCHES_PER_SLICE)
    )
    return timeline.running_total(
        by_number, col("change"), "even_credit", _SHARE_TYPE
    ).where(isnotnull("page_id"))


def campaign_attribution(
    spark: SparkSession,
    source: str,
    window_days: int = 7,
    first_campaign_page: int = FIRST_CAMPAIGN_PAGE,
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of purchases to campaign pages, across sessions.

    A *touch* is a campaign page view and a *purchase* is a payment, each deduplicated per user and second. A purchase
    is attributed to the touches in the preceding ``window_days``, both bounds inclusive. Purchases with no touches
    are reported under a null page.
    """
    page = when(col("page_id") >= first_campaign_page, col("page_id")).alias("page_id")
    events = (
        timed_actions(read_log(spark, source), "user_id")
        .select("user_id", "time", page, is_payment().alias("paid"))
        .where(isnotnull("page_id") | col("paid"))
        .groupBy("user_id", "time", "page_id")
        .agg(bool_or("paid").alias("paid"))
    )
    credit_cols = ("first_credit", "last_credit", "even_credit")
    has_touches = col("first") <= col("last")
    with scratch_tables(spark) as checkpoint:
        numbered = checkpoint(_number_touches(checkpoint(events), window_days))
        windows = numbered.where(isnotnull("paid_at")).groupBy("user_id", "paid_at")
        purchases = windows.agg(
            (F.min("number") + 1).alias("first"), F.max("number").alias("last")
        )
        attributed = _credit_touches(
            numbered.where(isnotnull("page_id")), purchases.where(has_touches)
        )
        unattributed = purchases.where(~has_touches).select(
            *(lit(1).alias(name) for name in credit_cols)
        )
        by_page = attributed.unionByName(
            unattributed, allowMissingColumns=True
        ).groupBy("page_id")
        totals = by_page.agg(count("page_id").alias("touch_count"), *sums(*credit_cols))
        return materialize(
            totals.withColumn("even_credit", col("even_credit").cast("double")).fillna(
                0, credit_cols
            )
        )
