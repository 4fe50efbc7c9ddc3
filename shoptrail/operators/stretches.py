"""Sessionizes activity by inactivity gaps, without sorting the individual actions of a user or session.

Time is divided into buckets as wide as the idle timeout. No boundary can fall inside a bucket, so each is
pre-aggregated into one interval, and only the intervals are sorted: at most 48 per day for a 30-minute timeout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from shoptrail.functions.clock import MINUTE, seconds_between, time_slot_index

IDLE_SECONDS = 30 * MINUTE


def idle_time_bucket(timestamp: Column, idle_seconds: int = IDLE_SECONDS) -> Column:
    """Return the time bucket used to pre-aggregate actions into intervals."""
    return time_slot_index(timestamp, idle_seconds).alias("slot")


def sessionize_intervals(
    intervals: DataFrame, key: str, output_column: str, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Assign each interval a gap-based session number, starting at 1 for each key.

    Intervals have a ``start_time`` and an ``end_time`` and may overlap. A gap of exactly ``idle_seconds``
    does not start a new session.
    """
    window = Window.partitionBy(key).orderBy("start_time", "end_time")
    active_until = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = coalesce(
        seconds_between(active_until, col("start_time")) > idle_seconds, lit(True)
    )
    numbered = intervals.withColumn("_opens", is_start).withColumn(
        output_column, count_if("_opens").over(window).cast("int")
    )
    return numbered.drop("_opens")
