"""Detect outages, promotions and click fraud from hourly click counts per category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import HOUR, from_epoch_seconds, time_slot_index
from shoptrail.operators.sessions import timed_actions
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize

BASELINE_DAYS = 7


def _median(values: list[Column]) -> Column:
    return sort_array(array(*values))[len(values) // 2]


def category_traffic_alerts(
    spark: SparkSession, source: str, min_change: int = 10, spreads: float = 5
) -> DataFrame:
    """Return the hours when a category's clicks spike or drop relative to the same hour of the previous seven days.

    ``usual_clicks`` is the median of those seven counts and ``usual_spread`` is their median absolute deviation (MAD).
    An alert requires a change of at least ``min_change`` that also exceeds ``spreads`` times the MAD. Hours without
    clicks count as 0, and the log's first week is used only as a baseline.
    """
    hour, lag_days = col("hour"), col("age")
    keys = col("click_category_id").alias("category_id"), time_slot_index(
        col("time"), HOUR
    ).alias("hour")
    hourly = materialize(timed_actions(read_log(spark, source)).groupBy(*keys).count())
    in_alert_range = hour.between(
        hourly.agg(F.min(hour) + 24 * BASELINE_DAYS).scalar(),
        hourly.agg(F.max(hour)).scalar(),
    )

    # Fan out each count to every hour that uses it. Hours that get no rows have all-zero counts and cannot alert.
    lagged_counts = {
        f"clicks_{days}": F.sum(when(lag_days == days, col("count")))
        for days in range(BASELINE_DAYS + 1)
    }
    current_count, *baseline_counts = map(col, lagged_counts)
    change = col("click_count") - col("usual_clicks")
    return (
        hourly.withColumn("age", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .withColumn("hour", hour + 24 * lag_days)
        .where(isnotnull("category_id") & in_alert_range)
        .groupBy("category_id", from_epoch_seconds(hour * HOUR).alias("hour_start"))
        .agg(*(zeroifnull(count).alias(name) for name, count in lagged_counts.items()))
        .withColumns(
            {"click_count": current_count, "usual_clicks": _median(baseline_counts)}
        )
        .withColumn(
            "usual_spread",
            _median([F.abs(count - col("usual_clicks")) for count in baseline_counts]),
        )
        .where(
            (F.abs(change) >= min_change)
            & (F.abs(change) > spreads * col("usual_spread"))
        )
        .withColumn("direction", when(change > 0, "spike").otherwise("drop"))
        .drop(*lagged_counts)
    )
