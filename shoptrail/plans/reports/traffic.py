"""Traffic reports: daily session metrics and peak concurrency."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from shoptrail.functions.clock import HOUR, from_epoch_seconds, to_epoch_seconds
from shoptrail.functions.logic import sums
from shoptrail.operators.sessions import action_counts, timed_sessions
from shoptrail.sources.tables import read_log, create_small_df
from shoptrail.storage.scratch import materialize


def _median_visit_lengths(sessions: DataFrame) -> DataFrame:
    """Compute the exact daily median visit length from a histogram with one row per day and duration in seconds."""
    day_window = Window.partitionBy("start_date")
    histogram = (
        sessions.groupBy("start_date", "visit_length")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(day_window.orderBy("visit_length")),
                "total": F.sum("count").over(day_window),
            }
        )
    )
    lower_median = F.min(when(col("up_to") * 2 >= col("total"), col("visit_length")))
    upper_median = F.min(when(col("up_to") * 2 > col("total"), col("visit_length")))
    return histogram.groupBy("start_date").agg(
        ((lower_median + upper_median) / 2).alias("median_visit_length")
    )


def daily_metrics(log: DataFrame) -> DataFrame:
    """Compute daily metrics for timestamped sessions, attributing each session to its start date."""
    sessions = materialize(
        timed_sessions(log, *action_counts()).select(
            col("start_time").cast("date").alias("start_date"),
            "user_id",
            "visit_length",
            "step_length",
            (col("orders") > 0).alias("ordered"),
            (col("payments") > 0).alias("paid"),
        )
    )
    totals = sessions.groupBy("start_date").agg(
        count("*").alias("session_count"),
        count_distinct("user_id").alias("user_count"),
        count_if(col("step_length") == 1).alias("bounces"),
        count_if("ordered").alias("ordering_sessions"),
        count_if("paid").alias("paying_sessions"),
        (count_if("paid") / count("*")).alias("pay_rate"),
        avg("step_length").alias("mean_step_length"),
    )
    return totals.join(_median_visit_lengths(sessions), "start_date")


def daily_session_report(spark: SparkSession, source: str) -> DataFrame:
    """Report sessions, users, bounces, session depth and conversion per day."""
    return daily_metrics(read_log(spark, source))


def hourly_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return peak concurrency and the first second it is reached, for each hour in which a session starts.

    The running sum is partitioned by hour and covers at most 3,600 seconds in which the count changes.
    Each hour is seeded with the sessions still open from earlier hours, which requires collecting only
    one small row per hour to the driver.
    """
    second, delta = col("second"), col("change")
    start = to_epoch_seconds(col("start_time"))
    end_exclusive = to_epoch_seconds(col("end_time")) + 1
    deltas = materialize(
        sessions.select(
            stack(lit(2), start, lit(1), end_exclusive, lit(-1)).alias(
                "second", "change"
            )
        )
        .groupBy((floor(second / HOUR) * HOUR).alias("hour"), second)
        .agg(*sums("change"), count_if(delta > 0).alias("starts"))
    )
    hourly_deltas = sorted(deltas.groupBy("hour").agg(F.sum(delta)).collect())
    running_totals = accumulate(net_delta for _, net_delta in hourly_deltas)
    carryover_rows = [
        (hour, hour, total - net_delta, 0)
        for (hour, net_delta), total in zip(hourly_deltas, running_totals, strict=True)
    ]
    return (
        deltas.union(
            create_small_df(
                sessions.sparkSession,
                carryover_rows,
                "hour long, second long, change long, starts long",
            )
        )
        .withColumn(
            "open", F.sum(delta).over(Window.partitionBy("hour").orderBy(second))
        )
        .groupBy(from_epoch_seconds(col("hour")).alias("hour_start"))
        .agg(
            F.sum("starts").alias("started_sessions"),
            F.max("open").alias("peak_sessions"),
            from_epoch_seconds(max_by(second, struct("open", -second))).alias(
                "peak_time"
            ),
        )
        .where(col("started_sessions") > 0)
    )


def concurrent_session_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Report peak concurrent sessions per hour for capacity planning."""
    return hourly_peak_concurrency(timed_sessions(read_log(spark, source)))
