"""Forecast a week of hourly session counts from daily and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    hour,
    lit,
    percentile,
    try_divide,
    weekday,
)

from shoptrail.functions.clock import HOUR, hour_start, start_of_day, add_seconds
from shoptrail.functions.logic import sums
from shoptrail.operators.sessions import timed_sessions
from shoptrail.plans.models import DEFAULT_CUTOFF
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize

FORECAST_HOURS = 7 * 24

# Half-life of the exponential decay applied to each day's weight. Weights are always positive integers.
HALF_LIFE_DAYS = 56
_WEIGHT_SCALE = 10_000


def _calendar_features(timestamp: Column) -> dict[str, Column]:
    return {
        "day": timestamp.cast("date"),
        "weekday": weekday(timestamp.cast("date")),
        "hour": hour(timestamp),
    }


def weekly_forecast(hourly_counts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the week starting at the cutoff from all earlier ``sessions`` counts per ``hour_start``.

    Each daily total is the recency-weighted median for that weekday, so a one-off sale is not mistaken for
    seasonality. The total is distributed using the hourly profile of all days. Days without sessions are
    treated as missing data.
    """
    start = col("hour_start")
    weight = col("weight")
    history = (
        hourly_counts.where(start < start_of_day(cutoff))
        .withColumns(_calendar_features(start))
        .withColumn(
            "weight",
            ceil(_WEIGHT_SCALE * 0.5 ** (datediff(lit(cutoff), "day") / HALF_LIFE_DAYS))
            + 1,
        )
    )
    daily_totals = history.groupBy("day", "weekday", "weight").agg(*sums("sessions"))
    weighted_median = percentile("sessions", 0.5, weight)
    weekday_levels = daily_totals.groupBy("weekday").agg(weighted_median.alias("level"))
    hourly_profile = history.groupBy("hour").agg(
        F.sum(col("sessions") * weight).alias("at_this_hour")
    )
    level = coalesce("level", daily_totals.agg(weighted_median).scalar())
    share = try_divide(
        "at_this_hour", hourly_profile.agg(F.sum("at_this_hour")).scalar()
    )
    return (
        hourly_counts.sparkSession.range(0, FORECAST_HOURS, numPartitions=1)
        .select(add_seconds(start_of_day(cutoff), col("id") * HOUR).alias("hour_start"))
        .withColumns(_calendar_features(start))
        .join(weekday_levels, "weekday", "left")
        .join(hourly_profile, "hour", "left")
        .join(hourly_counts, "hour_start", "left")
        .select(
            "hour_start",
            col("sessions").alias("actual_sessions"),
            (level * share).alias("forecast_sessions"),
        )
        .fillna(0)
    )


def forecast_hourly_sessions(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual session starts for each hour of the week starting at the cutoff."""
    starts_by_hour = timed_sessions(read_log(spark, source)).groupBy(
        hour_start(col("start_time")).alias("hour_start")
    )
    return weekly_forecast(
        materialize(starts_by_hour.agg(count("*").alias("sessions"))), cutoff
    )
