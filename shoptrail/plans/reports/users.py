"""User segmentation, activity and retention reports.

Windows partitioned by user or session run on one row per day or week, so hot keys do not skew them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from shoptrail.functions.actions import is_payment
from shoptrail.functions.clock import week_start
from shoptrail.functions.logic import sums
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.mentions import count_mentions, rank_top_categories
from shoptrail.operators.sessions import (
    extent_aggregates,
    aggregate_sessions,
    to_single_step_sessions,
    timed_actions,
    with_profiles,
)
from shoptrail.sources.tables import read_log, read_users
from shoptrail.storage.scratch import materialize

ROLLING_DAYS = {"daily_users": 1, "users_7d": 7, "users_28d": 28}


def audience_cube(log: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of sessions, users, actions and paying sessions by sex, age band, occupation and city.

    Each user belongs to exactly one cell per grouping set, so distinct user counts are additive and the
    cube's 16x expansion runs on rows pre-aggregated to the finest grain. ``rolled_up`` is the grouping ID,
    with a bit set for each rolled-up dimension, which distinguishes subtotals from null values.
    """
    dimensions = ("sex", "age_band", "professional", "city")
    measures = ("session_count", "user_count", "action_count", "paying_sessions")
    user_metrics = (
        aggregate_sessions(log, bool_or(is_payment()).alias("paid"))
        .groupBy("user_id")
        .agg(
            count("*").alias("session_count"),
            lit(1).alias("user_count"),
            F.sum("step_length").alias("action_count"),
            count_if("paid").alias("paying_sessions"),
        )
    )
    return (
        with_profiles(user_metrics, users)
        .withColumn("age_band", floor(col("age") / 10) * 10)
        .groupBy(*dimensions)
        .agg(*sums(*measures))
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sums(*measures))
        .select("rolled_up", *dimensions, *measures)
    )


def segment_session_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report the size of every segment across the four user filter dimensions, including all subtotals."""
    return audience_cube(read_log(spark, source), read_users(spark, source))


def _session_days(log: DataFrame) -> DataFrame:
    """Return one row per session and day with the session-level user; ``is_first`` flags one row per session."""
    session_window = Window.partitionBy("session_id")
    return (
        to_single_step_sessions(log)
        .groupBy("session_id", col("start_time").cast("date").alias("day"))
        .agg(
            *extent_aggregates(),
            bool_or(is_payment()).alias("paid"),
            F.max(when(is_payment(), col("end_time"))).alias("last_paid"),
        )
        .withColumns(
            {
                "user_id": F.min("user_id").over(session_window),
                "paid": F.max("paid").over(session_window),
                "is_first": row_number().over(session_window.orderBy("day")) == 1,
            }
        )
    )


def account_activity(log: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate session activity to one row per account, including accounts with no sessions."""
    session_days = materialize(_session_days(log))
    activity = session_days.groupBy("user_id").agg(
        count_if("is_first").alias("session_count"),
        F.sum("step_length").alias("action_count"),
        count_if(col("is_first") & col("paid")).alias("paying_sessions"),
        count_distinct("day").alias("active_days"),
        F.min("start_time").alias("first_seen"),
        F.max("end_time").alias("last_seen"),
        F.max("last_paid").alias("last_paid"),
    )
    session_users = session_days.where("is_first").select("session_id", "user_id")
    counts = lookup_join(
        count_mentions(log, "session_id"), session_users, ["session_id"]
    )
    favourite_categories = rank_top_categories(counts, ["user_id"], size=1).select(
        "user_id", col("category_id").alias("favourite_category_id")
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .fillna(0)
        .join(favourite_categories, "user_id", "left")
    )


def user_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report each account's visits, purchases and favourite category."""
    return account_activity(read_log(spark, source), read_users(spark, source))


def cohort_retention(log: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute retention for that week and each later one."""
    cohort_activity = materialize(
        timed_actions(log, "user_id")
        .select("user_id", week_start(col("time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_users"))
    )
    weeks_observed = (datediff("last_week", "cohort_week") / 7).cast("int")
    week_spine = (
        cohort_activity.where(col("week") == col("cohort_week"))
        .select("cohort_week", col("active_users").alias("cohort_users"))
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .withColumn("weeks_later", explode(sequence(lit(0), weeks_observed)))
        .withColumn("week", date_add("cohort_week", col("weeks_later") * 7))
    )
    return (
        week_spine.join(cohort_activity, ["cohort_week", "week"], "left")
        .fillna({"active_users": 0})
        .select("cohort_week", "weeks_later", "cohort_users", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report weekly retention for each cohort of new users."""
    return cohort_retention(read_log(spark, source))


def rolling_user_counts(log: DataFrame) -> DataFrame:
    """Compute exact distinct user counts over trailing windows using additive sums.

    Each active day starts an interval that lasts until the user's next active day. On any date, a user is
    therefore counted exactly once in every window that contains their latest active day.
    """
    max_window_days = max(ROLLING_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = (
        timed_actions(log, "user_id")
        .select("user_id", col("time").cast("date").alias("day"))
        .distinct()
        .select(
            "day",
            lag("day").over(user_window).isNull().alias("is_new"),
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("days_standing"),
        )
        .groupBy("day", "is_new", "days_standing")
        .count()
    )
    days_since_active = col("age")
    predicates = {
        "new_users": (days_since_active == 0) & col("is_new"),
        **{name: days_since_active < days for name, days in ROLLING_DAYS.items()},
    }
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("days_standing") - 1)))
        .groupBy(date_add("day", days_since_active).alias("active_date"))
        .agg(
            *(
                F.sum(when(predicate, col("count")).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            )
        )
        .where(col("daily_users") > 0)
        .select("active_date", "daily_users", "new_users", "users_7d", "users_28d")
    )


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day active users, plus new users per day."""
    return rolling_user_counts(read_log(spark, source))
