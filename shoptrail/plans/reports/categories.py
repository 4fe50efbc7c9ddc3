"""Category and product popularity reports: overall, by city, by day, and excluding bot traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, when

from shoptrail.functions.actions import (
    action_time,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.mentions import (
    COUNTS,
    TOP_SIZE,
    count_daily_mentions,
    count_mentions,
    primary_categories,
    rank_top_categories,
    mentions,
    popularity_order,
)
from shoptrail.operators.ranking import rank_all, rank_per_group, top_per_group
from shoptrail.operators.sessions import aggregate_sessions, with_profiles
from shoptrail.sources.tables import read_log, read_users

# A session is flagged as a bot if it exceeds CRAWLER_STEPS, or exceeds SCRIPT_STEPS at a faster-than-human rate.
CRAWLER_STEPS = 1000
SCRIPT_STEPS = 30
MIN_HUMAN_SECONDS_PER_STEP = 2


def actions_by_kind(spark: SparkSession, source: str) -> DataFrame:
    """Return each log row once per action type it matches: search, click, order or payment."""
    kind_predicates = {
        "search": is_search(),
        "click": is_click(),
        "order": is_order(),
        "pay": is_payment(),
    }
    kind = explode(
        array(*(when(predicate, name) for name, predicate in kind_predicates.items()))
    )
    return (
        read_log(spark, source)
        .select(kind.alias("kind"), "*")
        .where(col("kind").isNotNull())
    )


def category_events(spark: SparkSession, source: str) -> DataFrame:
    """Flatten clicks, orders and payments into one row per category mention."""
    return mentions(read_log(spark, source)).select(
        "session_id",
        "user_id",
        action_time().alias("action_time"),
        "kind",
        "category_id",
    )


def category_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all mentioned categories by their click, order and payment counts."""
    return rank_all(
        count_mentions(read_log(spark, source)), popularity_order(), "category_rank"
    )


def rank_categories_by_city(
    log: DataFrame, users: DataFrame, size: int = TOP_SIZE
) -> DataFrame:
    """Return the top categories per city, attributing each action to the city of its session's user."""
    cities = with_profiles(
        aggregate_sessions(log), users.where(col("city").isNotNull())
    ).select("session_id", "city")
    counts = lookup_join(count_mentions(log, "session_id"), cities, ["session_id"])
    return rank_top_categories(counts, ["city"], size)


def top_categories_per_city(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten categories for every city without running a separate task per city."""
    return rank_categories_by_city(read_log(spark, source), read_users(spark, source))


def daily_rank_changes(log: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return the top categories per log date, with their rank in the previous day's full ranking."""
    ranked = rank_per_group(
        count_daily_mentions(log), ["log_date"], popularity_order(), "category_rank"
    )
    previous_ranks = ranked.select(
        date_add("log_date", 1).alias("log_date"),
        "category_id",
        col("category_rank").alias("previous_rank"),
    )
    return (
        ranked.where(col("category_rank") <= size)
        .join(previous_ranks, ["log_date", "category_id"], "left")
        .withColumn("places_gained", col("previous_rank") - col("category_rank"))
    )


def daily_category_rank_moves(spark: SparkSession, source: str) -> DataFrame:
    """Return each day's top ten categories with their day-over-day rank change."""
    return daily_rank_changes(read_log(spark, source))


def rank_top_products(log: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return the most popular products per category, with ``product_rank``."""
    products = count_mentions(log, subject="product").join(
        primary_categories(log), "product_id"
    )
    ranked = top_per_group(
        products, ["category_id"], popularity_order("product"), size, "product_rank"
    )
    return ranked.select("category_id", "product_id", *COUNTS, "product_rank")


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten products per category by clicks, orders and payments."""
    return rank_top_products(read_log(spark, source))


def is_robot() -> Column:
    """Return a predicate that flags aggregated sessions as bots by step count and action rate."""
    steps = col("step_length")
    too_fast = col("visit_length") < steps * MIN_HUMAN_SECONDS_PER_STEP
    return (steps > CRAWLER_STEPS) | ((steps > SCRIPT_STEPS) & too_fast)


def rank_with_and_without_robots(log: DataFrame) -> DataFrame:
    """Return each category's human mention counts, bot clicks, and ranks excluding and including bots."""
    bot_sessions = (
        aggregate_sessions(log)
        .where(is_robot())
        .select("session_id", lit(True).alias("robot"))
    )
    session_mentions = count_mentions(
        log.where(col("session_id").isNotNull()), "session_id"
    )
    is_human = col("robot").isNull()
    counts = (
        lookup_join(session_mentions, bot_sessions, ["session_id"], "left")
        .groupBy("category_id")
        .agg(
            *(
                F.sum(when(is_human, col(name)).otherwise(0)).alias(name)
                for name in COUNTS
            ),
            *(F.sum(name).alias(f"raw_{name}") for name in COUNTS),
        )
        .withColumn("robot_clicks", col("raw_click_count") - col("click_count"))
    )
    raw_order = [*(-col(f"raw_{name}") for name in COUNTS), col("category_id")]
    ranked = rank_all(
        rank_all(counts, popularity_order(), "clean_rank"), raw_order, "raw_rank"
    )
    return ranked.select(
        "category_id", *COUNTS, "robot_clicks", "clean_rank", "raw_rank"
    )


def ranking_without_robots(spark: SparkSession, source: str) -> DataFrame:
    """Compare category rankings with and without traffic from crawlers and click scripts."""
    return rank_with_and_without_robots(read_log(spark, source))
