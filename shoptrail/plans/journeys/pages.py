"""Page transition, landing and exit metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from shoptrail.functions.actions import action_time, is_payment
from shoptrail.operators.paths import page_moves
from shoptrail.operators.skew import SessionSkewSplit
from shoptrail.sources.tables import read_log


def transition_metrics(log: DataFrame) -> DataFrame:
    """Compute transition count, distinct sessions, share of outgoing transitions and mean dwell time per page pair."""
    pairs = (
        SessionSkewSplit(log)
        .run(log, page_moves)
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("moves").alias("move_count"),
            count("*").alias("session_count"),
            F.sum("seconds").alias("seconds"),
        )
    )
    transition_count = col("move_count")
    share = transition_count / F.sum(transition_count).over(
        Window.partitionBy("from_page")
    )
    return pairs.withColumns(
        {"share": share, "mean_seconds": col("seconds") / transition_count}
    ).drop("seconds")


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Report page-to-page transitions with the mean dwell time before each."""
    return transition_metrics(read_log(spark, source))


def page_entry_exit_counts(log: DataFrame) -> DataFrame:
    """Count views, landings, exits, bounces and landings of paying sessions per page.

    The log is pre-aggregated to one row per session and page. Rows with no page or timestamp are grouped
    under a null page, because a payment on such a row still counts for its session.
    """
    on_path = col("page_id").isNotNull()
    session_window = Window.partitionBy("session_id")
    session_pages = (
        log.where(col("session_id").isNotNull())
        .withColumn("time", action_time())
        .groupBy(
            "session_id", when(col("time").isNotNull(), col("page_id")).alias("page_id")
        )
        .agg(
            count("*").alias("views"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            bool_or(is_payment()).alias("paid"),
        )
        .withColumns(
            {
                "landing": F.min(when(on_path, struct("first_time", "page_id"))).over(
                    session_window
                ),
                "exit": F.max(when(on_path, struct("last_time", "page_id"))).over(
                    session_window
                ),
                "path_length": F.sum(when(on_path, col("views"))).over(session_window),
                "paid": F.max("paid").over(session_window),
            }
        )
    )
    is_landing = col("page_id") == col("landing.page_id")
    return (
        session_pages.where(on_path)
        .groupBy("page_id")
        .agg(
            F.sum("views").alias("views"),
            count_if(is_landing).alias("landings"),
            count_if(col("page_id") == col("exit.page_id")).alias("exits"),
            count_if(is_landing & (col("path_length") == 1)).alias("bounces"),
            count_if(is_landing & col("paid")).alias("paying_landings"),
        )
    )


def landing_page_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report landing and exit pages, and how often each landing page leads to a bounce or a payment."""
    return page_entry_exit_counts(read_log(spark, source))
