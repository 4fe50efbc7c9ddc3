"""Frequent page sequences and per-page payment probabilities from session paths."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.functions.actions import is_payment
from shoptrail.functions.lists import join_with_commas
from shoptrail.functions.logic import sums
from shoptrail.operators.graphs.chains import success_probabilities
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.paths import path_steps, steps_with_previous
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit, shuffle_partitions
from shoptrail.operators.task_size import limit_task_size
from shoptrail.plans.mining.support import to_min_support
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize, scratch_tables

# _compress_paths is lossless only for patterns up to this length.
MAX_PATTERN_LENGTH = 4

# Maximum size, in pages, of a prefix's projected database for PrefixSpan to mine it in a single task.
PAGES_PER_TASK = 1_000_000


def _page_visits(log: DataFrame, lane: SkewBranch) -> DataFrame:
    """Deduplicate consecutive views of the same page within a session, keeping the first."""
    steps = steps_with_previous(log, lane, "page_id")
    return steps.where(~col("page_id").eqNullSafe(col("previous.page_id"))).select(
        "session_id", "time", "page_id"
    )


def _compress_paths(visits: DataFrame, lane: SkewBranch) -> DataFrame:
    """Compress each session's page sequence so that its maximum length depends only on its distinct page count.

    If a path contains the pattern a, b, c, d, it also matches using the first a, the first b after that, the
    last d and the last c before that. The path is therefore split at each page's first and last occurrence,
    and only the first and last visit to each page are kept within each segment.
    """
    time = col("time")
    time_bounds = [F.min("time").alias("first"), F.max("time").alias("last")]
    with_bounds = lane.join(
        visits,
        visits.groupBy("session_id", "page_id").agg(*time_bounds),
        ["session_id", "page_id"],
    )
    flagged = with_bounds.select(
        *visits.columns, time.isin(col("first"), col("last")).alias("is_cut")
    )
    sorted_visits = sort_array(collect_list(struct("time", "page_id")))
    return (
        lane.timeline(["session_id"], "time", "page_id")
        .running_total(flagged, col("is_cut"), "cuts_so_far")
        .groupBy("session_id", "page_id", "cuts_so_far", "is_cut")
        .agg(*time_bounds)
        .withColumn("time", explode(array_distinct(array("first", "last"))))
        .groupBy("session_id")
        .agg(
            transform(sorted_visits, lambda visit: array(visit.page_id)).alias(
                "sequence"
            )
        )
        .select("sequence")
    )


def page_patterns(
    log: DataFrame, min_support: Fraction = Fraction("0.05")
) -> DataFrame:
    """Return the sequences of two to four pages found in at least ``min_support`` of the paths, allowing gaps.

    Consecutive views of the same page count as one visit. Infrequent pages are pruned before paths are collected.
    """
    skew_split = SessionSkewSplit(log)
    with scratch_tables(log.sparkSession) as save_scratch:
        visits = save_scratch(skew_split.run(log, _page_visits))
        path_count = visits.select("session_id").distinct().count()
        min_count = max(1, math.ceil(min_support * path_count))
        page_counts = visits.groupBy("page_id").agg(
            count_distinct("session_id").alias("paths")
        )
        frequent_pages = save_scratch(page_counts.where(col("paths") >= min_count))
        paths = save_scratch(
            skew_split.run(
                lookup_join(visits, frequent_pages, ["page_id"], "left_semi"),
                _compress_paths,
            )
        )
        prefix_span = PrefixSpan(
            minSupport=to_min_support(min_count, paths.count()),
            maxPatternLength=MAX_PATTERN_LENGTH,
            maxLocalProjDBSize=PAGES_PER_TASK,
        )
        patterns = prefix_span.findFrequentSequentialPatterns(
            paths.repartition(shuffle_partitions(log))
        )
        return materialize(
            patterns.where(size("sequence") > 1).select(
                join_with_commas(flatten("sequence")).alias("pattern"),
                size("sequence").alias("pattern_length"),
                col("freq").alias("session_count"),
                (col("freq") / path_count).alias("support"),
            )
        )


def frequent_page_paths(spark: SparkSession, source: str) -> DataFrame:
    """Mine frequent page sequences as candidates for target page flows."""
    return page_patterns(read_log(spark, source))


def _steps_before_payment(log: DataFrame, lane: SkewBranch) -> DataFrame:
    """Return the steps before each session's first payment, with the ``next`` step and a session-level ``pays`` flag."""
    first_payments = (
        timed_actions(log.where(is_payment()))
        .groupBy("session_id")
        .agg(F.min("time").alias("paid_at"))
    )
    steps = (
        lane.join(
            path_steps(log, lane, "page_id"), first_payments, ["session_id"], "left"
        )
        .where(col("paid_at").isNull() | (col("time") < col("paid_at")))
        .select(
            "session_id",
            "time",
            "page_id",
            "copies",
            col("paid_at").isNotNull().alias("pays"),
        )
    )
    return (
        lane.timeline(["session_id"], "time", "page_id")
        .backwards()
        .previous(steps, "next")
    )


def payment_probabilities(log: DataFrame) -> DataFrame:
    """Return each page's pre-payment views and its Markov chain probability of reaching a payment, to within 0.1%.

    Self-loops only delay absorption, so they are excluded from the chain.
    """
    with limit_task_size(log):
        transitions = materialize(
            SessionSkewSplit(log)
            .run(log, _steps_before_payment)
            .groupBy(
                col("page_id").alias("source"), col("next.page_id").alias("target")
            )
            .agg(
                F.sum("copies").alias("views"),
                count("*").alias("weight"),
                count_if("pays").alias("paying"),
            )
        )
    conversions = when(isnull("target"), col("paying")).otherwise(0)
    probabilities = success_probabilities(
        transitions.where(~col("target").eqNullSafe(col("source"))).withColumn(
            "wins", conversions
        )
    )
    views = transitions.groupBy(col("source").alias("page_id")).agg(*sums("views"))
    return views.join(probabilities.toDF("page_id", "pay_chance"), "page_id")


def page_payment_chance(spark: SparkSession, source: str) -> DataFrame:
    """Score each page by the probability that its visitors go on to pay."""
    return payment_probabilities(read_log(spark, source))
