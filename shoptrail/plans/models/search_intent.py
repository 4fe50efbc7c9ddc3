"""Predict the intended category of a search keyword from post-search clicks.

The model is a table of weighted votes per term and category. It is trained with aggregations and applied with
a join, so neither the vocabulary nor the categories need to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from shoptrail.functions.actions import is_search
from shoptrail.functions.clock import MINUTE, start_of_day, add_seconds, seconds_between
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import first_per_group
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit
from shoptrail.plans.models import DEFAULT_CUTOFF
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize, resolve_output_folder

CLICK_WITHIN_SECONDS = 5 * MINUTE

# Pseudocount added to each term's total to downweight rare terms.
SMOOTHING = 3

# Default minimum share of a term's clicks. Categories below it are treated as noise.
MIN_SHARE = 0.03

# Votes are integers, so totals and ties do not depend on summation order.
VOTES_PER_TERM = 1_000_000

_WORD = r"[\p{L}\p{N}]+"


def searches_with_clicks(log: DataFrame, lane: SkewBranch) -> DataFrame:
    """Return distinct searches followed by a click within five minutes, labelled with the first click's category."""
    searches = (
        timed_actions(log.where(is_search()))
        .select("session_id", col("time").alias("search_time"), "search_keyword")
        .distinct()
    )
    clicks = (
        timed_actions(log, "click_category_id")
        .groupBy("session_id", col("time").alias("click_time"))
        .agg(F.min("click_category_id").alias("clicked_category_id"))
    )
    with_join_key = searches.withColumn("earliest", add_seconds(col("search_time"), 1))
    return (
        lane.asof_join(with_join_key, clicks, "earliest", "click_time", forward=True)
        .where(
            seconds_between(col("search_time"), col("click_time"))
            <= CLICK_WITHIN_SECONDS
        )
        .select(*searches.columns, "clicked_category_id")
    )


def _extract_terms() -> Column:
    """Explode the lowercased keyword into its tokens, its full text and an empty fallback term for unseen keywords."""
    text = lower("search_keyword")
    terms = array_union(regexp_extract_all(text, lit(_WORD), 0), array(text, lit("")))
    return explode(terms).alias("term")


def fit_term_votes(examples: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Compute each term-category ``vote`` from the squared click share, so specific terms outweigh ambiguous ones."""
    counts = (
        examples.select(
            _extract_terms(), col("clicked_category_id").alias("category_id")
        )
        .groupBy("term", "category_id")
        .count()
    )
    totals = counts.groupBy("term").agg((F.sum("count") + SMOOTHING).alias("total"))
    shares = lookup_join(counts, totals, ["term"]).withColumn(
        "share", col("count") / col("total")
    )
    is_fallback = col("term") == ""
    fallback = first_per_group(
        shares.where(is_fallback), ["term"], [desc("share"), "category_id"]
    )
    vote = ceil(col("share") ** 2 * VOTES_PER_TERM)
    predictive_terms = shares.where(~is_fallback & (col("share") >= min_share))
    return predictive_terms.unionByName(fallback).select(
        "term", "category_id", vote.alias("vote")
    )


def predict_categories(keywords: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the highest-scoring category for each distinct ``search_keyword``."""
    terms = (
        keywords.select("search_keyword")
        .distinct()
        .select("search_keyword", _extract_terms())
    )
    scores = (
        lookup_join(terms, votes, ["term"])
        .groupBy("search_keyword", col("category_id").alias("predicted_category_id"))
        .agg(F.sum("vote").alias("vote"))
    )
    return first_per_group(
        scores, ["search_keyword"], [desc("vote"), "predicted_category_id"]
    ).drop("vote")


def predict_search_category(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Train on searches before the cutoff, save the model, and predict a category for each held-out search.

    After all searches are counted, categories with less than ``min_share`` of a term's clicks are pruned; 0 keeps all.
    """
    log = read_log(spark, source)
    examples = materialize(SessionSkewSplit(log).run(log, searches_with_clicks))
    is_train = col("search_time") < start_of_day(cutoff)
    model_path = f"{resolve_output_folder(spark, output)}/search_category_model"
    votes = fit_term_votes(examples.where(is_train), min_share)
    votes.write.mode("overwrite").parquet(model_path)
    predictions = predict_categories(
        examples.where(~is_train), spark.read.schema(votes.schema).parquet(model_path)
    )
    return lookup_join(
        examples.where(~is_train), predictions, ["search_keyword"], "left"
    )
