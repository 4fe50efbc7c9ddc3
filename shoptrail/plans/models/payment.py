"""Predict whether a session will lead to a payment from its first minute of activity."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    when,
)

from shoptrail.functions.actions import is_payment
from shoptrail.functions.clock import MINUTE, start_of_day, add_seconds, seconds_between
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sessions import (
    ACTION_COUNTS,
    action_counts,
    timed_actions,
    with_profiles,
)
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit
from shoptrail.plans.models import DEFAULT_CUTOFF
from shoptrail.plans.models.classifier import fit_classifier, with_probability
from shoptrail.sources.tables import read_log, read_users
from shoptrail.storage.scratch import materialize, resolve_output_folder, scratch_tables

# Default IDs of the pages that signal purchase intent: cart, checkout and ratings.
PREDICTIVE_PAGES = (5, 6, 9)

_FEATURES = (
    "steps",
    "idle_share",
    *ACTION_COUNTS,
    "signed_in",
    "past_paid",
    "past_unpaid",
    "age_band",
    "sex",
)


def first_minutes(
    log: DataFrame, lane: SkewBranch, pages: Sequence[int] = PREDICTIVE_PAGES
) -> DataFrame:
    """Return first-minute features and any later payment time for sessions with no payment in their first minute.

    The user ID also comes from that minute only, so later events cannot leak into the features.
    """
    actions, time = timed_actions(log), col("time")
    sessions = (
        actions.groupBy("session_id")
        .agg(
            F.min(time).alias("start_time"),
            F.min(when(is_payment(), time)).alias("paid_at"),
        )
        .withColumn("minute_end", add_seconds(col("start_time"), MINUTE))
        .where(col("paid_at").isNull() | (col("paid_at") > col("minute_end")))
    )
    return (
        lane.join(actions, sessions, ["session_id"])
        .where(time <= col("minute_end"))
        .groupBy(sessions.columns)
        .agg(
            F.min("user_id").alias("user_id"),
            count("*").alias("steps"),
            (F.min(seconds_between(time, col("minute_end"))) / MINUTE).alias(
                "idle_share"
            ),
            *action_counts(),
            *(
                bool_or(col("page_id") == page).alias(f"saw_page_{page}")
                for page in pages
            ),
        )
        .withColumns({name: log1p(name) for name in (*ACTION_COUNTS, "steps")})
    )


def _with_user_features(examples: DataFrame, users: DataFrame) -> DataFrame:
    """Add profile features and leave-one-out log counts of the user's sessions by ``known_outcome``."""
    outcome = col("known_outcome")
    outcome_flags = {
        "past_paid": outcome.eqNullSafe(True),
        "past_unpaid": outcome.eqNullSafe(False),
    }
    user_counts = examples.groupBy("user_id").agg(
        *(count_if(flag).alias(name) for name, flag in outcome_flags.items())
    )
    return (
        with_profiles(
            lookup_join(examples, user_counts, ["user_id"], "left"), users, "left"
        )
        .withColumns(
            {
                name: log1p(col(name) - flag.cast("int"))
                for name, flag in outcome_flags.items()
            }
        )
        .withColumn("signed_in", col("user_id").isNotNull())
        .withColumn("age_band", floor(col("age") / 10).cast("string"))
    )


def predict_session_payment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    telling_pages: Sequence[int] = PREDICTIVE_PAGES,
) -> DataFrame:
    """Train on sessions before the cutoff, save the model, and score sessions starting on or after the cutoff."""
    log = read_log(spark, source)
    paid_before_cutoff = coalesce(col("paid_at") < start_of_day(cutoff), lit(False))
    known_outcome = when(col("minute_end") < start_of_day(cutoff), paid_before_cutoff)
    session_features = SessionSkewSplit(log).run(
        log, partial(first_minutes, pages=telling_pages)
    )
    with scratch_tables(spark) as save_scratch:
        session_features = save_scratch(
            session_features.withColumn("known_outcome", known_outcome)
        )
        examples = materialize(
            _with_user_features(session_features, read_users(spark, source))
        )
    model_path = f"{resolve_output_folder(spark, output)}/session_payment_model"
    feature_cols = (*_FEATURES, *(f"saw_page_{page}" for page in telling_pages))
    fit_classifier(
        examples.where(col("known_outcome").isNotNull()),
        feature_cols,
        "known_outcome",
        model_path,
    )
    scored = with_probability(
        examples.where(col("start_time") >= start_of_day(cutoff)),
        model_path,
        "pay_probability",
    )
    return scored.select(
        "session_id", col("paid_at").isNotNull().alias("paid"), "pay_probability"
    )
