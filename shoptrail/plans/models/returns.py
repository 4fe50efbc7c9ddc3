"""Predict which users will return within the next week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from shoptrail.functions.actions import is_payment
from shoptrail.operators.sessions import timed_actions, with_profiles
from shoptrail.plans.models import DEFAULT_CUTOFF
from shoptrail.plans.models.classifier import fit_classifier, with_probability
from shoptrail.sources.tables import read_log, read_users
from shoptrail.storage.scratch import materialize, resolve_output_folder

HORIZON_DAYS = 7

_FEATURES = ("active_days", "recent_days", "paying_days", "actions", "days_away", "sex")


def user_features_as_of(
    daily_activity: DataFrame, users: DataFrame, as_of_date: date
) -> DataFrame:
    """Build features for users active before ``as_of_date``, with a ``came_back`` label for the week starting then."""
    days_ago = datediff(lit(as_of_date), "day")
    is_past = days_ago > 0
    features = daily_activity.groupBy("user_id").agg(
        log1p(count_if(is_past)).alias("active_days"),
        log1p(count_if(days_ago.between(1, HORIZON_DAYS))).alias("recent_days"),
        log1p(count_if(is_past & col("paid"))).alias("paying_days"),
        log1p(F.sum(when(is_past, col("actions")))).alias("actions"),
        log(F.min(when(is_past, days_ago))).alias("days_away"),
        bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("came_back"),
    )
    return with_profiles(features.where(col("days_away").isNotNull()), users, "left")


def predict_user_return(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each previously active user returns in the week starting at the cutoff.

    The saved model is trained on a snapshot from one week earlier, so all training labels precede the cutoff.
    """
    users = read_users(spark, source)
    daily_activity = materialize(
        timed_actions(read_log(spark, source), "user_id")
        .groupBy("user_id", col("time").cast("date").alias("day"))
        .agg(count("*").alias("actions"), bool_or(is_payment()).alias("paid"))
    )
    model_path = f"{resolve_output_folder(spark, output)}/user_return_model"
    train_df = materialize(
        user_features_as_of(
            daily_activity, users, cutoff - timedelta(days=HORIZON_DAYS)
        )
    )
    fit_classifier(train_df, _FEATURES, "came_back", model_path)
    scored = with_probability(
        user_features_as_of(daily_activity, users, cutoff),
        model_path,
        "return_probability",
    )
    return scored.select("user_id", "came_back", "return_probability")
