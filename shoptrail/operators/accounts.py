"""Reconstructs account state over time from change events that may be late or duplicated.

Changes are applied in order of ``changed_at``, then ``change_id``. A delete closes the account, and any other
change overwrites the whole profile. The user table is the initial snapshot, which precedes all changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, struct, when

from shoptrail.operators.ranking import first_per_group
from shoptrail.operators.timeline import Timeline, asof_join
from shoptrail.schemas import PROFILE_COLUMNS
from shoptrail.storage.scratch import materialize


def to_account_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting account state, with ``closed`` set for deletes."""
    return changes.withColumn("closed", col("change_type") == "delete").drop(
        "change_type"
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each account."""
    return first_per_group(
        states, ["user_id"], [desc_nulls_last("changed_at"), desc("change_id")]
    )


def closed_accounts(changes: DataFrame) -> DataFrame:
    """Return the ids of accounts whose latest change is a delete."""
    return latest_states(to_account_states(changes)).where("closed").select("user_id")


def _profile_events(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per user and ``changed_at`` with the ``profile`` that takes effect, or null for a delete."""
    profile = struct(*PROFILE_COLUMNS)
    deduped = first_per_group(
        to_account_states(changes), ["user_id", "changed_at"], [desc("change_id")]
    )
    events = deduped.select(
        "user_id",
        "changed_at",
        "change_id",
        when(~col("closed"), profile).alias("profile"),
    )
    return events.unionByName(
        users.select("user_id", profile.alias("profile")), allowMissingColumns=True
    )


def build_profile_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per user and profile version, from ``valid_from`` up to ``valid_to``."""
    timeline = Timeline.by_time(["user_id"], "changed_at")
    profile = col("profile")
    transitions = materialize(
        timeline.previous(_profile_events(users, changes), "before")
        .where(~profile.eqNullSafe(col("before.profile")))
        .select("user_id", "changed_at", "profile")
    )
    versioned = materialize(
        timeline.running_total(transitions, profile.isNotNull(), "version")
    )
    return (
        timeline.backwards()
        .previous(versioned, "after")
        .where(profile.isNotNull())
        .select(
            "user_id",
            col("version").cast("int"),
            col("changed_at").alias("valid_from"),
            col("after.changed_at").alias("valid_to"),
            "profile.*",
        )
    )


def with_profile_at_start(
    sessions: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the profile and ``change_id`` as of each session's start, dropping sessions with no account at that time.

    Sessions without a valid start time use the profile from the user table.
    """
    signed_in = sessions.where(col("user_id").isNotNull())
    return (
        asof_join(
            signed_in,
            _profile_events(users, changes),
            ["user_id"],
            "start_time",
            "changed_at",
        )
        .where(col("profile").isNotNull())
        .select(*sessions.columns, "change_id", "profile.*")
    )
