"""Versions sessions so that a single pass can compute results both before and after late-arriving actions.

A session with no late actions has one version, used in both results. Any other session has a revised version with
all its actions and, if it was already in the log, a superseded version that excludes the late actions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

LATE, VERSION = "late", "version"

_UNCHANGED, _SUPERSEDED, _REVISED = range(3)


def explode_versions(partials: DataFrame) -> DataFrame:
    """Explode each partial session into one row per ``version`` it belongs to. Requires few rows per session."""
    has_late_action = F.max(LATE).over(Window.partitionBy("session_id"))
    versions = (
        when(col(LATE), lit([_REVISED]))
        .when(has_late_action, lit([_SUPERSEDED, _REVISED]))
        .otherwise(lit([_UNCHANGED]))
    )
    return partials.withColumn(VERSION, versions).withColumn(VERSION, explode(VERSION))


def belongs_to_version() -> Column:
    """Return a predicate for actions that belong to the session version they are joined to."""
    return ~col(LATE) | (col(VERSION) == _REVISED)


def before_late_actions() -> Column:
    """Return a predicate for the versions that apply before late actions are added to the log."""
    return col(VERSION) != _REVISED


def after_late_actions() -> Column:
    """Return a predicate for the versions that apply after late actions are added to the log."""
    return col(VERSION) != _SUPERSEDED
