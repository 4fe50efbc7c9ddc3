"""Maintains the current user table and the user profile history."""

from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.operators.accounts import (
    to_account_states,
    latest_states,
    build_profile_history,
    with_profile_at_start,
)
from shoptrail.operators.sessions import timed_sessions
from shoptrail.schemas import ACCOUNT_COLUMNS
from shoptrail.sources.tables import read_log, read_user_changes, read_users
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.scratch import resolve_output_folder

_SCHEMA = """
    user_id long, username string, name string, age int, professional string, city string, sex string,
    changed_at timestamp_ntz, change_id long, closed boolean
"""


class UserTable:
    """Current account state. Closed accounts remain as tombstones so that a stale update cannot restore them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark, f"{folder}/current_user", _SCHEMA, latest_states
        )

    def read(self) -> DataFrame:
        """Returns the open accounts with the timestamp of their latest change."""
        accounts = self._table.read().where(~col("closed"))
        return accounts.select(
            "user_id", *ACCOUNT_COLUMNS, col("changed_at").alias("last_changed_at")
        )

    def closed(self) -> DataFrame:
        """Returns the ids of closed accounts."""
        return self._table.read().where("closed").select("user_id")

    def load(self, users: DataFrame) -> None:
        """Initializes the table from a snapshot if it does not already exist."""
        cdc_defaults = {
            "changed_at": lit(None),
            "change_id": lit(None),
            "closed": lit(False),
        }
        self._table.load(users.withColumns(cdc_defaults))

    def apply(self, changes: DataFrame) -> None:
        """Appends changes. The latest change per user wins, so out-of-order and duplicate changes are safe."""
        self._table.add(
            self._table.next_batch(), latest_states(to_account_states(changes))
        )

    def rewrite(self) -> None:
        """Compacts the files to one row per account, which purges the old profiles of closed accounts."""
        self._table.rewrite(self._table.next_batch())


def _split_into_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Splits the changes into consecutive ``change_id`` ranges with roughly equal row counts."""
    boundaries = changes.approxQuantile(
        "change_id", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    change_id = col("change_id")
    return [
        changes.where((change_id > low) & (change_id <= high))
        for low, high in pairwise([-inf, *boundaries, inf])
    ]


def upsert_user_info(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Initializes the user table, upserts the changes in arrival order, and returns the open accounts."""
    users = read_users(spark, source)
    changes = read_user_changes(spark, source)
    table = UserTable(spark, resolve_output_folder(spark, output))
    table.load(users)
    for batch in _split_into_batches(changes, batches):
        table.apply(batch)
    return table.read()


def user_profile_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stores and returns each user's profile history (SCD Type 2), so that old tasks can be rerun against it."""
    path = f"{resolve_output_folder(spark, output)}/user_profile_history"
    versions = build_profile_history(
        read_users(spark, source), read_user_changes(spark, source)
    )
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def sessions_with_profile_at_start(spark: SparkSession, source: str) -> DataFrame:
    """Joins each session to its user's profile as of the session start, rather than to a stale snapshot."""
    sessions = timed_sessions(read_log(spark, source)).select(
        "session_id", "user_id", "start_time"
    )
    return with_profile_at_start(
        sessions, read_users(spark, source), read_user_changes(spark, source)
    )
