"""Removes the actions of closed accounts from the log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from shoptrail.functions.actions import log_date
from shoptrail.functions.logic import sums
from shoptrail.operators.accounts import closed_accounts
from shoptrail.operators.joins import fits_broadcast, lookup_join
from shoptrail.operators.task_size import limit_task_size
from shoptrail.schemas import LOG
from shoptrail.sources.tables import LOG_DATE, read_log, read_user_changes
from shoptrail.storage.files import Location, create_empty_df
from shoptrail.storage.scratch import materialize, resolve_output_folder, scratch_tables

CLEANED_FOLDER = "without_closed_accounts"


def _count_rows_per_day(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counts rows per day, further grouping the rows of closed accounts by ``user_id`` and ``session_id``."""
    flagged_log = lookup_join(
        log, accounts.withColumn("closed", lit(True)), ["user_id"], "left"
    )
    closed_account_keys = (
        when(col("closed"), col(name)).alias(name) for name in ("user_id", "session_id")
    )
    return flagged_log.groupBy("date", *closed_account_keys).agg(
        count("*").alias("rows_before")
    )


def _owner_key(owner_type: str) -> Column:
    return concat(lit(f"{owner_type} "), col(f"{owner_type}_id").cast("string")).alias(
        "owner"
    )


def build_erasure_keys(
    accounts: DataFrame, sessions: DataFrame | None = None
) -> DataFrame:
    """Encodes ``user_id`` and ``session_id`` values as one join key, so that a single join matches both."""
    user_keys = accounts.select(_owner_key("user"))
    return (
        user_keys
        if sessions is None
        else user_keys.union(sessions.select(_owner_key("session")))
    ).distinct()


def get_anonymous_session_rows(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Returns the sessions' rows with a null ``user_id``. Only the few sessions with such rows need an erasure key."""
    return lookup_join(
        log.where(isnull("user_id")),
        sessions.select("session_id"),
        ["session_id"],
        "left_semi",
    )


def join_on_owner(log: DataFrame, erasure_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-joins to materialized :func:`build_erasure_keys` output by user, or by session for anonymous rows.

    Broadcasts the keys when they fit, avoiding a shuffle. Otherwise the rows are rebalanced by ``log_date``
    after the join, to prevent every task from writing a file for every day.
    """
    keyed_log = log.withColumn(
        "owner", coalesce(_owner_key("user"), _owner_key("session"))
    )
    if fits_broadcast(erasure_keys):
        return keyed_log.join(broadcast(erasure_keys), "owner", how).drop("owner")
    return (
        lookup_join(keyed_log, erasure_keys, ["owner"], how)
        .drop("owner")
        .hint("rebalance", LOG_DATE)
    )


def _build_erasure_report(
    counts_before: DataFrame, cleaned_log: DataFrame
) -> DataFrame:
    return (
        counts_before.unionByName(
            cleaned_log.groupBy("date").agg(count("*").alias("rows_after")),
            allowMissingColumns=True,
        )
        .groupBy(log_date().alias("log_date"))
        .agg(
            *sums("rows_before", "rows_after"),
            count_distinct("user_id").alias("closed_users"),
        )
        .fillna(0)
        .withColumn("rows_removed", col("rows_before") - col("rows_after"))
        .select("log_date", "rows_before", "rows_removed", "rows_after", "closed_users")
    )


def erase_closed_accounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Writes a copy of the log without closed accounts and reports the rows removed per log date.

    The copy is partitioned by day and overwrites ``<output>/without_closed_accounts``, so the job is idempotent.
    Raises ``ValueError`` if it would overwrite its own input. Only three input columns are scanned more than once.
    """
    log = read_log(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/{CLEANED_FOLDER}"
    target = Location(spark, f"{folder}/{LOG}.parquet")
    if target.holds_any(log.inputFiles()):
        raise ValueError(
            f"The cleaned log would replace its own input in {target.path}"
        )
    with limit_task_size(log), scratch_tables(spark) as materialize_fn:
        counts_before = materialize_fn(
            _count_rows_per_day(log, closed_accounts(read_user_changes(spark, source)))
        )
        erasure_keys = materialize_fn(
            build_erasure_keys(
                counts_before, get_anonymous_session_rows(log, counts_before)
            )
        )
        writer = join_on_owner(
            log.withColumn(LOG_DATE, log_date()), erasure_keys, "left_anti"
        ).write.partitionBy(LOG_DATE)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            target.path
        )
        if not any(name.startswith(LOG_DATE) for name in target.names()):
            # No partitions were written, so add an empty file from which readers can infer the schema.
            create_empty_df(spark, log.schema).write.mode("append").parquet(target.path)
        return materialize(
            _build_erasure_report(counts_before, read_log(spark, folder))
        )
