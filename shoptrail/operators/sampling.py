"""Stratified sampling of sessions, with a fixed sample size per task allocated in proportion to hourly traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    floor,
    hour,
    least,
    lit,
    md5,
    pmod,
    size,
    xxhash64,
)

from shoptrail.functions.lists import join_with_commas
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sessions import (
    INTEREST_COLUMNS,
    interest_aggregates,
    extent_aggregates,
    to_single_step_sessions,
)

SAMPLE_SIZE = 100
SEED = 42

_STRATUM = ["task_id", "start_date", "start_hour"]


def _with_stratum(sessions: DataFrame) -> DataFrame:
    start = col("start_time")
    return sessions.where(start.isNotNull()).withColumns(
        {"start_date": start.cast("date"), "start_hour": hour(start)}
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions by task, start date and start hour as ``hour_sessions``, ignoring null start times."""
    return (
        _with_stratum(sessions).groupBy(_STRATUM).agg(count("*").alias("hour_sessions"))
    )


def hourly_quotas(sessions: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Allocate each task's sample size evenly across days, then across hours in proportion to traffic.

    Remainders are not redistributed, so a task's quotas sum to at most ``sample_size``. The windows process
    one row per calendar hour, regardless of the number of sessions.
    """
    task_window = Window.partitionBy("task_id")
    day_window = Window.partitionBy("task_id", "start_date")
    share = col("hour_sessions") / col("day_sessions")
    return (
        sessions_per_hour(sessions)
        .withColumn(
            "per_day",
            floor(sample_size / size(collect_set("start_date").over(task_window))),
        )
        .withColumn("day_sessions", F.sum("hour_sessions").over(day_window))
        .select(*_STRATUM, "hour_sessions", "day_sessions", "per_day")
        .withColumn("quota", least(floor(share * col("per_day")), col("hour_sessions")))
    )


def sampling_order(seed: int) -> list[Column]:
    """Return pseudorandom session sort keys that are deterministic per seed, so retries produce the same sample."""
    return [md5(concat(lit(f"{seed}:"), col("session_id"))), col("session_id")]


def draw_stratified_sample(
    sessions: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly each hour's quota of sessions without replacement, returning ``task_id`` and ``session_id``."""
    # At most ``sample_size`` hours per task have a nonzero quota, which bounds the broadcast size.
    quotas = (
        hourly_quotas(sessions, sample_size)
        .where(col("quota") > 0)
        .select(*_STRATUM, "quota")
    )
    candidates = _with_stratum(sessions).join(broadcast(quotas), _STRATUM)
    ranked = top_per_group(
        candidates, _STRATUM, sampling_order(seed), sample_size, "draw_no"
    )
    return ranked.where(col("draw_no") <= col("quota")).select("task_id", "session_id")


def sample_whole_sessions(
    log: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Return all rows for a random ``fraction`` of sessions. Sampling by session ID hash avoids a shuffle."""
    num_buckets = 2**32
    return log.where(
        pmod(xxhash64(lit(seed), "session_id"), lit(num_buckets))
        < fraction * num_buckets
    )


def flatten_summaries(sessions: DataFrame) -> DataFrame:
    """Convert the start time and interest columns to strings, for tools without timestamp or array types."""
    csv_columns = {name: join_with_commas(col(name)) for name in INTEREST_COLUMNS}
    return sessions.withColumns(
        {"start_time": col("start_time").cast("string"), **csv_columns}
    )


def summarise_sample(actions: DataFrame) -> DataFrame:
    """Aggregate the in-range actions of sampled sessions into the sample's storage schema."""
    sessions = (
        to_single_step_sessions(actions)
        .groupBy("task_id", "session_id")
        .agg(*extent_aggregates(), *interest_aggregates())
    )
    return flatten_summaries(sessions).select(
        "task_id", "session_id", "start_time", *INTEREST_COLUMNS
    )
