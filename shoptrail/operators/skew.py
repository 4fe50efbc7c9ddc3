"""Handles data skew by detecting sessions too large for one Spark task and processing them in a separate branch.

Nearly all sessions are small, and the cheapest plan for them is a single shuffle by ``session_id`` that joins,
windows and aggregations reuse. That plan would never finish for a crawler that accounts for a third of the log.
A quick pass therefore detects the few hot sessions, and the same analysis is planned separately for each branch.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from shoptrail.functions.clock import MINUTE
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.timeline import Timeline, asof_join

# Config key for the row count above which a session is split across tasks. Defaults to HOT_ROWS.
HOT_ROWS_SETTING = "spark.shoptrail.hotSessionRows"
HOT_ROWS = 2_000_000

# Expected number of sampled rows for a session at the threshold, with a relative error of about 1/7.
SAMPLED_ROWS = 50

# Maximum number of hot sessions for which a lookup table with few rows per session is broadcast.
BROADCAST_SESSIONS = 1000

# The sketch's error is at most about 3.5 / TRACKED_VALUES of the total row count.
TRACKED_VALUES = 10_000

# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
SKETCH_MERGE_GROUPS = 256


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the Spark session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values whose estimated ``count`` is at least ``min_share`` of the ``total`` non-null count.

    Uses fixed-size sketches in a single pass, so the long tail of values is never shuffled.
    """
    max_tracked = lit(TRACKED_VALUES)
    k = lit(math.ceil(1 / min_share))
    sketch = call_function("approx_top_k_accumulate", col(column), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    # Group by a constant because a global sketch merge fails on empty input.
    return (
        rows.where(col(column).isNotNull())
        .select(column, (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_k).alias(column, "count"), "total")
        .where(col("count") >= col("total") * min_share)
    )


@dataclass(frozen=True)
class SkewBranch:
    """A plan branch for either the hot sessions or all others, with its own join and ordering strategies."""

    holds: Column
    hot_sessions: int
    tasks: int

    @property
    def is_hot(self) -> bool:
        """Whether this branch processes the hot sessions."""
        return self.hot_sessions > 0

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a lookup table with few rows per session, broadcasting the hot subset if there are few hot sessions."""
        branch_lookup = lookup.where(self.holds)
        if self.hot_sessions > BROADCAST_SESSIONS:
            return lookup_join(rows, branch_lookup, keys, how)
        return rows.join(
            broadcast(branch_lookup) if self.is_hot else branch_lookup, list(keys), how
        )

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``, the number of input rows each row represents. Only hot sessions are worth deduplicating."""
        if self.is_hot:
            return rows.groupBy(rows.columns).agg(count("*").alias("copies"))
        return rows.withColumn("copies", lit(1).cast("long"))

    def timeline(
        self, keys: Sequence[str], time_column: str, *tie_breakers: str
    ) -> Timeline:
        """Build a timeline ordered by ``time_column``. Only hot sessions are split into time slices."""
        sliced = Timeline.by_time(keys, time_column, *tie_breakers, width=MINUTE)
        return (
            replace(sliced, tasks=self.tasks)
            if self.is_hot
            else replace(sliced, slice=None)
        )

    def asof_join(
        self,
        rows: DataFrame,
        events: DataFrame,
        row_time: str,
        event_time: str,
        forward: bool = False,
    ) -> DataFrame:
        """Perform an as-of join within each session."""
        return asof_join(
            rows, events, ["session_id"], row_time, event_time, forward, self.timeline
        )


def _find_hot_sessions(log: DataFrame, num_partitions: int) -> list[str]:
    """Detect hot sessions from a row sample. Collects at most about one ID per ``HOT_ROWS`` rows to the driver."""
    max_rows = int(log.sparkSession.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
    threshold = max(min(max_rows, log.count() / (2 * num_partitions)), SAMPLED_ROWS)
    sample = (
        log.select("session_id")
        .where(col("session_id").isNotNull())
        .sample(SAMPLED_ROWS / threshold, seed=0)
    )
    counts = sample.groupBy("session_id").count()
    return [
        row.session_id for row in counts.where(col("count") >= SAMPLED_ROWS).collect()
    ]


class SessionSkewSplit:
    """Splits sessions into hot and regular branches without affecting results. A session is hot if it exceeds the
    per-task row limit, regardless of its share of the log, or if it alone would fill half a shuffle partition.
    """

    def __init__(self, log: DataFrame):
        session_id = col("session_id")
        num_partitions = shuffle_partitions(log)
        if hot_ids := _find_hot_sessions(log, num_partitions):
            self._lanes = [
                SkewBranch(~session_id.isin(hot_ids), 0, num_partitions),
                SkewBranch(session_id.isin(hot_ids), len(hot_ids), num_partitions),
            ]
        else:
            self._lanes = [SkewBranch(session_id.isNotNull(), 0, num_partitions)]

    def run(
        self, rows: DataFrame, transform: Callable[[DataFrame, SkewBranch], DataFrame]
    ) -> DataFrame:
        """Apply a per-session ``transform`` to each branch and union the results. Null session IDs are dropped."""
        return reduce(
            DataFrame.unionByName,
            (transform(rows.where(branch.holds), branch) for branch in self._lanes),
        )
