"""Block users who exceed a daily per-category click limit, and count their subsequent clicks as rejected."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.actions import is_click
from shoptrail.functions.clock import HOUR, time_slot_index
from shoptrail.functions.logic import sums
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.upkeep.journal import MessageJournal
from shoptrail.schemas import FEED
from shoptrail.sources.feed import parse_on_time_actions
from shoptrail.sources.tables import stream_table
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.scratch import MaterializeFn, resolve_output_folder
from shoptrail.streaming.keyed_state import run_with_state
from shoptrail.streaming.runner import CATCH_UP, StreamOptions

DAILY_CLICK_LIMIT = 10

_METRIC_COLUMNS = ("accepted_clicks", "rejected_clicks", "blocked_users")
_CLICK_SCHEMA = "user_id long, category_id long, time timestamp_ntz"
_BLOCK_SCHEMA = "user_id long, block struct<time: timestamp_ntz, category_id: long>"
_COUNT_SCHEMA = "click_date date, category_id long, " + ", ".join(
    f"{name} long" for name in _METRIC_COLUMNS
)

# The state stores the earliest click ``times`` per key. The user-level ``block`` and ``last_click`` values are stored
# under a key with a null category and date.
_STATE_KEY_COLUMNS = ("user_id", "category_id", "click_date")
_STATE_SCHEMA = "times array<timestamp_ntz>, block struct<time: timestamp_ntz, category_id: long>, last_click timestamp_ntz"


def _get_earliest_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("user_id").agg(F.min("block").alias("block"))


def _sum_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("click_date", "category_id").agg(*sums(*_METRIC_COLUMNS))


def _with_click_date(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("click_date", col("time").cast("date"))


def _to_count_deltas(rows: DataFrame, **metrics: Column | int) -> DataFrame:
    """Convert rows with ``time`` and ``category_id`` columns to count deltas. Omitted metrics default to zero."""
    delta_cols = (
        lit(metrics.get(name, 0)).cast("long").alias(name) for name in _METRIC_COLUMNS
    )
    return _with_click_date(rows).select("click_date", "category_id", *delta_cols)


def _get_state_keys(clicks: DataFrame) -> DataFrame:
    exploded = _with_click_date(clicks.where(isnotnull("user_id"))).withColumn(
        "of_day", explode(lit([True, False]))
    )
    return exploded.select(
        "user_id",
        *(
            when(col("of_day"), col(name)).alias(name)
            for name in _STATE_KEY_COLUMNS[1:]
        ),
    )


def _get_earliest_click_times(
    clicks: DataFrame, state: DataFrame, limit: int
) -> DataFrame:
    """Return the earliest ``limit`` click times per user, category and day across the state and the new clicks."""
    existing = state.select(*_STATE_KEY_COLUMNS, explode("times").alias("time"))
    earliest = top_per_group(
        existing.union(_with_click_date(clicks).select(existing.columns)),
        _STATE_KEY_COLUMNS,
        ["time"],
        limit,
        "rank",
    )
    return earliest.groupBy(*_STATE_KEY_COLUMNS).agg(
        sort_array(collect_list("time")).alias("times")
    )


def _compute_user_state(
    clicks: DataFrame, state: DataFrame, days: DataFrame, limit: int
) -> DataFrame:
    """Return each user's updated ``block`` and ``last_click``, with prior values in ``former`` and ``seen_until``."""
    candidate_block = struct(array_max("times").alias("time"), "category_id").alias(
        "block"
    )
    inputs = [
        state.withColumns({"former": col("block"), "seen_until": col("last_click")}),
        days.where(size("times") == limit).select("user_id", candidate_block),
        clicks.groupBy("user_id").agg(F.max("time").alias("last_click")),
    ]
    agg_fns = {
        "block": F.min,
        "former": F.min,
        "last_click": F.max,
        "seen_until": F.max,
    }
    by_user = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), inputs
    ).groupBy("user_id")
    return by_user.agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))


class ClickBlacklist:
    """Maintains the tables of blocked users, daily counts and clicks by signed-in users.

    Each batch appends its clicks, its new or backdated blocks, and its count deltas, all computed from the batch and
    the streaming state. Stored clicks are read only when a block precedes previously accepted clicks, and then only
    from the affected hourly partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = DAILY_CLICK_LIMIT
    ):
        self.folder = f"{folder}/click_blacklist"
        self._limit = limit
        self._journal = MessageJournal(spark, self.folder)
        self._clicks = BatchTable(
            spark,
            f"{self.folder}/click",
            _CLICK_SCHEMA,
            part=time_slot_index(col("time"), HOUR),
        )
        self._blocks = BatchTable(
            spark, f"{self.folder}/block", _BLOCK_SCHEMA, _get_earliest_blocks
        )
        self._counts = BatchTable(
            spark, f"{self.folder}/count", _COUNT_SCHEMA, _sum_counts
        )

    def blocked_users(self) -> DataFrame:
        """Return one row per blocked user, with the time and category of the click that triggered the block."""
        return self._blocks.read().select(
            "user_id", col("block.time").alias("blocked_at"), "block.category_id"
        )

    def counts(self) -> DataFrame:
        """Return the counts of accepted clicks, rejected clicks and newly blocked users per day and category."""
        return self._counts.read()

    def add(
        self, batch: int, messages: DataFrame, state: DataFrame, keep: MaterializeFn
    ) -> DataFrame:
        """Deduplicate ``messages`` against earlier batches, count the new clicks and return the updated state."""
        clicks = keep(self._journal.unseen(batch, messages).distinct())
        signed_in_clicks = clicks.where(isnotnull("user_id"))
        daily_state = keep(
            _get_earliest_click_times(signed_in_clicks, state, self._limit)
        )
        user_state = keep(
            _compute_user_state(signed_in_clicks, state, daily_state, self._limit)
        )
        changed_blocks = user_state.where(~col("block").eqNullSafe(col("former")))
        self._clicks.add(batch, signed_in_clicks)

        enriched_clicks = lookup_join(clicks, user_state, ["user_id"], "left")
        is_rejected = (col("time") > col("block.time")).eqNullSafe(True)
        deltas = [
            _to_count_deltas(
                enriched_clicks,
                accepted_clicks=~is_rejected,
                rejected_clicks=is_rejected,
            ),
            _to_count_deltas(
                self._newly_rejected(batch, changed_blocks),
                accepted_clicks=-1,
                rejected_clicks=1,
            ),
            _to_count_deltas(changed_blocks.select("block.*"), blocked_users=1),
            _to_count_deltas(
                changed_blocks.where(isnotnull("former")).select("former.*"),
                blocked_users=-1,
            ),
        ]
        self._counts.add(batch, _sum_counts(reduce(DataFrame.union, deltas)))
        self._blocks.add(batch, changed_blocks)
        self._journal.write(batch, clicks)
        return daily_state.unionByName(user_state, allowMissingColumns=True)

    def _newly_rejected(self, batch: int, changed_blocks: DataFrame) -> DataFrame:
        """Return the clicks accepted in earlier batches that now fall after their user's block time."""
        start_time = col("block.time")
        end_time = least("seen_until", "former.time")
        affected_users = changed_blocks.where(start_time < end_time)
        hour_ranges = (
            affected_users.select(
                time_slot_index(start_time, HOUR), time_slot_index(end_time, HOUR)
            )
            .distinct()
            .collect()
        )
        stored_hours = self._clicks.parts() if hour_ranges else ()
        affected_hours = [
            hour
            for hour in stored_hours
            if any(first <= hour <= last for first, last in hour_ranges)
        ]
        previous_clicks = lookup_join(
            self._clicks.read(affected_hours, before=batch), affected_users, ["user_id"]
        )
        return previous_clicks.where(
            (start_time < col("time")) & (col("time") <= end_time)
        )


def stream_click_blacklist(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    limit: int = DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Maintain a blacklist and return counts of accepted clicks, rejected clicks and new blocks per day and category.

    A user is permanently blocked at the time of their ``limit``-th click on one category in one day. Clicks after
    that second are rejected. An out-of-order click can backdate a block.
    """
    clicks = (
        parse_on_time_actions(
            stream_table(spark, source, FEED, options.files_per_batch)
        )
        .where(is_click())
        .select(
            "message_id",
            "received_at",
            "user_id",
            col("click_category_id").alias("category_id"),
            "time",
        )
    )
    blacklist = ClickBlacklist(spark, resolve_output_folder(spark, output), limit)
    run_with_state(
        clicks, _get_state_keys, _STATE_SCHEMA, blacklist.folder, blacklist.add, options
    )
    return blacklist.counts()
