"""Tests for the generic operators, checked against the equivalent built-in window functions and joins."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    floor,
    lag,
    last,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import join_in_tiles, lookup_join
from shoptrail.operators.ranking import rank_all, rank_per_group
from shoptrail.operators.skew import (
    BROADCAST_SESSIONS,
    HOT_ROWS_SETTING,
    SkewBranch,
    SessionSkewSplit,
)
from shoptrail.operators.timeline import asof_join
from shoptrail.sources.tables import read_log, create_small_df
from tests.support.compare import rows
from tests.support.plans import physical_plan
from tests.support.shop import at

EVENT_SCHEMA = "key long, time timestamp_ntz, value long"


def random_events(seed, count=400):
    """Generate events with unique (key, time) pairs, within and across time slices, with long runs of null values."""
    rng = random.Random(seed)
    key_times = {
        (rng.choice([0, 0, 0, 1, 2, rng.randrange(30)]), rng.randrange(400) * 50)
        for _ in range(count)
    }
    return [
        (key, at(second), rng.choice([None] * 5 + [rng.randrange(9)]))
        for key, second in sorted(key_times)
    ]


@pytest.mark.parametrize("is_hot", [True, False])
@pytest.mark.parametrize("ascending", [True, False])
def test_timeline_matches_window_partitioned_by_key(spark, is_hot, ascending):
    events_df = create_small_df(spark, [*random_events(1), (0, None, 5)], EVENT_SCHEMA)
    timeline = SkewBranch(lit(True), int(is_hot), tasks=3).timeline(["key"], "time")
    timeline = timeline if ascending else timeline.backwards()
    window = Window.partitionBy("key").orderBy(
        asc("time") if ascending else desc("time")
    )

    def get_expected(name, expr):
        return rows(events_df.withColumn(name, expr.over(window)))

    assert rows(timeline.fill(events_df, "value")) == get_expected(
        "value", last("value", ignorenulls=True)
    )
    assert rows(timeline.running_total(events_df, col("value"), "sum")) == get_expected(
        "sum", F.sum("value")
    )
    assert rows(timeline.previous(events_df, "before")) == get_expected(
        "before", lag(struct("time", "value"))
    )


@pytest.mark.parametrize("forward", [True, False])
def test_asof_join_matches_nearest_event_in_given_direction(spark, forward):
    probes = [(key, time) for key, time, _ in random_events(2)] * 2
    events = random_events(3, 150)

    def find_nearest(key, time):
        sign = 1 if forward else -1
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and (event[1] - time) * sign >= timedelta(0)
        ]
        return min(
            candidates, key=lambda event: abs(event[0] - time), default=(None, None)
        )

    probes_df = create_small_df(spark, probes, "key long, asked timestamp_ntz")
    joined_df = asof_join(
        probes_df,
        create_small_df(spark, events, EVENT_SCHEMA),
        ["key"],
        "asked",
        "time",
        forward,
    )
    assert rows(joined_df) == [
        (*probe, *find_nearest(*probe)) for probe in sorted(probes)
    ]


def test_ranks_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores_df = spark.range(2000).withColumns(
        {"group": col("id") % 3, "score": F.hash("id") % 5}
    )
    order_by = [desc("score"), "id"]

    def get_expected(*group_cols):
        return rows(
            scores_df.withColumn(
                "rank",
                row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
            )
        )

    assert rows(rank_all(scores_df, order_by, "rank")) == get_expected()
    assert rows(rank_per_group(scores_df, ["group"], order_by, "rank")) == get_expected(
        "group"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_on_null_keys(spark, how):
    keys = [(1, "a"), (1, None), (None, None), (2, "b")]
    facts_df = create_small_df(spark, [*keys, *keys, (3, "c")], "x long, y string")
    lookup_df = create_small_df(
        spark, [(*key, i) for i, key in enumerate(keys)], "x long, y string, found int"
    )
    assert rows(lookup_join(facts_df, lookup_df, ["x", "y"], how)) == rows(
        facts_df.join(lookup_df, ["x", "y"], how)
    )


def test_lookup_join_triggers_aqe_skew_handling_when_plain_join_does_not(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    id_col = col("id")
    facts_df = spark.range(0, 150_000, 1, 8).select(
        when(id_col % 3 == 0, 0).otherwise(id_col % 1000).alias("key"),
        xxhash64(id_col).alias("value"),
    )
    lookup_df = facts_df.groupBy("key").agg(F.min("value").alias("lowest"))

    def get_executed_plan(joined_df):
        result_df = joined_df.groupBy("key").agg(count_if(col("value") > col("lowest")))
        result_df.collect()
        return physical_plan(result_df)

    assert "skew=true" not in get_executed_plan(facts_df.join(lookup_df, "key"))
    assert "skew=true" in get_executed_plan(lookup_join(facts_df, lookup_df, ["key"]))


def test_tiled_join_matches_plain_join(spark):
    left_df, right_df = (
        spark.range(60).selectExpr("id * id % 4 AS key", f"id AS {side}")
        for side in "ab"
    )
    assert rows(join_in_tiles(left_df, right_df, "key", tile_rows=4)) == rows(
        left_df.join(right_df, "key")
    )


def test_skew_split_routes_only_crawler_session_to_hot_branch(spark, odd_shop):
    log_df = read_log(spark, odd_shop)
    flagged_df = SessionSkewSplit(log_df).run(
        log_df,
        lambda df, branch: df.select("session_id", lit(branch.is_hot).alias("hot")),
    )
    sessions = [
        session for (session,) in rows(log_df, "session_id") if session is not None
    ]
    assert Counter(rows(flagged_df)) == Counter(
        (session, session == "crawler") for session in sessions
    )


def test_large_session_is_sliced_even_when_small_fraction_of_log(spark, configure):
    configure({HOT_ROWS_SETTING: "300"})
    session_col = when(col("id") % 2000 == 0, "large").otherwise(
        floor(col("id") / 20).cast("string")
    )
    log_df = spark.range(2_000_000).select(session_col.alias("session_id"))

    def get_sliced_sessions(df, branch):
        return df.where(
            lit(branch.timeline(["session_id"], "time").slice is not None)
        ).distinct()

    assert rows(SessionSkewSplit(log_df).run(log_df, get_sliced_sessions)) == [
        ("large",)
    ]


def test_hot_sessions_are_not_broadcast_above_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sessions_df = spark.range(5).toDF("session_id")
    for count in (BROADCAST_SESSIONS, BROADCAST_SESSIONS + 1):
        joined_df = SkewBranch(lit(True), count, tasks=3).join(
            sessions_df, sessions_df.withColumn("x", lit(1)), ["session_id"]
        )
        assert ("Broadcast" in physical_plan(joined_df)) == (
            count == BROADCAST_SESSIONS
        )
        assert rows(joined_df) == [(i, 1) for i in range(5)]
