"""Session navigation paths through pages or products.

A path consists of a session's timestamped actions that reference such an item, ordered by time and then by item id.
Rows with the same time and item are adjacent, so one *step* may represent several duplicates, counted in ``copies``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.logic import sums
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit


def path_steps(
    log: DataFrame,
    lane: SkewBranch,
    item_col: str,
    keys: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Return the steps of all paths, with the key columns, ``time``, the item column and ``copies``."""
    return lane.with_copies(
        timed_actions(log, item_col).select(*keys, "time", item_col)
    )


def steps_with_previous(log: DataFrame, lane: SkewBranch, item_col: str) -> DataFrame:
    """Return each step with its predecessor in the ``previous`` struct, which is null at the start of a path."""
    return lane.timeline(["session_id"], "time", item_col).previous(
        path_steps(log, lane, item_col), "previous"
    )


def page_moves(log: DataFrame, lane: SkewBranch) -> DataFrame:
    """Compute the transition count (``moves``) and total ``seconds`` per session, ``from_page`` and ``to_page``.

    Each step after the first counts as one transition, and duplicates within a step count as self-transitions.
    """
    page = col("page_id")
    incoming = struct(
        col("previous.page_id").alias("from_page"),
        lit(1).alias("moves"),
        seconds_between(col("previous.time"), col("time")).alias("seconds"),
    )
    self_loops = struct(
        page.alias("from_page"),
        (col("copies") - 1).alias("moves"),
        lit(0).alias("seconds"),
    )
    return (
        steps_with_previous(log, lane, "page_id")
        .select(
            "session_id", page.alias("to_page"), inline(array(incoming, self_loops))
        )
        .where(col("from_page").isNotNull() & (col("moves") > 0))
        .groupBy("session_id", "from_page", "to_page")
        .agg(*sums("moves", "seconds"))
    )


def product_transitions(log: DataFrame) -> DataFrame:
    """Count (as ``weight``) how often a click on product ``source`` is followed by one on a different ``target``.

    A session's first click is a transition from a null source, so every clicked product appears as a target.
    """
    product_col = "click_product_id"
    clicks = log.where(col(product_col).isNotNull())
    return (
        SessionSkewSplit(clicks)
        .run(clicks, lambda df, lane: steps_with_previous(df, lane, product_col))
        .select(
            col("previous")[product_col].alias("source"),
            col(product_col).alias("target"),
        )
        .where(~col("source").eqNullSafe(col("target")))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def to_undirected_edges(transitions: DataFrame) -> DataFrame:
    """Convert product transitions to an undirected graph, emitting each edge both ways with the combined weight."""
    edges = transitions.where(col("source").isNotNull()).select(
        "source", "target", "weight"
    )
    return (
        edges.union(edges.select("target", "source", "weight"))
        .groupBy("source", "target")
        .agg(*sums("weight"))
    )
