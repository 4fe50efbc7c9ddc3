"""Conversion funnels for each task's sessions: along the target page flow, and from search to payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from shoptrail.functions.actions import (
    action_time,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from shoptrail.operators.paths import path_steps
from shoptrail.operators.selection import SESSION_KEY, Selection
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit
from shoptrail.operators.task_size import limit_task_size
from shoptrail.sources.tables import read_log, read_tasks, read_users, create_small_df
from shoptrail.sources.tasks import Task, run_for_all_tasks, create_task_id_df
from shoptrail.storage.scratch import materialize

_PATH_KEY = ("session_id", "task_id")


def _numbered_views(
    actions: DataFrame, branch: SkewBranch, max_steps: int
) -> DataFrame:
    """Return each session's page views with their ``position`` in its path.

    Runs of duplicate views are capped at ``max_steps``, the length of the longest flow, because
    any longer run matches exactly the same flows.
    """
    steps = path_steps(actions, branch, "page_id", _PATH_KEY).withColumn(
        "copies", least("copies", lit(max_steps))
    )
    numbered = branch.timeline(_PATH_KEY, "time", "page_id").running_total(
        steps, col("copies"), "last"
    )
    positions = sequence(col("last") - col("copies") + 1, "last")
    return numbered.select(*_PATH_KEY, "page_id", explode(positions).alias("position"))


def _depth_reached(views: DataFrame, flows: DataFrame) -> DataFrame:
    """Return the length of the longest flow prefix visited consecutively, per matching session and task.

    A view of the flow's n-th page belongs to a candidate match starting n - 1 positions earlier. A candidate's depth
    is its number of consecutive matched steps from step 1, so full paths never need to be collected.
    """
    step_no = col("step_no")
    match_window = Window.partitionBy(*_PATH_KEY, col("position") - step_no).orderBy(
        step_no
    )
    return (
        views.join(broadcast(flows), ["task_id", "page_id"])
        .withColumn("supported", row_number().over(match_window))
        .where(col("supported") == step_no)
        .groupBy(*_PATH_KEY)
        .agg(F.max(step_no).alias("depth"))
    )


def flow_conversion(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Compute the session count and conversion rate per task and flow step, requiring consecutive page views."""
    selection = Selection([task for task in tasks if task.page_flow])
    flow_steps = [
        (task.task_id, *step)
        for task in selection.tasks
        for step in enumerate(task.page_flow, start=1)
    ]
    flows = create_small_df(
        log.sparkSession, flow_steps, "task_id long, step_no int, page_id long"
    )
    max_steps = max((len(task.page_flow) for task in selection.tasks), default=1)

    def compute_depths(df: DataFrame, branch: SkewBranch) -> DataFrame:
        sessions = selection.passing(selection.sessions(df), users).select(
            "task_id", *SESSION_KEY
        )
        return _depth_reached(
            _numbered_views(
                selection.actions(df, sessions, branch.join), branch, max_steps
            ),
            flows,
        )

    step_counts = (
        SessionSkewSplit(selection.in_any_range(log))
        .run(log, compute_depths)
        .select("task_id", explode(sequence(lit(1), "depth")).alias("step_no"))
        .groupBy("task_id", "step_no")
        .agg(count("*").alias("session_count"))
    )
    previous_count = lag("session_count").over(
        Window.partitionBy("task_id").orderBy("step_no")
    )
    return (
        flows.join(step_counts, ["task_id", "step_no"], "left")
        .fillna({"session_count": 0})
        .withColumn("conversion", try_divide("session_count", previous_count))
    )


def page_flow_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Report session conversion at each step of each task's target page flow."""
    log = read_log(spark, source)
    users = read_users(spark, source)
    with limit_task_size(log):
        return materialize(
            run_for_all_tasks(
                read_tasks(spark, source),
                lambda tasks: flow_conversion(log, users, tasks),
            )
        )


def _outer_stages(log: DataFrame, selection: Selection) -> DataFrame:
    """Return sessions with the timestamps of their first search and their last click, order and payment."""
    stages = {
        "first_search": (F.min, is_search()),
        "last_click": (F.max, is_click()),
        "last_order": (F.max, is_order()),
        "last_payment": (F.max, is_payment()),
    }
    times = log.withColumns(
        {
            name: when(condition, action_time())
            for name, (_, condition) in stages.items()
        }
    )
    return selection.sessions(
        times, *(agg_fn(name).alias(name) for name, (agg_fn, _) in stages.items())
    )


def _inner_stages(
    log: DataFrame, selection: Selection, sessions: DataFrame
) -> DataFrame:
    """Find each session's first click at or after a search and its last order at or before a payment.

    Only sessions with an order at or after their first search are considered.
    """
    time = col("time")
    search = col("first_search")
    payment = col("last_payment")
    candidates = (
        sessions.where(col("last_order") >= search)
        .select(*SESSION_KEY, search, payment)
        .distinct()
    )

    def aggregate_stage_times(df: DataFrame, branch: SkewBranch) -> DataFrame:
        flags = is_click().alias("is_click"), is_order().alias("is_order")
        return (
            selection.actions(
                timed_actions(df).select("date", "session_id", time, *flags),
                candidates,
                branch.join,
            )
            .groupBy(*SESSION_KEY)
            .agg(
                F.min(when(col("is_click") & (time >= search), time)).alias(
                    "early_click"
                ),
                F.max(when(col("is_order") & (time <= payment), time)).alias(
                    "late_order"
                ),
            )
        )

    clicks_and_orders = selection.in_any_range(log).where(is_click() | is_order())
    return SessionSkewSplit(clicks_and_orders).run(
        clicks_and_orders, aggregate_stage_times
    )


def funnel_counts(log: DataFrame, users: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Count each task's sessions that search, click, order and pay in sequence, allowing equal timestamps.

    The funnel is evaluated from both ends with min/max aggregates to avoid sorting sessions. A session
    completes it if its earliest eligible click is no later than its latest eligible order.
    """
    selection = Selection(tasks)
    sessions = materialize(
        selection.passing(_outer_stages(log, selection), users).select(
            "task_id",
            *SESSION_KEY,
            "first_search",
            "last_click",
            "last_order",
            "last_payment"
        )
    )
    return (
        sessions.join(
            _inner_stages(log, selection, sessions), list(SESSION_KEY), "left"
        )
        .unionByName(
            create_task_id_df(log.sparkSession, tasks), allowMissingColumns=True
        )
        .groupBy("task_id")
        .agg(
            count("session_id").alias("session_count"),
            count("first_search").alias("searched"),
            count_if(col("last_click") >= col("first_search")).alias("clicked"),
            count_if(col("last_order") >= col("early_click")).alias("ordered"),
            count_if(col("late_order") >= col("early_click")).alias("paid"),
        )
    )


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each task's sessions go from search to click to order to payment, in that order."""
    log = read_log(spark, source)
    users = read_users(spark, source)
    return run_for_all_tasks(
        read_tasks(spark, source), lambda tasks: funnel_counts(log, users, tasks)
    )
