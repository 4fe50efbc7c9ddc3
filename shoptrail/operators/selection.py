"""Selects the sessions for a batch of tasks in a single pass over the log.

The date range filters *actions*, so a session that crosses its boundary is truncated. All other filters apply to
whole *sessions*, and a matching session retains all its in-range actions.

Date ranges are embedded in the plan as literals so that they prune the log scan. Tasks with the same date range share
sessions: until the filters are applied, rows have a ``range_id`` but no ``task_id``. Mentions are not
duplicated per task either: their ``tasks`` column is a bitmask of the tasks they apply to.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from shoptrail.functions.logic import all_of, any_of, sums, sum_columns
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.mentions import COUNTS, mentions
from shoptrail.operators.sessions import (
    extent_aggregates,
    to_single_step_sessions,
    with_profiles,
    with_visit_length,
)
from shoptrail.operators.versions import (
    LATE,
    VERSION,
    belongs_to_version,
    explode_versions,
)
from shoptrail.sources.tables import create_small_df
from shoptrail.sources.tasks import TASKS_PER_PASS, Task

FILTERS = ("age", "professional", "city", "sex", "keywords", "categories")
SESSION_KEY = ("range_id", "session_id")

# Schema of the task criteria columns added to each session. Null means the filter is unset.
_CRITERIA_TYPES = {
    "task_id": "long",
    "start_age": "int",
    "end_age": "int",
    "professionals": "array<string>",
    "cities": "array<string>",
    "wanted_sex": "string",
    "keyword_bit": "int",
    "category_bit": "int",
}

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def _task_criteria(task: Task, bit: int) -> tuple:
    bits = (
        None if values is None else bit for values in (task.keywords, task.category_ids)
    )
    return (
        task.task_id,
        task.start_age,
        task.end_age,
        task.professionals,
        task.cities,
        task.sex,
        *bits,
    )


def active_filters(task: Task) -> list[str]:
    """Return the names of the filters set on the task."""
    age_filter = None if task.start_age is None else task.end_age
    values = (
        age_filter,
        task.professionals,
        task.cities,
        task.sex,
        task.keywords,
        task.category_ids,
    )
    return [
        name for name, value in zip(FILTERS, values, strict=True) if value is not None
    ]


def filter_predicates() -> dict[str, Column]:
    """Return a predicate per filter, testing a session and its profile against the :meth:`Selection.by_task` criteria.

    An unset filter matches every row, as does an age filter with only one bound. Nulls never match an active filter.
    """
    start_age = col("start_age")
    end_age = col("end_age")
    return {
        "age": start_age.isNull()
        | end_age.isNull()
        | col("age").between(start_age, end_age),
        "professional": isnull("professionals")
        | array_contains("professionals", col("professional")),
        "city": isnull("cities") | array_contains("cities", col("city")),
        "sex": isnull("wanted_sex") | (col("sex") == col("wanted_sex")),
        "keywords": isnull("keyword_bit")
        | (bit_get("keyword_hits", "keyword_bit") == 1),
        "categories": isnull("category_bit")
        | (bit_get("category_hits", "category_bit") == 1),
    }


def _hits(column: str, value_lists: Iterable[Sequence | None]) -> Column:
    """Return a bitmask of the lists that contain the column's value."""
    bits = (
        when(col(column).isin(values), lit(1 << bit).cast("long")).otherwise(0)
        for bit, values in enumerate(value_lists)
        if values
    )
    return sum_columns(bits).cast("long")


def session_merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial sessions into the columns required by filters and reports."""
    return [
        *extent_aggregates(),
        *(bit_or(name).alias(name) for name in ("keyword_hits", "category_hits")),
    ]


def _merge_overlapping_ranges(
    ranges: Iterable[tuple[str, str]],
) -> list[tuple[str, str]]:
    merged: list[tuple[str, str]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        elif start <= end:
            merged.append((start, end))
    return merged


def _sql_array(numbers: Iterable[int], element_type: str) -> str:
    return f"cast(array({', '.join(map(str, numbers))}) AS array<{element_type}>)"


class Selection:
    """Applies the filters of up to ``TASKS_PER_PASS`` tasks as DataFrame transformations.

    If ``versioned``, the log's ``late`` column flags late-arriving actions, and sessions, mentions and category counts
    are also keyed by ``version``; see :mod:`~shoptrail.operators.versions`.
    """

    def __init__(self, tasks: Sequence[Task], versioned: bool = False):
        if len(tasks) > TASKS_PER_PASS:
            raise ValueError(
                f"At most {TASKS_PER_PASS} tasks can share a pass; use task_batches"
            )
        self.tasks = list(tasks)
        self.task_ids = [task.task_id for task in tasks]
        self.version_key = [VERSION] if versioned else []
        self._ranges = sorted({task.date_range for task in tasks})

    def range_id(self, task: Task) -> int:
        """Return the index of the task's date range."""
        return self._ranges.index(task.date_range)

    @cached_property
    def _in_own_range(self) -> Column:
        bound_arrays = (
            lit([bounds[i] for bounds in self._ranges]).cast("array<string>")
            for i in (0, 1)
        )
        return col("date").between(
            *(get(bound_array, "range_id") for bound_array in bound_arrays)
        )

    def _by_date(self, to_literal: Callable[[list[int]], str]) -> Column:
        """Build a binary search expression that maps ``date`` to a SQL literal for the ranges containing it."""
        # Each boundary is a (date, is_end) pair. An end boundary falls just after its date.
        boundaries = sorted(
            {
                boundary
                for start, end in self._ranges
                for boundary in ((start, False), (end, True))
            }
        )

        def build_sql(low: int, high: int) -> str:
            if low == high:
                preceding = boundaries[:low]
                in_range = (
                    (start, False) in preceding and (end, True) not in preceding
                    for start, end in self._ranges
                )
                return to_literal(
                    [range_id for range_id, matches in enumerate(in_range) if matches]
                )
            day, is_end = boundaries[mid := (low + high) // 2]
            return f"if(date {'<=' if is_end else '<'} '{day}', {build_sql(low, mid)}, {build_sql(mid + 1, high)})"

        return expr(build_sql(0, len(boundaries)))

    def _task_mask(self, range_ids: list[int]) -> str:
        return f"{sum(1 << bit for bit, task in enumerate(self.tasks) if self.range_id(task) in range_ids)}L"

    def _task_bit(self) -> Column:
        return expr(
            f"shiftleft(1L, int(array_position({_sql_array(self.task_ids, 'long')}, task_id)) - 1)"
        )

    def in_any_range(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``date`` is in any task's range. Dates are compared as strings."""
        return df.where(
            any_of(
                col("date").between(*bounds)
                for bounds in _merge_overlapping_ranges(self._ranges)
            )
        )

    def by_range(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per matching date range, adding ``range_id``."""
        df = self.in_any_range(df)
        if len(self.tasks) <= 1:
            return df.withColumn("range_id", lit(0))
        return df.withColumn(
            "range_id",
            explode(self._by_date(lambda range_ids: _sql_array(range_ids, "int"))),
        )

    def by_task(self, df: DataFrame) -> DataFrame:
        """Join each row to every task with the same ``range_id``, adding ``task_id`` and the task's criteria.

        With a single task the criteria are literals, which lets Spark filter the users before joining them.
        """
        if len(self.tasks) == 1:
            values = zip(
                _CRITERIA_TYPES.items(), _task_criteria(self.tasks[0], 0), strict=True
            )
            return df.withColumns(
                {
                    name: lit(value).cast(data_type)
                    for (name, data_type), value in values
                }
            )
        criteria = create_small_df(
            df.sparkSession,
            [
                (self.range_id(task), *_task_criteria(task, bit))
                for bit, task in enumerate(self.tasks)
            ],
            ", ".join(
                f"{name} {data_type}"
                for name, data_type in {"range_id": "int", **_CRITERIA_TYPES}.items()
            ),
        )
        return df.join(broadcast(criteria), "range_id")

    def steps(self, log: DataFrame) -> DataFrame:
        """Convert each row with a session ID to a single-step session.

        Two bitmasks record which tasks' keyword and category lists matched. This avoids collecting a
        session's keywords and categories, which can have high cardinality.
        """
        return to_single_step_sessions(log).withColumns(
            {
                "keyword_hits": _hits(
                    "search_keyword", (task.keywords for task in self.tasks)
                ),
                "category_hits": _hits(
                    "click_category_id", (task.category_ids for task in self.tasks)
                ),
            }
        )

    def sessions(self, log: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per date range and session. Extra ``aggregates`` must accept their own output as input.

        Ranges can overlap, so with multiple ranges the rows are pre-aggregated by session and day before
        they are exploded. The same applies to versions.
        """
        partials = self.steps(log)
        keys = [*SESSION_KEY, *self.version_key]
        if self.version_key:
            partials = (
                self.in_any_range(partials)
                .groupBy("date", "session_id", LATE)
                .agg(*session_merge_aggregates(), *aggregates)
            )
            partials = explode_versions(partials).repartition("session_id", VERSION)
        elif len(self._ranges) > 1:
            partials = (
                partials.groupBy("date", "session_id")
                .agg(*session_merge_aggregates(), *aggregates)
                .repartition("session_id")
            )
        return with_visit_length(
            self.by_range(partials)
            .groupBy(*keys)
            .agg(*session_merge_aggregates(), *aggregates)
        )

    def meeting(
        self, enriched_sessions: DataFrame, filters: Sequence[str] = FILTERS
    ) -> DataFrame:
        """Apply the named filters to sessions with user profiles, returning one row per task and matching session."""
        predicates = filter_predicates()
        return self.by_task(enriched_sessions).where(
            all_of(predicates[name] for name in filters)
        )

    def passing(
        self, sessions: DataFrame, users: DataFrame, filters: Sequence[str] = FILTERS
    ) -> DataFrame:
        """Return one row per task and session that has a known user and matches the task's named filters."""
        return self.meeting(with_profiles(sessions, users), filters).select(
            "task_id", *sessions.columns
        )

    def actions(
        self, df: DataFrame, sessions: DataFrame, join_fn: Join = lookup_join
    ) -> DataFrame:
        """Join rows to the given sessions, keeping those whose ``date`` is in the session's date range.

        The per-range filter runs after the join, so each row is shuffled once even if it is in several ranges.
        """
        joined = join_fn(self.in_any_range(df), sessions, ["session_id"])
        return joined.where(self._in_own_range) if len(self._ranges) > 1 else joined

    def session_mentions(
        self, log: DataFrame, matched_sessions: DataFrame
    ) -> DataFrame:
        """Return each mention in a matched session once, with a bitmask of the ``tasks`` it applies to."""
        keys = ["session_id", *self.version_key]
        late_columns = [LATE] if self.version_key else []
        if len(self.tasks) == 1:
            session_masks = matched_sessions.select(
                *keys, lit(1).cast("long").alias("passed")
            )
        else:
            session_masks = matched_sessions.groupBy(*keys).agg(
                bit_or(self._task_bit()).alias("passed")
            )
        range_mask = self._by_date(self._task_mask).alias("in_range")
        mentions_df = mentions(self.in_any_range(log)).select(
            "session_id", "category_id", *COUNTS, range_mask, *late_columns
        )
        joined = lookup_join(mentions_df, session_masks, ["session_id"])
        if self.version_key:
            joined = joined.where(belongs_to_version())
        task_mask = col("passed").bitwiseAND(col("in_range")).alias("tasks")
        return joined.select(*keys, "category_id", *COUNTS, task_mask).where(
            col("tasks") != 0
        )

    def _for_each_task(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per task in its ``tasks`` bitmask, adding ``task_id``."""
        if len(self.tasks) == 1:
            return df.withColumn("task_id", lit(self.task_ids[0]).cast("long"))
        exploded_tasks = posexplode(expr(_sql_array(self.task_ids, "long"))).alias(
            "bit", "task_id"
        )
        return df.select("*", exploded_tasks).where(bit_get("tasks", "bit") == 1)

    def category_counts(self, session_mentions: DataFrame) -> DataFrame:
        """Sum mention counts per task and category, pre-aggregating by bitmask before exploding."""
        keys = ["category_id", *self.version_key]
        if len(self.tasks) > 1:
            session_mentions = session_mentions.groupBy(*keys, "tasks").agg(
                *sums(*COUNTS)
            )
        return (
            self._for_each_task(session_mentions)
            .groupBy("task_id", *keys)
            .agg(*sums(*COUNTS))
        )

    def clicks_on_leaders(
        self, session_mentions: DataFrame, top_categories: DataFrame
    ) -> DataFrame:
        """Count clicks per task, top category and session. ``top_categories`` is bounded, so it can be broadcast."""
        category_masks = top_categories.groupBy("category_id").agg(
            bit_or(self._task_bit()).alias("led")
        )
        clicks = session_mentions.where(col("click_count") > 0).join(
            broadcast(category_masks), "category_id"
        )
        matched = clicks.withColumn("tasks", col("tasks").bitwiseAND(col("led"))).where(
            col("tasks") != 0
        )
        return (
            self._for_each_task(matched)
            .groupBy("task_id", "category_id", "session_id")
            .agg(*sums("click_count"))
        )

    def actions_of_shortlist(
        self, log: DataFrame, selected_sessions: DataFrame
    ) -> DataFrame:
        """Return the in-range actions for a bounded number of sessions per task, such as a sample or a top-N list.

        The bound allows a broadcast join, so the log is not shuffled. ``selected_sessions`` may contain duplicates.
        """
        range_by_task = map_from_arrays(
            lit(self.task_ids), lit([self.range_id(task) for task in self.tasks])
        )
        range_id = range_by_task.cast("map<long, int>")[col("task_id")]
        session_keys = (
            selected_sessions.select("task_id", "session_id")
            .distinct()
            .withColumn("range_id", range_id)
        )
        return self.actions(log, broadcast(session_keys), DataFrame.join)
