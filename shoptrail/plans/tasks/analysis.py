"""The four analyses for a batch of tasks, built as a single DAG of lazy DataFrames."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from shoptrail.operators.distribution import length_shares
from shoptrail.operators.mentions import TOP_SIZE, rank_top_categories, leading_sessions
from shoptrail.operators.sampling import (
    SAMPLE_SIZE,
    SEED,
    draw_stratified_sample,
    summarise_sample,
)
from shoptrail.operators.selection import SESSION_KEY, Selection
from shoptrail.schemas import (
    RESULT_SCHEMAS,
    SESSION_DETAIL,
    SESSION_SAMPLE,
    SESSION_STATS,
    TOP_CATEGORIES,
    TOP_SESSIONS,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import Task, run_for_all_tasks
from shoptrail.storage.results import TaskTable
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables


@dataclass(frozen=True)
class Settings:
    """Sample size, top-N limit for the category and session rankings, and sampling seed."""

    sample_size: int = SAMPLE_SIZE
    top_size: int = TOP_SIZE
    seed: int = SEED


DEFAULT_SETTINGS = Settings()

# Stages that are read more than once when computing the sample, the top sessions and all results, respectively.
SHARED_BY_SAMPLE = ("passing",)
SHARED_BY_RANKINGS = ("session_mentions", "top_categories")
SHARED_BY_ALL = (*SHARED_BY_SAMPLE, *SHARED_BY_RANKINGS, "sample", "top_sessions")


@dataclass(frozen=True)
class Stages:
    """Intermediate results needed to compute session stats and top categories without rereading the log."""

    passing: DataFrame
    category_counts: DataFrame

    def where(self, condition: Column) -> "Stages":
        """Filter both DataFrames by the given condition."""
        return Stages(
            self.passing.where(condition), self.category_counts.where(condition)
        )


class Analysis:
    """Pipeline from the log to the five result tables, with each stage built on first access.

    Stages listed in ``shared`` are materialized once using ``keep``. The rest stay lazy so that Spark can
    prune whatever a result does not need. ``at_hand`` supplies precomputed stages to reuse, covering these
    tasks or a superset. ``versioned`` is passed to :class:`Selection` and propagates up to ``category_counts``.
    """

    def __init__(
        self,
        log: DataFrame,
        users: DataFrame,
        tasks: Sequence[Task],
        settings: Settings = DEFAULT_SETTINGS,
        shared: Collection[str] = (),
        keep: MaterializeFn = materialize,
        at_hand: Stages | None = None,
        versioned: bool = False,
    ):
        self.log = log
        self.users = users
        self.tasks = tasks
        self.selection = Selection(tasks, versioned)
        self._settings = settings
        self._shared = shared
        self._keep = keep
        if at_hand is not None:
            task_stages = at_hand.where(col("task_id").isin(self.selection.task_ids))
            self.passing = task_stages.passing
            self.category_counts = task_stages.category_counts

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        return self._keep(df) if name in self._shared else df

    @cached_property
    def passing(self) -> DataFrame:
        """Sessions that pass each task's filters, with one row per task and session."""
        sessions = self.selection.passing(self.selection.sessions(self.log), self.users)
        columns = (
            "task_id",
            *SESSION_KEY,
            "user_id",
            "start_time",
            "visit_length",
            "step_length",
        )
        return self._stage(
            "passing", sessions.select(*columns, *self.selection.version_key)
        )

    @cached_property
    def session_mentions(self) -> DataFrame:
        """Category mentions in the filtered sessions, deduplicated across tasks."""
        return self._stage(
            "session_mentions", self.selection.session_mentions(self.log, self.passing)
        )

    @cached_property
    def category_counts(self) -> DataFrame:
        """Mention counts per task and category."""
        return self.selection.category_counts(self.session_mentions)

    @cached_property
    def sample(self) -> DataFrame:
        """IDs of the sampled sessions."""
        return self._stage(
            "sample",
            draw_stratified_sample(
                self.passing, self._settings.sample_size, self._settings.seed
            ),
        )

    @cached_property
    def top_categories(self) -> DataFrame:
        """Each task's most popular categories."""
        ranked = rank_top_categories(
            self.category_counts, ["task_id"], self._settings.top_size
        )
        return self._stage("top_categories", ranked)

    @cached_property
    def top_category_clicks(self) -> DataFrame:
        """Click counts per filtered session and top category."""
        return self.selection.clicks_on_leaders(
            self.session_mentions, self.top_categories
        )

    @cached_property
    def top_sessions(self) -> DataFrame:
        """Sessions with the most clicks in each top category."""
        return self._stage(
            "top_sessions",
            leading_sessions(self.top_category_clicks, self._settings.top_size),
        )

    def actions_of(self, selected_sessions: DataFrame) -> DataFrame:
        """Return each in-range action of the sampled or top sessions once, in the detail table schema."""
        actions = self.selection.actions_of_shortlist(self.log, selected_sessions)
        return actions.select(RESULT_SCHEMAS[SESSION_DETAIL].names)

    def sample_summaries(self, detail: DataFrame | None = None) -> DataFrame:
        """Summarise the sampled sessions for storage. Pass an existing ``detail`` table to avoid a log scan."""
        if detail is None:
            return summarise_sample(self.actions_of(self.sample))
        return summarise_sample(
            detail.join(broadcast(self.sample), self.sample.columns, "left_semi")
        )

    def result(self, table_name: str) -> DataFrame:
        """Build the named result table with its columns in schema order."""
        builders = {
            SESSION_STATS: lambda: length_shares(self.passing, self.tasks),
            SESSION_SAMPLE: self.sample_summaries,
            SESSION_DETAIL: lambda: self.actions_of(
                self.sample.union(self.top_sessions.select(self.sample.columns))
            ),
            TOP_CATEGORIES: lambda: self.top_categories,
            TOP_SESSIONS: lambda: self.top_sessions,
        }
        return builders[table_name]().select(RESULT_SCHEMAS[table_name].names)


def _shared_stages(table_names: Collection[str]) -> Collection[str]:
    if SESSION_DETAIL in table_names:
        return SHARED_BY_ALL
    session_stages = (
        SHARED_BY_SAMPLE
        if SESSION_SAMPLE in table_names or len(table_names) > 1
        else ()
    )
    return (
        *session_stages,
        *(SHARED_BY_RANKINGS if TOP_SESSIONS in table_names else ()),
    )


def store_results(
    log: DataFrame,
    users: DataFrame,
    tasks: Sequence[Task],
    tables: Mapping[str, TaskTable],
    settings: Settings = DEFAULT_SETTINGS,
    at_hand: Stages | None = None,
) -> None:
    """Analyse a batch of tasks and overwrite their rows in the given result tables."""
    task_ids = [task.task_id for task in tasks]
    sample_from_detail = SESSION_SAMPLE in tables and SESSION_DETAIL in tables
    with scratch_tables(log.sparkSession) as materialize_fn:
        analysis = Analysis(
            log, users, tasks, settings, _shared_stages(tables), materialize_fn, at_hand
        )
        run_concurrently(
            log.sparkSession,
            [
                partial(table.replace, analysis.result(name), task_ids)
                for name, table in tables.items()
                if not (name == SESSION_SAMPLE and sample_from_detail)
            ],
        )
        if sample_from_detail:
            tables[SESSION_SAMPLE].replace(
                analysis.sample_summaries(tables[SESSION_DETAIL].read(task_ids)),
                task_ids,
            )


def run_stage_for_all_tasks(
    spark: SparkSession,
    source: str,
    stage_fn: Callable[[Analysis], DataFrame],
    shared: Collection[str] = (),
) -> DataFrame:
    """Run one analysis stage for every runnable task in the source."""
    log = read_log(spark, source)
    users = read_users(spark, source)
    return run_for_all_tasks(
        read_tasks(spark, source),
        lambda tasks: stage_fn(Analysis(log, users, tasks, shared=shared)),
    )
