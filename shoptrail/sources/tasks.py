"""Validates the JSON parameters of analysis tasks and parses them into typed values.

The web form stores every field as an array, of which only the first element is used, as in
``{"startDate": ["2024-03-08"], "endDate": ["2024-03-10"], "cities": ["a,b"]}``. A missing key, null,
an empty array and an empty first element all mean that the field is unset.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    nullif,
    size,
    when,
)

from shoptrail.functions.clock import valid_date
from shoptrail.functions.lists import ids, tokens

# Maximum number of tasks that share one scan of the log. Each uses one bit of a bigint bitmask.
TASKS_PER_PASS = 63

# JSON keys written by the web form.
_DATE_KEYS = ("startDate", "endDate")
_AGE_KEYS = ("startAge", "endAge")
_KEYS = (
    *_DATE_KEYS,
    *_AGE_KEYS,
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class TaskError(ValueError):
    """The task does not exist or cannot be run."""


@dataclass(frozen=True)
class Task:
    """A runnable task. A filter set to ``None`` is not applied, while an empty list matches nothing."""

    task_id: int
    start_date: date
    end_date: date
    start_age: int | None = None
    end_age: int | None = None
    professionals: list[str] | None = None
    cities: list[str] | None = None
    sex: str | None = None
    keywords: list[str] | None = None
    category_ids: list[int] | None = None
    page_flow: list[int] | None = None

    @property
    def date_range(self) -> tuple[str, str]:
        """The inclusive date bounds as ISO strings, matching the log's date format."""
        return self.start_date.isoformat(), self.end_date.isoformat()


def _is_json_object(json_col: Column) -> Column:
    # from_json stops after the first value. Wrapping the input in an array makes trailing text a parse error.
    wrapped = from_json(
        concat(lit("["), json_col, lit("]")), "array<map<string,string>>", _STRICT_JSON
    )
    return coalesce(
        json_col.rlike(r"(?s)\A\s*\{.*\}\s*\z") & (size(wrapped) == 1), lit(False)
    )


def _validation_error() -> Column:
    """Return the first validation error for the parsed parameters, or null if they are valid."""
    checks = [(~col("is_object"), "task_param is not a JSON object")]
    checks += [
        (
            col(f"given.{key}").isNotNull() & col(f"arrays.{key}").isNull(),
            f"{key} is not an array",
        )
        for key in _KEYS
    ]
    checks += [
        (valid_date(col(key)).isNull(), f"{key} is missing or no valid date")
        for key in _DATE_KEYS
    ]
    checks += [
        (~col(key).rlike(r"\A[0-9]{1,9}\z"), f"{key} is not 1 to 9 digits")
        for key in _AGE_KEYS
    ]
    return coalesce(*(when(is_invalid, message) for is_invalid, message in checks))


def decode_tasks(tasks: DataFrame) -> DataFrame:
    """Return one row per task with a ``runnable`` flag and either the Task fields or a validation error in ``problem``."""
    json_col = col("task_param")
    parsed_df = tasks.select(
        "task_id",
        _is_json_object(json_col).alias("is_object"),
        from_json(
            json_col, ", ".join(f"{key} string" for key in _KEYS), _STRICT_JSON
        ).alias("given"),
        from_json(
            json_col, ", ".join(f"{key} array<string>" for key in _KEYS), _STRICT_JSON
        ).alias("arrays"),
    )
    validated_df = parsed_df.withColumns(
        {key: nullif(get(f"arrays.{key}", 0), lit("")) for key in _KEYS}
    ).withColumn("problem", _validation_error())
    typed_cols = {
        "start_date": col("startDate").try_cast("date"),
        "end_date": col("endDate").try_cast("date"),
        "start_age": col("startAge").try_cast("int"),
        "end_age": col("endAge").try_cast("int"),
        "professionals": tokens(col("professionals")),
        "cities": tokens(col("cities")),
        "sex": col("sex"),
        "keywords": tokens(col("keywords")),
        "category_ids": ids(col("categoryIds")),
        "page_flow": ids(col("targetPageFlow")),
    }
    is_runnable = col("problem").isNull()
    return validated_df.select(
        "task_id",
        is_runnable.alias("runnable"),
        "problem",
        *(when(is_runnable, value).alias(name) for name, value in typed_cols.items()),
    )


def _row_to_task(row: Row) -> Task:
    return Task(**{field.name: row[field.name] for field in fields(Task)})


def task_batches(
    tasks: DataFrame, page_size: int = TASKS_PER_PASS
) -> Iterator[list[Task]]:
    """Paginate the task table in ID order, ``page_size`` rows at a time, and yield each page's runnable tasks."""
    remaining_df = tasks
    while True:
        page = decode_tasks(remaining_df.orderBy("task_id").limit(page_size)).collect()
        page.sort(key=lambda row: row.task_id)
        if runnable_tasks := [_row_to_task(row) for row in page if row.runnable]:
            yield runnable_tasks
        if len(page) < page_size:
            return
        remaining_df = tasks.where(col("task_id") > page[-1].task_id)


def run_for_all_tasks(
    tasks: DataFrame, analysis_fn: Callable[[Sequence[Task]], DataFrame]
) -> DataFrame:
    """Apply ``analysis_fn`` to each batch of runnable tasks and union the results."""
    results = [analysis_fn(batch) for batch in task_batches(tasks)]
    return reduce(DataFrame.unionByName, results or [analysis_fn([])])


def find_task(tasks: DataFrame, task_id: int | None = None) -> Task:
    """Return the task with the given ID, defaulting to the runnable task with the lowest ID."""
    if task_id is None:
        for batch in task_batches(tasks):
            return batch[0]
        raise TaskError("No task is runnable")
    row = decode_tasks(tasks.where(col("task_id") == task_id)).first()
    if row is None:
        raise TaskError(f"Task {task_id} does not exist")
    if not row.runnable:
        raise TaskError(f"Task {task_id} cannot be run: {row.problem}")
    return _row_to_task(row)


def create_task_id_df(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Create a DataFrame with one row per task ID, so reports can include tasks that matched no rows."""
    task_ids = lit([task.task_id for task in tasks]).cast("array<bigint>")
    return spark.range(0, 1, numPartitions=1).select(explode(task_ids).alias("task_id"))
