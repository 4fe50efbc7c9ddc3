"""Tests for task validation and lookup. The malformed JSON is synthetic test data."""

from datetime import date

import pytest

from shoptrail.schemas import TASKS
from shoptrail.sources.tasks import (
    Task,
    TaskError,
    decode_tasks,
    find_task,
    task_batches,
)
from tests.support.compare import rows
from tests.support.shop import make_input_df, task

DATES = '"startDate": ["2024-03-01"], "endDate": ["2024-03-02"]'


def test_parses_first_array_element_and_preserves_list_order(spark):
    task_row = task(
        startAge=[25],
        endAge=[""],
        professionals=[None, "cook"],
        cities=["b,,a, a,b", "ignored"],
        sex=["male,female"],
        keywords=[","],
        categoryIds=["3,x,,1,3"],
        targetPageFlow=None,
        unknown="anything",
    )
    assert find_task(make_input_df(spark, TASKS, [task_row]), 1) == Task(
        task_id=1,
        start_date=date(2024, 1, 1),
        end_date=date(2024, 12, 31),
        start_age=25,
        cities=["b", "a", " a", "b"],
        sex="male,female",
        keywords=[],
        category_ids=[3, 1, 3],
    )


def test_invalid_tasks_report_validation_errors(spark):
    non_objects = [
        None,
        "",
        "null",
        f"[{{{DATES}}}]",
        f"{{{DATES}",
        f"{{{DATES}}} x",
        f"{{{DATES}}},{{}}",
        "{'a': 1}",
    ]
    expected_errors = {
        **dict.fromkeys(non_objects, "task_param is not a JSON object"),
        f'{{{DATES}, "sex": "male"}}': "sex is not an array",
        f'{{{DATES}, "cities": "[]"}}': "cities is not an array",
        f'{{"keywords": {{"sex": 1}}, {DATES}}}': "keywords is not an array",
        f'{{{DATES}, "startAge": [25.0]}}': "startAge is not 1 to 9 digits",
        f'{{{DATES}, "endAge": ["1234567890"]}}': "endAge is not 1 to 9 digits",
        '{"startDate": ["2024-03-01"]}': "endDate is missing or no valid date",
        '{"startDate": ["2024-02-30"], "endDate": ["2024-03-02"]}': "startDate is missing or no valid date",
    }
    tasks = [
        {"task_id": task_id, "task_param": task_param}
        for task_id, task_param in enumerate(expected_errors)
    ]
    assert rows(decode_tasks(make_input_df(spark, TASKS, tasks))) == [
        (task_id, False, error, *[None] * 10)
        for task_id, error in enumerate(expected_errors.values())
    ]


def test_find_task_defaults_to_lowest_runnable_id(spark):
    assert (
        find_task(
            make_input_df(spark, TASKS, [task(9), task(2, "never"), task(5)])
        ).task_id
        == 5
    )


@pytest.mark.parametrize(
    ("task_id", "reason"),
    [(1, "cannot be run"), (2, "does not exist"), (None, "No task")],
)
def test_find_task_raises_for_invalid_or_missing_task(spark, task_id, reason):
    with pytest.raises(TaskError, match=reason):
        find_task(make_input_df(spark, TASKS, [task(1, "never")]), task_id)


def test_batches_contain_each_runnable_task_once(spark):
    tasks_df = make_input_df(
        spark,
        TASKS,
        [task(6), task(5), task(4, "never"), task(3, "never"), task(2), task(1)],
    )
    assert [
        [batch_task.task_id for batch_task in batch]
        for batch in task_batches(tasks_df, 2)
    ] == [[1, 2], [5, 6]]
