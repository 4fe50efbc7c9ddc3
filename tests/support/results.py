"""Example data for the task jobs, plus helpers for injecting failures and reading stored results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.storage.results import result_tables
from tests.support.compare import rows
from tests.support.shop import action, user


def _make_new_year_action(
    session_id: str, user_id: int, time_of_day: str, day: int = 1, **columns
) -> dict:
    date = f"2024-01-0{day}"
    return action(
        session_id,
        user_id=user_id,
        date=date,
        action_time=f"{date} {time_of_day}",
        **columns,
    )


EXAMPLE_USERS = [
    user(1, age=20, professional="teacher", city="city1", sex="male"),
    user(2, age=30, professional="doctor", city="city2", sex="female"),
    user(3, age=31, professional="teacher", city="city2", sex="male"),
    {"user_id": 4},
]

EXAMPLE_LOG = [
    _make_new_year_action("s1", 1, "7:00:01", search_keyword="green tea"),
    _make_new_year_action("s1", 1, "7:00:00", search_keyword="tea"),
    _make_new_year_action("s1", 1, "7:00:02", click_category_id=12),
    _make_new_year_action("s1", 1, "7:00:03", click_category_id=1),
    _make_new_year_action("s2", 2, "07:10:00", click_category_id=1),
    _make_new_year_action("s2", 2, "07:10:10", click_category_id=1),
    _make_new_year_action("s2", 2, "07:10:30", order_category_ids="1,2,2"),
    _make_new_year_action("s3", 3, "09:00:00", pay_category_ids="3"),
    _make_new_year_action("s4", 4, "23:59:00", click_category_id=0),
    _make_new_year_action("s4", 4, "23:59:31", order_category_ids="12,"),
    _make_new_year_action("s4", 4, "00:29:01", day=2, pay_category_ids="12"),
    _make_new_year_action("s5", 99, "10:00:00", click_category_id=7),
]


def read_stored_results(spark: SparkSession, output: str) -> dict[str, list[tuple]]:
    """Return the rows of the five result tables, keyed by table name."""
    return {
        name: rows(table.read()) for name, table in result_tables(spark, output).items()
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Intentionally corrupt files for the duration of the block so that any scan of them fails."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to fail when its positional arguments satisfy ``when``, and assert that the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
