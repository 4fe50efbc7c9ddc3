"""Builds rows of the input tables and writes them as Parquet."""

import json
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.schemas import FEED, INPUT_SCHEMAS, LOG, TASKS, USER_CHANGES, USERS

DAY = 86_400
NOON = datetime(2024, 3, 9, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` seconds after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def action(
    session_id: str | None, second: int = 0, user_id: int | None = 1, **columns
) -> dict:
    """Build a log row, overriding its defaults with ``columns``."""
    timestamp = at(second)
    row = dict.fromkeys(INPUT_SCHEMAS[LOG].names)
    row.update(
        date=str(timestamp.date()),
        user_id=user_id,
        session_id=session_id,
        page_id=0,
        action_time=str(timestamp),
    )
    return row | columns


def user(user_id: int, **columns) -> dict:
    """Build a user row, overriding its defaults with ``columns``."""
    return {
        "user_id": user_id,
        "age": 30,
        "professional": "cook",
        "city": "Aldby",
        "sex": "female",
    } | columns


def task(
    task_id: int = 1,
    first: str = "2024-01-01",
    last: str = "2024-12-31",
    **fields: list,
) -> dict:
    """Build a task row, adding ``fields`` to its ``task_param`` JSON."""
    return {
        "task_id": task_id,
        "task_param": json.dumps({"startDate": [first], "endDate": [last], **fields}),
    }


def to_feed_line(row: dict) -> str:
    """Serialize a log row as a tab-separated feed line."""
    return "\t".join(
        "\\N" if row[name] is None else str(row[name])
        for name in INPUT_SCHEMAS[LOG].names
    )


def message(message_id: int, row: dict, delay: float = 1) -> dict:
    """Build a feed message received by the queue ``delay`` seconds after the action."""
    received_at = datetime.fromisoformat(row["action_time"]) + timedelta(seconds=delay)
    return {
        "message_id": message_id,
        "received_at": received_at,
        "line": to_feed_line(row),
    }


def change(
    change_id: int, second: float, user_id: int, change_type: str = "update", **columns
) -> dict:
    """Build a change data capture (CDC) record for a user."""
    profile = (
        {"user_id": user_id} if change_type == "delete" else user(user_id, **columns)
    )
    return {
        "change_id": change_id,
        "changed_at": at(second),
        "change_type": change_type,
        **profile,
    }


def _to_arrow(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def make_input_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(_to_arrow(table, rows), INPUT_SCHEMAS[table])


def add_file(source: str | Path, table: str, rows: Sequence[dict]) -> None:
    """Append a Parquet file to a table, with the latest modification time so that a stream reads it last."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(_to_arrow(table, rows), path)
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))


def write_shop(
    directory: Path,
    log: Sequence[dict] = (),
    users: Sequence[dict] = (),
    tasks: Sequence[dict] | None = None,
    feed: Sequence[dict] = (),
    changes: Sequence[dict] = (),
) -> str:
    """Write all five input tables. ``tasks`` defaults to a single task covering all of 2024."""
    tables = {
        LOG: log,
        USERS: users,
        TASKS: [task()] if tasks is None else tasks,
        FEED: feed,
        USER_CHANGES: changes,
    }
    for table, rows in tables.items():
        add_file(directory, table, rows)
    return str(directory)
