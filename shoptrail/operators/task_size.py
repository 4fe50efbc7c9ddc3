"""Limits the rows per Spark task so that sorts and aggregations fit in memory, regardless of log size.

Spark sizes tasks by compressed bytes. An action takes about 13 bytes on disk but about 200 in a sort buffer or hash
table, so a task at the default 128 MB needs gigabytes of memory and spills to disk.
"""

import re
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame

from shoptrail.operators.skew import shuffle_partitions
from shoptrail.session import changed_settings

# Maximum bytes a task reads from files, or from shuffle partitions coalesced by adaptive query execution.
TASK_BYTES = 16 << 20

# Target number of log rows per initial shuffle partition.
PARTITION_ROWS = 500_000

# Maximum number of table partitions a task writes concurrently. Beyond this, it falls back to sorting its rows.
MAX_OPEN_FILES = 8

_MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_DEFAULT_MERGED_SIZE = "64m"
_PARTITION_SIZE_SETTINGS = ("spark.sql.files.maxPartitionBytes", _MERGED_SIZE)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def limit_task_size(
    log: DataFrame, shuffled_rows: int | None = None
) -> AbstractContextManager[None]:
    """Cap the task size for jobs run in this context, so a larger log gets more tasks instead of larger ones.

    Smaller sizes set on the Spark session are preserved. DataFrames evaluated after the context exits are unaffected.
    Counts the log to size the shuffles, unless ``shuffled_rows`` gives an upper bound on the number of rows shuffled.
    """
    conf = log.sparkSession.conf
    settings = {
        key: min(_parse_bytes(conf.get(key, None) or str(TASK_BYTES)), TASK_BYTES)
        for key in _PARTITION_SIZE_SETTINGS
    }
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions(log)
    )
    row_count = log.count() if shuffled_rows is None else shuffled_rows
    settings[_INITIAL_PARTITIONS_SETTING] = max(
        num_partitions, ceil(row_count / PARTITION_ROWS)
    )
    settings[_MAX_WRITERS_SETTING] = (
        conf.get(_MAX_WRITERS_SETTING, None) or MAX_OPEN_FILES
    )
    return changed_settings(log.sparkSession, settings)


def double_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Use twice as many shuffle partitions of half the size in this context, for jobs whose row count may double."""
    conf = rows.sparkSession.conf
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions(rows)
    )
    advisory_bytes = _parse_bytes(conf.get(_MERGED_SIZE, None) or _DEFAULT_MERGED_SIZE)
    return changed_settings(
        rows.sparkSession,
        {
            _INITIAL_PARTITIONS_SETTING: 2 * num_partitions,
            _MERGED_SIZE: ceil(advisory_bytes / 2),
        },
    )
