"""Compute corpus-wide word counts without creating a Spark row per occurrence."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2
from pyspark.sql.types import StructType

from shoptrail.llm.batches import split_batches

_MAX_BUFFER_BYTES = 32 << 20


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], pa.Table], key_schema: str
) -> DataFrame:
    """Count the occurrences of each key that ``extract_keys`` finds in ``text``, as column ``n``.

    Counts are pre-aggregated map-side, so even the most frequent word emits only a few rows per task.
    """
    key_cols = StructType.fromDDL(key_schema).names

    def aggregate_buffer(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        counts = (
            pa.concat_tables(buffer)
            .group_by(key_cols, use_threads=False)
            .aggregate([([], "count_all")])
        )
        return (
            counts.select([*key_cols, "count_all"])
            .rename_columns([*key_cols, "n"])
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(extract_keys(batch))
            if sum(keys.nbytes for keys in buffer) >= _MAX_BUFFER_BYTES:
                yield from aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield from aggregate_buffer(buffer)

    return (
        df.mapInArrow(count_partition, f"{key_schema}, n long")
        .groupBy(*key_cols)
        .agg(F.sum("n").alias("n"))
    )


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return a threshold on ``n`` that at most ``max_rows`` rows reach, within a few percent of the lowest such value.

    Uses a log-scale histogram with 16 bins per power of two, so at most about 1,000 rows are collected to the driver.
    """
    bins = counts.groupBy(floor(16 * log2("n"))).agg(
        F.max("n").alias("highest"), count("*").alias("rows")
    )
    sorted_bins = bins.toArrow().sort_by([("highest", "descending")])
    excluded_counts = sorted_bins["highest"].to_numpy()[
        np.cumsum(sorted_bins["rows"].to_numpy()) > max_rows
    ]
    return int(excluded_counts[0]) + 1 if len(excluded_counts) else 1
