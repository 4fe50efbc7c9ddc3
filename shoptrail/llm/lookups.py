"""Look up each document's keys in a frequency table of any size and sum their values.

The table's *head*, a bounded set of its most frequent keys, is broadcast and looked up during the scan. Only keys
missing from the head are exploded into rows and joined to the *tail*, so hot keys cannot skew the join. The sums do
not depend on where the table is split.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from shoptrail.llm.counting import find_count_threshold
from shoptrail.llm.kernels.arrays import (
    find_run_bounds,
    lists,
    reduce_runs,
    to_struct_array,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, scratch_tables

# A head of this size takes about 30 MB, including its hash table and two value columns.
MAX_HEAD_KEYS = 500_000

MISSING_FIELD_DDL = "missing array<struct<key: long, times: long>>"


class HeadLookup:
    """In-memory lookup from the head keys to their integer values."""

    def __init__(self, rows: pa.Table):
        self._keys = pd.Index(rows["key"].to_numpy())
        self._values = {
            name: np.append(rows[name].to_numpy(), 0)
            for name in rows.column_names
            if name != "key"
        }

    def sums(
        self, keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """For each run of keys, sum each value column weighted by ``counts`` and list the ``missing`` keys."""
        indices = self._keys.get_indexer(keys)
        sums = {
            name: reduce_runs(np.add, values[indices] * counts, bounds)
            for name, values in self._values.items()
        }
        misses = np.flatnonzero(indices < 0)
        run_ids = np.searchsorted(bounds, misses, "right") - 1
        misses = misses[np.lexsort((keys[misses], run_ids))]
        key_bounds = find_run_bounds(run_ids, keys[misses])
        miss_counts = to_struct_array(
            key=keys[misses[key_bounds[:-1]]],
            times=reduce_runs(np.add, counts[misses], key_bounds),
        )
        return sums | {
            "missing": lists(
                miss_counts,
                np.searchsorted(run_ids[key_bounds[:-1]], np.arange(len(bounds))),
            )
        }


def split_head_and_tail(
    table: DataFrame, value_cols: Sequence[str], head_keys: int = MAX_HEAD_KEYS
) -> tuple[HeadLookup, DataFrame]:
    """Split a materialized table with ``key``, frequency ``n`` and ``value_cols`` into its head and tail."""
    is_frequent = col("n") >= find_count_threshold(table, head_keys)
    return HeadLookup(
        table.where(is_frequent).select("key", *value_cols).toArrow()
    ), table.where(~is_frequent).select("key", *value_cols)


def numbered(rows: DataFrame) -> DataFrame:
    """Add a unique row id for :func:`join_tail_sums`. The ids are stable only once the rows are materialized."""
    return rows.withColumn("_row", monotonically_increasing_id())


def join_tail_sums(rows: DataFrame, tail: DataFrame) -> DataFrame:
    """Add tail values for ``missing`` keys to the sums from :meth:`HeadLookup.sums`. Requires materialized row ids."""
    value_cols = tail.drop("key").columns
    matched = lookup_join(rows.select("_row", inline("missing")), tail, ["key"])
    tail_sums = struct(
        *(F.sum(col(name) * col("times")).alias(name) for name in value_cols)
    ).alias("_further")
    totals = {name: col(name) + zeroifnull(f"_further.{name}") for name in value_cols}
    joined = rows.join(matched.groupBy("_row").agg(tail_sums), "_row", "left")
    return joined.withColumns(totals).drop("_row", "_further", "missing")


def materialize_with_tail_sums(rows: DataFrame, tail: DataFrame) -> DataFrame:
    """Add the tail sums and materialize the result. The input needs no row ids or prior materialization."""
    if tail.isEmpty():
        return materialize(rows.drop("missing"))
    with scratch_tables(rows.sparkSession) as materialize_temp:
        return materialize(join_tail_sums(materialize_temp(numbered(rows)), tail))
