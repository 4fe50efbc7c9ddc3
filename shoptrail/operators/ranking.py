"""Rankings without gaps or ties. Every ``order_by`` must end with a unique tiebreaker column."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.tables import create_small_df
from shoptrail.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    For limits up to 1,000, Spark also applies the ``row_number`` filter before the shuffle, so each task
    emits at most ``limit`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def rank_all(
    df: DataFrame, order_by: Sequence[str | Column], rank_col: str
) -> DataFrame:
    """Assign a global 1-based rank without moving all rows to a single partition.

    Rows are range-partitioned, and each partition's row numbers are offset by the size of the preceding partitions.
    The partitioned data is materialized first because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    end_offsets = accumulate(size for _, size in sizes)
    start_offsets = [
        (partition_id, end - size)
        for (partition_id, size), end in zip(sizes, end_offsets, strict=True)
    ]
    rank = col("_before") + row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    offsets = broadcast(
        create_small_df(df.sparkSession, start_offsets, "_range int, _before long")
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, rank.cast("int").alias(rank_col)
    )


def rank_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    rank_col: str,
) -> DataFrame:
    """Assign a 1-based rank within each group, even if a group is too large for a single partition."""
    ranked = materialize(rank_all(df, [*group_cols, *order_by], rank_col))
    min_ranks = ranked.groupBy(*group_cols).agg(F.min(rank_col).alias("_first"))
    return (
        lookup_join(ranked, min_ranks, group_cols)
        .withColumn(rank_col, col(rank_col) - col("_first") + 1)
        .drop("_first")
    )
