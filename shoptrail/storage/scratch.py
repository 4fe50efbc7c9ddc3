"""Materialization of intermediate results that are used more than once.

Results are written as Parquet to the shared directory set by ``spark.checkpoint.dir``. Unlike cached DataFrames,
they survive executor loss, use no executor memory, and truncate the lineage of downstream query plans.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.storage.files import ManagedFolder

logger = logging.getLogger(__name__)

MaterializeFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new directory under the shared checkpoint directory."""
    if output is None:
        output = ManagedFolder(spark, get_shared_folder(spark), "shoptrail-output").path
        logger.info("No output folder was given; writing to %s", output)
    return output


def _write_and_read(
    rows: DataFrame, folder: ManagedFolder, spark: SparkSession
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted when the application exits.

    Downstream reads benefit from column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    scratch_dir = ManagedFolder(spark, get_shared_folder(spark), "shoptrail-scratch")
    scratch_dir.remove_at_exit()
    return _write_and_read(rows, scratch_dir, spark)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a variant of :func:`materialize` whose tables are bound to ``spark`` and deleted on context exit."""
    with ExitStack() as cleanup:

        def materialize_scoped(rows: DataFrame) -> DataFrame:
            scratch_dir = ManagedFolder(
                spark, get_shared_folder(spark), "shoptrail-scratch"
            )
            cleanup.callback(scratch_dir.remove)
            return _write_and_read(rows, scratch_dir, spark)

        yield materialize_scoped


@contextmanager
def bucketed_table(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Yield a bucketed scratch table, with one file per bucket, that can be joined on ``keys`` without a shuffle.

    Spark stores bucketing metadata in the catalog, so the table is registered in the current database until it is
    dropped on context exit.
    """
    spark = rows.sparkSession
    scratch_dir = ManagedFolder(spark, get_shared_folder(spark), "shoptrail-scratch")
    table_name = scratch_dir.name.replace("-", "_")
    with ExitStack() as cleanup:
        cleanup.callback(scratch_dir.remove)
        cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
        writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
        writer.saveAsTable(table_name, format="parquet", path=scratch_dir.uri())
        yield spark.table(table_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` on the executors, preserving their partitioning, and unpersist them on context exit.

    Use this when only the next step reads the data, with the same partitioning. Partitions on a lost executor are
    recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
