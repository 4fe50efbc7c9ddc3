"""Parquet result tables partitioned by task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail.schemas import RESULT_SCHEMAS
from shoptrail.storage.files import Location, create_empty_df, read_or_empty


class TaskTable:
    """A table partitioned by ``task_id``, so that rerunning a task overwrites only its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self, task_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the rows for ``task_ids``, or the entire table by default."""
        df = read_or_empty(self._spark, self._path, self._schema)
        return df if task_ids is None else df.where(col("task_id").isin(*task_ids))

    def replace(self, df: DataFrame, task_ids: Sequence[int]) -> None:
        """Overwrite the partitions for ``task_ids`` with ``df``, clearing those for which it has no rows."""
        partitions = [f"{self._path}/task_id={task_id}" for task_id in task_ids]
        old_files = {
            partition: Location(self._spark, partition).names()
            for partition in partitions
        }
        writer = df.select(self._schema.names).write.partitionBy("task_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )
        # Dynamic partition overwrite skips partitions that receive no rows. That would leave stale results,
        # and a new table would have no file from which other readers could infer the schema.
        for partition, files in old_files.items():
            if files == Location(self._spark, partition).names() and (
                files or not self._has_partitions()
            ):
                create_empty_df(self._spark, self._schema).drop("task_id").write.mode(
                    "overwrite"
                ).parquet(partition)

    def _has_partitions(self) -> bool:
        return any(
            name.startswith("task_id=")
            for name in Location(self._spark, self._path).names()
        )


def result_tables(spark: SparkSession, output_dir: str) -> dict[str, TaskTable]:
    """Return the five result tables under ``output_dir``, keyed by name."""
    return {
        name: TaskTable(spark, f"{output_dir}/{name}", schema)
        for name, schema in RESULT_SCHEMAS.items()
    }
