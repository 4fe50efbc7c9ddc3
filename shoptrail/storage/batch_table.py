"""A Parquet table partitioned by batch ID, so that writing a batch never has to look up or rewrite older rows::

    <table>/batch=7/*.parquet
    <table>/batch=7/_complete

Writes are idempotent: rewriting a batch overwrites its partition, so a job can retry an interrupted batch. Concurrent
writers are not supported.
"""

from collections.abc import Callable, Collection
from math import inf

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.storage.files import Location, conform_to_schema, create_empty_df
from shoptrail.storage.rewrites import Rewriter

# Compact the table once it has this many batches and has grown by this factor relative to its first batch. The growth
# threshold keeps the total cost of compaction proportional to the table size.
REWRITE_BATCHES = 100
REWRITE_GROWTH = 1.25

_INITIAL_BATCH_ID = -1
_COMPLETION_MARKER = "_complete"

MergeFn = Callable[[DataFrame], DataFrame]


def _parse_partition_value(partition_dir: str) -> str:
    return partition_dir.split("=")[1]


class BatchTable:
    """A merge-on-read table in which the ``merge`` aggregation combines rows that share a key across batches.

    ``part`` optionally subpartitions each batch by an integer expression, such as an hour index. All rows with the same
    key must have the same ``part`` value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFn = lambda rows: rows,
        part: Column | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._part = part
        self._rewriter = Rewriter(spark, f"{path}_rewrite", self._overwrite)

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        if self._rewriter.unfinished():
            raise RuntimeError(
                f"{self._folder.path} is being rewritten; if its job has stopped, run that again"
            )
        return sorted(
            int(_parse_partition_value(batch_dir))
            for batch_dir, _ in self._folder.matching("batch=*", _COMPLETION_MARKER)
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, for writers that have no batch IDs of their own."""
        self._rewriter.finish()
        return max(self.batches(), default=_INITIAL_BATCH_ID) + 1

    def parts(self) -> set[int]:
        """Return the ``part`` values of the subpartitions that contain data."""
        return {
            int(_parse_partition_value(part_dir))
            for _, part_dir in self._folder.matching("batch=*", "part=*")
        }

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct ``part`` values of ``rows``."""
        return {part for (part,) in rows.select(self._part).distinct().collect()}

    def read(
        self, parts: Collection[int] | None = None, before: float = inf
    ) -> DataFrame:
        """Read the merged rows, optionally limited to the subpartitions in ``parts`` and batch IDs below ``before``."""
        batch_dirs = {f"batch={batch}" for batch in self.batches() if batch < before}
        if parts is None:
            partitions = [(batch_dir,) for batch_dir in batch_dirs]
        else:
            partitions = (
                self._folder.matching(
                    "batch=*", f"part={{{','.join(map(str, parts))}}}"
                )
                if parts
                else []
            )
        if not (
            paths := [
                "/".join([self._folder.path, *dirs])
                for dirs in partitions
                if dirs[0] in batch_dirs
            ]
        ):
            return create_empty_df(self._spark, self._schema)
        rows = (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return (
            self._merge(rows).select(self._schema.names)
            if len(batch_dirs) > 1
            else rows
        )

    def load(self, rows: DataFrame) -> None:
        """Write the initial load, which precedes all other batches. No-op if the table has already been written."""
        self._rewriter.finish()
        if not self.batches():
            self.write(_INITIAL_BATCH_ID, rows)

    def begin(self, batch: int) -> None:
        """Compact earlier batches if needed. Writers must call this before reading the table for a batch."""
        self._rewriter.finish()
        if len(batch_ids := self.batches()) >= REWRITE_BATCHES:
            _, total_bytes = self._folder.files_and_bytes()
            _, first_batch_bytes = (
                self._folder / f"batch={batch_ids[0]}"
            ).files_and_bytes()
            if total_bytes >= REWRITE_GROWTH * first_batch_bytes:
                self.rewrite(batch)

    def write(self, batch: int, rows: DataFrame) -> None:
        """Overwrite a batch with ``rows``, which must be unique by key, and commit it."""
        batch_dir = self._folder / f"batch={batch}"
        self._writer(conform_to_schema(rows, self._schema)).parquet(batch_dir.path)
        (batch_dir / _COMPLETION_MARKER).publish_text("")

    def add(self, batch: int, rows: DataFrame) -> None:
        """Begin and write a batch whose rows are not derived from this table."""
        self.begin(batch)
        self.write(batch, rows)

    def rewrite(self, before: int) -> None:
        """Compact the batches with IDs below ``before`` into a single batch that replaces the entire table."""
        self._rewriter.run(rows=self.read(before=before), batch=before - 1)

    def _overwrite(self, rows: DataFrame, batch: int) -> None:
        self._writer(rows.withColumn("batch", lit(batch)), "batch").parquet(
            self._folder.path
        )
        (self._folder / f"batch={batch}" / _COMPLETION_MARKER).publish_text("")

    def _writer(self, rows: DataFrame, *partition_cols: str) -> DataFrameWriter:
        if self._part is not None:
            rows = rows.withColumn("part", self._part).hint("rebalance", "part")
            partition_cols = (*partition_cols, "part")
        return (
            rows.write.partitionBy(*partition_cols)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
