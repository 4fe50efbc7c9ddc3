"""A Parquet action table partitioned by log date, with support for sizing, moving and compacting partitions."""

from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, isnull, pmod
from pyspark.sql.types import DateType

from shoptrail.operators.task_size import limit_task_size
from shoptrail.schemas import INPUT_SCHEMAS, LOG, LONG, TIME, schema_of
from shoptrail.session import changed_settings
from shoptrail.sources.tables import LOG_DATE, create_small_df, with_prunable_date
from shoptrail.storage.files import (
    Location,
    conform_to_schema,
    create_empty_df,
    read_or_empty,
)
from shoptrail.storage.rewrites import Rewriter

TARGET_FILE_BYTES = 128 << 20

# message_id and received_at are set only for rows from the feed.
_LOG_TYPES = {column.name: column.dataType for column in INPUT_SCHEMAS[LOG]}
STORED_ACTION_SCHEMA = schema_of(
    message_id=LONG, received_at=TIME, **_LOG_TYPES, log_date=DateType()
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Rows are assigned to a partition's files in contiguous runs, as adjacent rows often share a session and compress well.
_RUN_ROWS = 16

# Each output file adds a union branch to the query plan, so a job writes whole partitions up to about this many files.
_FILES_PER_JOB = 256

# Keep each union branch in its own task and skip the sort by date, since a branch contains only one date.
_STREAMED_WRITE_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.maxConcurrentOutputFileWriters": 2,
}

# None is the partition value for rows without a valid date.
Day = date | None


def is_on_days(days: Collection[Day]) -> Column:
    """Returns a predicate matching stored actions in the given date partitions."""
    matches_date = col(LOG_DATE).isin([day for day in days if day])
    return matches_date | isnull(LOG_DATE) if None in days else matches_date


def days_of(actions: DataFrame) -> set[Day]:
    """Returns the distinct partition dates of the given stored actions."""
    return {day for (day,) in actions.select(LOG_DATE).distinct().collect()}


def _list_non_empty_files(
    staged_df: DataFrame, file_days: list[str | None] | None
) -> list[tuple[Day, int]]:
    """Returns the date and id of each output file that has rows, and therefore a folder, in the staging copy.

    Rows are scanned only if the copy was written by an older release that did not record each file's date.
    """
    if file_days is None:
        return staged_df.select(LOG_DATE, "file").distinct().collect()
    folders = {path.split("/")[-2] for path in staged_df.inputFiles()}
    return [
        (day and date.fromisoformat(day), file_id)
        for file_id, day in enumerate(file_days)
        if f"file={file_id}" in folders
    ]


class DayFiles:
    """The date-partitioned action log under ``source``, which other jobs can read as a regular log source."""

    def __init__(self, spark: SparkSession, source: str):
        self.source = source
        self.folder = Location(spark, f"{source}/{LOG}.parquet")
        self.rewriter = Rewriter(
            spark, f"{source}/{LOG}_rewrite", self._overwrite, ["file"]
        )
        self._spark = spark

    def read(self) -> DataFrame:
        """Reads the table with all stored columns."""
        return read_or_empty(self._spark, self.folder.path, STORED_ACTION_SCHEMA)

    def log(self) -> DataFrame:
        """Reads the table in the log schema. Partition pruning limits a task to its dates and the null partition."""
        return with_prunable_date(self.read()).select(INPUT_SCHEMAS[LOG].names)

    def append(self, df: DataFrame) -> None:
        """Appends rows, writing one new file per Spark task and date."""
        conform_to_schema(df, STORED_ACTION_SCHEMA).write.partitionBy(LOG_DATE).mode(
            "append"
        ).parquet(self.folder.path)

    def sizes(self) -> dict[Day, tuple[int, int]]:
        """Returns the file count and total bytes of each date partition."""
        partition_values = (
            name.removeprefix(f"{LOG_DATE}=")
            for (name,) in self.folder.matching(f"{LOG_DATE}=*")
        )
        days = (
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        )
        return {
            day: stats
            for day in days
            if (stats := self._folder_of(day).files_and_bytes())[0]
        }

    def move_to(self, target: "DayFiles", cutoff_date: date) -> None:
        """Moves the files of partitions older than ``cutoff_date`` to ``target`` without copying any rows."""
        for day in self.sizes():
            if day and day < cutoff_date:
                self._folder_of(day).move_into(target._folder_of(day))

    def rewrite(
        self,
        days: Collection[Day],
        file_bytes: int,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrites the given date partitions with the rows returned by ``filter_fn``.

        The staging copy has one folder per output file, which one task streams to that file without a shuffle or sort.
        No row count is therefore needed; if ``filter_fn`` shuffles, the caller sizes it with ``limit_task_size``.
        """
        file_counts = {
            day: min(num_files, ceil(num_bytes / file_bytes))
            for day, (num_files, num_bytes) in self.sizes().items()
            if day in days
        }
        if not file_counts:
            return
        layout = zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
            strict=False,
        )
        layout_df = broadcast(
            create_small_df(self._spark, layout, "day date, files int, first_file int")
        )
        run_index = F.hash("_metadata.file_path") + floor(
            col("_metadata.row_index") / _RUN_ROWS
        )
        actions = (
            self.read().where(is_on_days(file_counts)).withColumn("run", run_index)
        )
        file_id = (col("first_file") + pmod("run", "files")).cast("int").alias("file")
        with_file_id = actions.join(
            layout_df, col(LOG_DATE).eqNullSafe(layout_df["day"])
        ).select(*STORED_ACTION_SCHEMA.names, file_id)
        iso_dates = [day and day.isoformat() for day in file_counts]
        file_days = [
            iso_date
            for iso_date, num_files in zip(iso_dates, file_counts.values(), strict=True)
            for _ in range(num_files)
        ]
        with limit_task_size(actions, shuffled_rows=0):
            self.rewriter.run(
                rows=filter_fn(with_file_id),
                days=iso_dates,
                files=len(file_days),
                file_days=file_days,
            )

    def merge_files(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compacts partitions that have more files than the target file size requires."""
        fragmented_days = [
            day
            for day, (num_files, num_bytes) in self.sizes().items()
            if num_files > ceil(num_bytes / file_bytes)
        ]
        self.rewrite(fragmented_days, file_bytes)

    def _folder_of(self, day: Day) -> Location:
        return self.folder / f"{LOG_DATE}={day or _NULL_PARTITION}"

    def _overwrite(
        self,
        rows: DataFrame,
        days: list[str | None],
        files: int,
        file_days: list[str | None] | None = None,
    ) -> None:
        file_ids_by_day = defaultdict(list)
        jobs = [[] for _ in range(0, files, _FILES_PER_JOB)]
        for day, file_id in _list_non_empty_files(rows, file_days):
            file_ids_by_day[day].append(file_id)
        for file_ids in file_ids_by_day.values():
            jobs[min(file_ids) // _FILES_PER_JOB] += [
                rows.where(col("file") == file_id).coalesce(1) for file_id in file_ids
            ]
        with changed_settings(self._spark, _STREAMED_WRITE_SETTINGS):
            for branches in filter(None, jobs):
                writer = (
                    reduce(DataFrame.union, branches)
                    .drop("file")
                    .write.partitionBy(LOG_DATE)
                )
                writer.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).parquet(self.folder.path)
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear those explicitly.
        empty_writer = (
            create_empty_df(self._spark, STORED_ACTION_SCHEMA)
            .drop(LOG_DATE)
            .write.mode("overwrite")
        )
        for day in {
            day and date.fromisoformat(day) for day in days
        } - file_ids_by_day.keys():
            empty_writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(self._folder_of(day).path)
