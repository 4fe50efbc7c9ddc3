"""Archives old partitions and compacts small files so the continuously loaded action table stays fast to read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.functions.logic import sums
from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.plans.upkeep.day_files import TARGET_FILE_BYTES
from shoptrail.sources.tables import LOG_DATE, read_feed, read_log, create_small_df
from shoptrail.storage.scratch import resolve_output_folder

_METRIC_COLUMNS = (
    "active_rows",
    "archived_rows",
    "files_before",
    "bytes_before",
    "files_after",
)


def _get_partition_sizes(table: ActionTable) -> list[tuple]:
    return [
        (day, *stats)
        for tier in (table.active, table.archive)
        for day, stats in tier.sizes().items()
    ]


def compact_action_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    archive_before: date = date(2024, 3, 1),
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Archives the action table's old partitions, compacts small files, and reports row and file metrics per day.

    Uses the table that the ingestion jobs maintain in ``output``, without reading ``source``. If that table does not
    exist, it is first loaded from the log and, by arrival hour, from the feed. Rows without a valid date are in the
    null partition, which is never archived.
    """
    table = ActionTable(spark, resolve_output_folder(spark, output))
    if not table.exists():
        table.load(read_log(spark, source), read_feed(spark, source))
    table.finish_rewrites()
    metrics = [
        (day, 0, 0, num_files, num_bytes, 0)
        for day, num_files, num_bytes in _get_partition_sizes(table)
    ]
    table.compact(archive_before, file_bytes)
    metrics += [
        (day, 0, 0, 0, 0, num_files)
        for day, num_files, _ in _get_partition_sizes(table)
    ]

    report = create_small_df(
        spark,
        metrics,
        f"{LOG_DATE} date, " + ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )
    for name, tier in ("active_rows", table.active), ("archived_rows", table.archive):
        report = report.unionByName(
            tier.read().select(LOG_DATE, lit(1).alias(name)), allowMissingColumns=True
        )
    return report.groupBy(LOG_DATE).agg(*sums(*_METRIC_COLUMNS))
