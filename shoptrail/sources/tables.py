"""Reads the input tables and validates them against their declared schemas.

A *source* is either a directory containing ``<table>.parquet`` files or directories, or ``catalog:<database>``
for tables in the session's catalog, such as a Hive metastore. ``catalog:`` alone means the current
database and temporary views.
"""

from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructField, StructType

from shoptrail.schemas import FEED, INPUT_SCHEMAS, LOG, TASKS, USER_CHANGES, USERS
from shoptrail.storage.files import Location

CATALOG_PREFIX = "catalog:"

# Logs written by this library are partitioned by this column, the parsed date. The raw ``date`` string would not
# round-trip as a partition value: an empty string would be read back as null.
LOG_DATE = "log_date"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def get_session_settings(
    source: str, writes_to_catalog: bool = False
) -> dict[str, str]:
    """Return the settings a job's new session needs: Hive support if it reads or writes catalog tables."""
    return (
        {"spark.sql.catalogImplementation": "hive"}
        if writes_to_catalog or source.startswith(CATALOG_PREFIX)
        else {}
    )


def _catalog_name(source: str, table: str) -> str | None:
    if not source.startswith(CATALOG_PREFIX):
        return None
    database = source.removeprefix(CATALOG_PREFIX)
    return f"{database}.{table}" if database else table


def _find_schema_mismatches(
    table: str, actual_schema: StructType, ignored_columns: Collection[str] = ()
) -> list[str]:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    return [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in INPUT_SCHEMAS[table]
        if field.name not in ignored_columns
        and actual_types.get(field.name) != field.dataType.simpleString()
    ]


def _raise_on_mismatches(table: str, mismatches: Sequence[str]) -> None:
    if mismatches:
        raise SchemaMismatch(f"In table {table}, " + "; ".join(mismatches))


def _get_validated_path(spark: SparkSession, folder: str, table: str) -> str:
    path = f"{folder}/{table}.parquet"
    actual_schema = spark.read.parquet(path).schema
    if _find_schema_mismatches(table, actual_schema):
        # Spark infers partition column types from directory names, so their declared types take precedence.
        partition_columns = {
            name.split("=")[0] for name in Location(spark, path).names() if "=" in name
        }
        _raise_on_mismatches(
            table, _find_schema_mismatches(table, actual_schema, partition_columns)
        )
    return path


def with_prunable_date(log: DataFrame) -> DataFrame:
    """Enable ``log_date`` partition pruning for filters on the ``date`` string column. Values are unchanged."""
    partition_date = col(LOG_DATE)
    return (
        log.where(partition_date.isNotNull())
        .withColumn("date", partition_date.cast("string"))
        .union(log.where(partition_date.isNull()))
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table's declared columns in schema order. Raises :class:`SchemaMismatch` if validation fails."""
    schema = INPUT_SCHEMAS[table]
    if catalog_table := _catalog_name(source, table):
        df = spark.table(catalog_table)
        _raise_on_mismatches(table, _find_schema_mismatches(table, df.schema))
    else:
        df = spark.read.schema(schema).parquet(
            _get_validated_path(spark, source, table)
        )
    if table == LOG and StructField(LOG_DATE, DateType()) in df.schema.fields:
        df = with_prunable_date(df)
    return df.select(schema.names)


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming DataFrame that picks up files as they are added."""
    schema = INPUT_SCHEMAS[table]
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if catalog_table := _catalog_name(source, table):
        _raise_on_mismatches(
            table, _find_schema_mismatches(table, spark.table(catalog_table).schema)
        )
        return reader.table(catalog_table).select(schema.names)
    path = _get_validated_path(spark, source, table)
    if Location(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match a single file with a one-element brace glob.
        path = f"{source}/{{{table}.parquet}}"
    return reader.schema(schema).parquet(path).select(schema.names)


def read_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw action log: one row per action, with dates, timestamps and ID lists as strings."""
    return read_table(spark, source, LOG)


def read_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the user accounts, one row per ``user_id``."""
    return read_table(spark, source, USERS)


def read_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Read the analysis tasks, with their parameters as JSON."""
    return read_table(spark, source, TASKS)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the queue messages, each containing one raw log line."""
    return read_table(spark, source, FEED)


def read_user_changes(spark: SparkSession, source: str) -> DataFrame:
    """Read the account change records (inserts, updates and deletes) since the user snapshot."""
    return read_table(spark, source, USER_CHANGES)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids Python workers and gives Spark a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
