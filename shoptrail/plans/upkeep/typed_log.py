"""Converts the raw text log into a typed table partitioned by date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, raise_error, when
from pyspark.sql.types import ArrayType, DateType, StructType

from shoptrail.functions.actions import action_time, keyword, log_date
from shoptrail.functions.lists import has_id, has_junk, ids
from shoptrail.operators.task_size import limit_task_size
from shoptrail.schemas import ID_LIST_COLUMNS, LONG, TEXT, TIME, schema_of
from shoptrail.sources.tables import read_log, with_prunable_date
from shoptrail.storage.files import read_or_empty
from shoptrail.storage.scratch import resolve_output_folder, scratch_tables

TYPED_LOG = "typed_action"

_SCHEMA = schema_of(
    log_date=DateType(),
    user_id=LONG,
    session_id=TEXT,
    page_id=LONG,
    action_time=TIME,
    search_keyword=TEXT,
    click_category_id=LONG,
    click_product_id=LONG,
    **dict.fromkeys(ID_LIST_COLUMNS, ArrayType(LONG)),
)

# The raw date string is stored only when it is invalid. It is still needed because tasks compare dates as strings.
_STORAGE_SCHEMA = StructType([*_SCHEMA, *schema_of(date=TEXT)])


def _raise_error_if(is_invalid: Column, col_name: str, value: Column) -> Column:
    message = concat(lit(f"Bad {col_name}: "), coalesce(col(col_name), lit("null")))
    return when(is_invalid, raise_error(message)).otherwise(value)


def _to_storage_format(log: DataFrame, strict: bool) -> DataFrame:
    time = action_time()
    id_arrays = {
        name: when(has_id(col(name)), ids(col(name))) for name in ID_LIST_COLUMNS
    }
    if strict:
        time = _raise_error_if(time.isNull(), "action_time", time)
        id_arrays = {
            name: _raise_error_if(has_junk(col(name)), name, value)
            for name, value in id_arrays.items()
        }
    typed_cols = {
        "log_date": log_date(),
        "action_time": time,
        "search_keyword": keyword(),
        **id_arrays,
    }
    return (
        log.withColumns(typed_cols)
        .withColumn("date", when(isnull("log_date"), col("date")))
        .select(_STORAGE_SCHEMA.names)
    )


def typed_actions(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the log's string columns into dates, timestamps and arrays. Unparseable and empty values become null.

    In ``strict`` mode, a row without a valid timestamp or with a malformed ID list fails the job instead.
    """
    return _to_storage_format(log, strict).drop("date")


def normalize_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed log without writing it."""
    return typed_actions(read_log(spark, source))


def load_action_log(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the typed log partitioned by date and read it back. Reloading a date overwrites its partition.

    The log arrives in date order, so each Spark task writes few files and no shuffle is needed. Rows without a valid
    date share the null partition, where previously loaded rows are retained unless this load contains identical ones.
    """
    log = read_log(spark, source)
    path = f"{resolve_output_folder(spark, output)}/{TYPED_LOG}"
    typed_df = _to_storage_format(log, strict)
    is_undated = isnull("log_date")
    with limit_task_size(log), scratch_tables(spark) as materialize_temp:
        if not (
            existing_undated := read_or_empty(spark, path, _STORAGE_SCHEMA).where(
                is_undated
            )
        ).isEmpty():
            typed_df = typed_df.union(
                materialize_temp(existing_undated.exceptAll(typed_df.where(is_undated)))
            )
        typed_df.write.partitionBy("log_date").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path)
    return read_or_empty(spark, path, _SCHEMA)


def read_typed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`load_action_log` as the input log for a task's report, sample and rankings.

    A task scans only the partitions in its date range and the null partition, and needs no parsing.
    """
    return with_prunable_date(
        spark.read.schema(_STORAGE_SCHEMA).parquet(f"{folder}/{TYPED_LOG}")
    )
