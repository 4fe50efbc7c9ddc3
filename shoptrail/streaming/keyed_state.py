"""Keyed streaming state, updated with the DataFrame API and stored by a built-in Spark aggregation.

A streaming aggregation emits only the new value for a key, but reports must also retract the old one. Each micro-batch
therefore computes its own state updates and writes them to a changelog directory, which the query reads as a second
source. ``max_by`` keeps the latest value per key in Spark's state store, and the next batch's input rows cause the
values for their keys to be emitted. The cost of a batch thus depends on its size rather than on the length of the
history, and no rows leave the JVM.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, max_by, struct
from pyspark.sql.types import StructType

from shoptrail.schemas import LONG, schema_of
from shoptrail.storage.files import ManagedFolder, conform_to_schema
from shoptrail.storage.scratch import MaterializeFn, scratch_tables
from shoptrail.streaming.runner import StreamOptions, run_stream

# (batch ID, input rows, current state for their keys, materialize function) -> updated state for those keys
StateUpdateFn = Callable[[int, DataFrame, DataFrame, MaterializeFn], DataFrame]


def run_with_state(
    stream: DataFrame,
    key_fn: Callable[[DataFrame], DataFrame],
    values: str,
    job_dir: str,
    update_fn: StateUpdateFn,
    options: StreamOptions,
) -> None:
    """Run a stateful stream, calling ``update_fn`` for the first batch and every subsequent non-empty batch.

    ``key_fn`` maps input rows to the state keys they need. The state consists of those key columns plus the columns in
    the DDL schema ``values``; new keys have no state row. After a restart, an interrupted batch is replayed with the
    same ID, rows and state.
    """
    spark = stream.sparkSession
    keys = key_fn(stream)
    value_schema = StructType.fromDDL(values)
    changelog_schema = StructType(
        [*keys.schema, *schema_of(value=value_schema, batch=LONG)]
    )
    # A struct key allows null fields and has the same type regardless of which sources contribute rows to a batch.
    key = struct(*keys.columns).alias("key")
    changelog_dir = f"{job_dir}/state_change"
    batch_dirs = {}

    def process_batch(batch_id: int, rows_and_state: DataFrame) -> None:
        with scratch_tables(spark) as materialize:
            rows_and_state = materialize(rows_and_state)
            input_rows = rows_and_state.where(isnotnull("row")).select("row.*")
            if batch_id == 0 or not input_rows.isEmpty():
                batch_keys = key_fn(input_rows).distinct().select(key)
                current_state = rows_and_state.where(isnotnull("value")).join(
                    batch_keys, "key", "left_semi"
                )
                new_state = update_fn(
                    batch_id,
                    input_rows,
                    current_state.select("key.*", "value.*"),
                    materialize,
                )
                changes = new_state.withColumns(
                    {"value": struct(*value_schema.names), "batch": lit(batch_id)}
                )
                batch_dirs[batch_id] = ManagedFolder(spark, changelog_dir, "batch")
                conform_to_schema(changes, changelog_schema).write.mode(
                    "append"
                ).parquet(batch_dirs[batch_id].path)
        # Safe to delete: the previous batch has already loaded these changes into the state store.
        if batch_id - 2 in batch_dirs:
            batch_dirs.pop(batch_id - 2).remove()

    changelog = spark.readStream.schema(changelog_schema).parquet(f"{changelog_dir}/*")
    changes_and_keys = changelog.unionByName(keys, allowMissingColumns=True)
    state = changes_and_keys.groupBy(key).agg(max_by("value", "batch").alias("value"))
    rows_and_state = state.unionByName(
        stream.select(struct("*").alias("row")), allowMissingColumns=True
    )
    run_stream(rows_and_state, job_dir, process_batch, options, reads_own_output=True)
