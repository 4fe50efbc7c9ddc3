"""Runs a streaming query and passes each micro-batch to a handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

BatchHandler = Callable[[int, DataFrame], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a stream. They do not affect results.

    ``interval``: trigger interval in seconds; the query runs until stopped. If unset, the job processes
    all available data and returns.

    ``files_per_batch``: maximum number of new files per micro-batch, for processing a large backlog incrementally.
    """

    interval: float | None = None
    files_per_batch: int | None = None


CATCH_UP = StreamOptions()


def run_stream(
    stream: DataFrame,
    folder: str,
    handler: BatchHandler,
    options: StreamOptions,
    reads_own_output: bool = False,
) -> None:
    """Run the stream, calling ``handler`` with each batch ID and its new or updated rows.

    The checkpoint is stored under ``folder``. On restart, Spark replays the unfinished batch with the same rows
    and batch ID. With ``reads_own_output``, the stream checks for new files before every batch even in catch-up
    mode, and catch-up ends once it finds none.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda batch_df, batch_id: handler(batch_id, batch_df))
    )
    if options.interval is not None:
        writer = writer.trigger(processingTime=f"{options.interval} seconds")
    elif not reads_own_output:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        if reads_own_output and options.interval is None:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
