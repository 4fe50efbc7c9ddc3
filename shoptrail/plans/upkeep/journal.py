"""Tracks processed feed messages so that updates to aggregate tables, which hold no message IDs, are idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.clock import HOUR, time_slot_index
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.scratch import scratch_tables

_SLOT_SECONDS = 3 * HOUR


class MessageJournal(BatchTable):
    """Message IDs per batch. They are written after the batch's other tables and serve as its commit marker."""

    def __init__(self, spark: SparkSession, folder: str):
        time_slot = time_slot_index(col("received_at"), _SLOT_SECONDS)
        super().__init__(
            spark,
            f"{folder}/message",
            "message_id long, received_at timestamp_ntz",
            part=time_slot,
        )

    def unseen(self, batch_id: int, actions: DataFrame) -> DataFrame:
        """Begin a batch and filter the materialized ``actions`` to those not processed by an earlier batch.

        Redeliveries keep the original ``received_at``, so only the matching time partitions of the journal are read.
        """
        self.begin(batch_id)
        return actions.join(
            self.read(self.parts_of(actions), before=batch_id),
            "message_id",
            "left_anti",
        )

    def merge_once(
        self, actions: DataFrame, merge_fn: Callable[[int, DataFrame], None]
    ) -> None:
        """Call ``merge_fn`` with the next batch ID and the unprocessed rows of the deduplicated ``actions``, if any.

        Feeds may overlap arbitrarily. An interrupted batch's ID is reused, so ``merge_fn`` overwrites its partial output.
        """
        with scratch_tables(self._spark) as materialize_temp:
            batch_id = self.next_batch()
            if not (
                new_actions := self.unseen(batch_id, materialize_temp(actions))
            ).isEmpty():
                merge_fn(batch_id, new_actions)
                self.write(batch_id, new_actions)
