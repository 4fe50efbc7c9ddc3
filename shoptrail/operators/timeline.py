"""Order-dependent operators that avoid shuffling all the rows of a key to a single task.

A plain window partitioned by session or user has that problem. Instead, each key's rows are split into slices,
usually a few minutes wide. Each slice is aggregated to one row, a window over those aggregates computes the
carry-over from preceding slices, and that value is prepended to the slice's own window as a temporary seed row.
The largest window partition is then either one slice of one key, or one aggregate row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shoptrail.functions.clock import MINUTE, time_slot_index

SLICE_SECONDS = 10 * MINUTE


def _last_non_null(name: str) -> Column:
    return last(name, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """A window specification partitioned by ``keys`` and sorted by ``order``.

    ``slice`` must be non-decreasing in that order. It may be ``None`` if every key is known to have few rows.
    ``tasks`` sets the number of partitions for the slices; otherwise Spark chooses it from their compressed size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column | None
    ascending: bool = True
    tasks: int | None = None

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time_column: str,
        *tie_breakers: str,
        width: int = SLICE_SECONDS
    ) -> "Timeline":
        """Build a timeline ordered by wall-clock time, in slices of ``width`` seconds. Null times sort first."""
        return cls(
            keys, [time_column, *tie_breakers], time_slot_index(col(time_column), width)
        )

    def backwards(self) -> "Timeline":
        """Return a copy with the sort order reversed."""
        return replace(self, ascending=not self.ascending)

    def previous(self, df: DataFrame, name: str) -> DataFrame:
        """Add the previous row as a struct of all non-key columns, or null for the first row of a key."""
        row = struct(*(column for column in df.columns if column not in self.keys))
        return self._scan(
            df.withColumn(name, row),
            name,
            self._last_in_slice(name),
            _last_non_null,
            frame_end=-1,
        )

    def fill(self, df: DataFrame, name: str) -> DataFrame:
        """Forward-fill nulls in a column with the last non-null value in timeline order."""
        return self._scan(
            df,
            name,
            self._last_in_slice(name),
            _last_non_null,
            frame_end=Window.currentRow,
        )

    def running_total(
        self, df: DataFrame, value: Column, name: str, data_type: str = "long"
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` through the current row, using the exact numeric type ``data_type``."""
        values = df.withColumn(name, value.cast(data_type))
        return self._scan(values, name, F.sum(name), F.sum, frame_end=Window.currentRow)

    def _last_in_slice(self, name: str) -> Column:
        last_by = max_by if self.ascending else min_by
        return last_by(name, when(col(name).isNotNull(), struct(*self.order)))

    def _scan(
        self,
        df: DataFrame,
        name: str,
        slice_agg: Column,
        agg_fn: Callable[[str], Column],
        frame_end: int,
    ) -> DataFrame:
        """Replace column ``name`` with its running ``agg_fn`` aggregate; ``slice_agg`` aggregates a whole slice."""
        direction = asc if self.ascending else desc
        if self.slice is None:
            key_window = Window.partitionBy(*self.keys).orderBy(
                *map(direction, self.order)
            )
            return df.withColumn(
                name,
                agg_fn(name).over(
                    key_window.rowsBetween(Window.unboundedPreceding, frame_end)
                ),
            )
        carry_over_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy("_real", *map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        sliced = df.withColumns({"_slice": self.slice, "_real": lit(True)})
        seed_rows = (
            sliced.groupBy(*self.keys, "_slice")
            .agg(slice_agg.alias(name))
            .withColumns(
                {name: agg_fn(name).over(carry_over_window), "_real": lit(False)}
            )
            .where(col(name).isNotNull())
        )
        seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
        if self.tasks:
            seeded = seeded.repartition(self.tasks, *self.keys, "_slice")
        return (
            seeded.withColumn(name, agg_fn(name).over(slice_window))
            .where("_real")
            .drop("_slice", "_real")
        )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    forward: bool = False,
    timeline_factory: Callable[..., Timeline] = Timeline.by_time,
) -> DataFrame:
    """Left-join each row to the latest event with the same key at or before ``row_time``.

    If ``forward``, match the earliest event at or after that time. ``events`` must have at most one row per key
    and time, and keys must be non-null. The cost is linear because rows and events are never joined pairwise.
    """
    event_columns = [column for column in events.columns if column not in keys]
    left = df.withColumns({"_time": col(row_time), "_turn": lit(-1 if forward else 1)})
    right = events.select(
        *keys,
        col(event_time).alias("_time"),
        lit(0).alias("_turn"),
        struct(*event_columns).alias("_event")
    )
    timeline = timeline_factory(keys, "_time", "_turn")
    if forward:
        timeline = timeline.backwards()
    return (
        timeline.fill(left.unionByName(right, allowMissingColumns=True), "_event")
        .where(col("_turn") != 0)
        .select(*df.columns, "_event.*")
    )
