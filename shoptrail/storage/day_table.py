"""A Parquet summary table partitioned by day, in which updates overwrite only the affected partitions."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.storage.batch_table import MergeFn
from shoptrail.storage.files import Location, conform_to_schema, create_empty_df


class DayTable:
    """A table partitioned by the date expression ``day``. Rows derived from the table itself must be staged before
    they overwrite it; use a :class:`~shoptrail.storage.rewrites.Rewriter` for this.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: Column):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._day = day

    def days(self) -> set[date]:
        """Return the dates of the partitions that contain data."""
        return {
            date.fromisoformat(name.removeprefix("day="))
            for (name,) in self._folder.matching("day=*")
        }

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition dates of ``df``."""
        return {day for (day,) in df.select(self._day).distinct().collect()}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the entire table by default."""
        if paths := [
            f"{self._folder.path}/day={day}"
            for day in self.days()
            if days is None or day in days
        ]:
            return self._spark.read.schema(self._schema).parquet(*paths)
        return create_empty_df(self._spark, self._schema)

    def with_changes(
        self, changes: DataFrame, keys: Sequence[str], merge: MergeFn | None = None
    ) -> DataFrame:
        """Return the rows of the affected partitions after upserting ``changes``, which should be materialized.

        ``merge`` receives the changes unioned with the existing rows for the same keys, and returns the updated rows
        for those keys. If it is omitted, the changes replace the matching rows.
        """
        existing = self.read(self.days_of(changes))
        changed_keys = changes.select(*keys)
        if merge is not None:
            matched = existing.join(changed_keys, list(keys), "left_semi")
            changes = merge(matched.unionByName(changes, allowMissingColumns=True))
        return existing.join(changed_keys, list(keys), "left_anti").unionByName(
            changes.select(self._schema.names)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        with_day = conform_to_schema(df, self._schema).withColumn("day", self._day)
        writer = with_day.hint("rebalance", "day").write.partitionBy("day")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path
        )
