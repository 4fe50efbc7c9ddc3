"""Recoverable overwrites of a Parquet table with rows derived from that same table.

A job that fails during an in-place overwrite would destroy its own input. To prevent this, the new rows are first
written to a staging directory, followed by a ready marker. Spark then overwrites the table from the staged data. A
later run that finds ready but uncommitted data retries the overwrite.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.storage.files import Location, ManagedFolder, create_empty_df

_READY, _INSTALLED = "ready.json", "installed"


class Rewriter:
    """Stages DataFrames under ``staging_root``, partitioned by ``partition_cols``.

    ``commit_fn`` writes the staged data to the target table and must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_root: str,
        commit_fn: Callable[..., None],
        partition_cols: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Location(spark, staging_root)
        self._install = commit_fn
        self._partitions = partition_cols

    def run(self, **kwargs: object) -> None:
        """Call ``commit_fn`` with ``kwargs``, replacing each DataFrame with a staged copy."""
        dataframes = {
            name: value
            for name, value in kwargs.items()
            if isinstance(value, DataFrame)
        }
        staging_dir = ManagedFolder(self._spark, self._folder.path, "copy")
        try:
            for name, df in dataframes.items():
                self._write(df, staging_dir / name)
        except Exception:
            staging_dir.remove()
            raise
        other_kwargs = {
            name: value for name, value in kwargs.items() if name not in dataframes
        }
        (staging_dir / _READY).publish_text(
            json.dumps([list(dataframes), other_kwargs])
        )
        self._install_from(staging_dir)
        staging_dir.remove()

    def unfinished(self) -> list[Location]:
        """Return the ready but uncommitted staging directories. The table may be incomplete while any exist."""
        staging_dirs = (self._folder / name for name in self._folder.names())
        return [
            path
            for path in staging_dirs
            if (path / _READY).exists() and not (path / _INSTALLED).exists()
        ]

    def finish(self) -> None:
        """Complete any interrupted rewrite. Writers must call this before reading the table."""
        for staging_dir in self.unfinished():
            self._install_from(staging_dir)

    def _write(self, df: DataFrame, target: Location) -> None:
        df.write.parquet(target.path, partitionBy=list(self._partitions) or None)
        if self._partitions and not target.matching("*=*"):
            # No partitions were written, so add an empty file for schema inference.
            create_empty_df(self._spark, df.schema).write.mode("append").parquet(
                target.path
            )

    def _install_from(self, staging_dir: Location) -> None:
        df_names, other_kwargs = json.loads((staging_dir / _READY).read_text())
        self._install(
            **{
                name: self._spark.read.parquet(f"{staging_dir.path}/{name}")
                for name in df_names
            },
            **other_kwargs,
        )
        (staging_dir / _INSTALLED).publish_text("")
