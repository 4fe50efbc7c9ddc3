"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


class Location:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which the catalog, readers and writers all resolve to the same location."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """The sorted names in the folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matching(self, *patterns: str) -> list[list[str]]:
        """Glob this directory with one pattern per level and return the relative path components of each match."""
        statuses = (
            self._system.globStatus(self._path.suffix("/" + "/".join(patterns))) or []
        )
        return [
            status.getPath().toString().split("/")[-len(patterns) :]
            for status in statuses
        ]

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def move_into(self, target: "Location") -> None:
        """Move this directory's files into ``target`` one at a time, raising ``OSError`` rather than overwriting."""
        self._system.mkdirs(target._path)
        for name in self.names():
            if (target / name).exists() or not self._system.rename(
                (self / name)._path, (target / name)._path
            ):
                raise OSError(
                    f"Could not move {name} from {self.path} to {target.path}"
                )

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any of the file URIs, as reported by Spark, is under this directory."""
        dir_uri = urlparse(self._system.makeQualified(self._path).toUri().toString())
        return any(
            uri[:2] == dir_uri[:2] and uri.path.startswith(f"{dir_uri.path}/")
            for uri in map(urlparse, file_uris)
        )


class ManagedFolder(Location):
    """A uniquely named directory created by the current run. This is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if the path does not exist."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
