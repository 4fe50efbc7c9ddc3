"""JDBC access to the relational database that stores tasks and their results.

Connection settings come from the Spark configuration: every ``spark.shoptrail.jdbc.<option>`` is passed
to Spark's JDBC source as ``<option>``. ``url`` is required; ``user`` and ``password`` are typically set too.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import INPUT_SCHEMAS, TASKS

SETTING_PREFIX = "spark.shoptrail.jdbc."
MAX_CONNECTIONS = 10
STAGING_ATTEMPTS = 3

# Reserve one connection for the Spark driver; each write task opens its own.
_WRITE_OPTIONS = {"numPartitions": str(MAX_CONNECTIONS - 1), "batchsize": "5000"}


class Database:
    """JDBC client for reading and appending to tables."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        if "url" not in options:
            raise ValueError(f"No database is configured; set {SETTING_PREFIX}url")
        self._spark = spark
        self._options = dict(options)

    @classmethod
    def from_settings(cls, spark: SparkSession, **overrides: str) -> "Database":
        """Create a client from the session's JDBC settings, applying any ``overrides``."""
        jdbc_options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        return cls(spark, jdbc_options | overrides)

    def read(self, table: str) -> DataFrame:
        """Read a table. Filters are pushed down to the database."""
        return (
            self._spark.read.format("jdbc")
            .options(**self._options, dbtable=table)
            .load()
        )

    def read_tasks(self) -> DataFrame:
        """Read the task table, mapping its columns by position."""
        return self.read(TASKS).toDF(*INPUT_SCHEMAS[TASKS].names)

    def quoted_columns(self, table: str) -> list[str]:
        """Return a table's column names, quoted for the database's SQL dialect."""
        dialect = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        return [dialect.quoteIdentifier(name) for name in self.read(table).columns]

    def comparable(self, text_column: str) -> str:
        """Return a SQL expression for comparing a text column. Derby cannot compare CLOB, which Spark uses for strings."""
        is_derby = self._options["url"].startswith("jdbc:derby:")
        return f"CAST({text_column} AS VARCHAR(32672))" if is_derby else text_column

    def count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows matching a native SQL condition. The count runs in the database without fetching the rows."""
        with self._transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {table} WHERE {condition}"
            )
            result_set.next()
            return result_set.getLong(1)

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from a DataFrame. Fails if the table already exists."""
        self._write(table, df, "errorifexists")

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically append rows to existing tables, matching columns by position.

        Executors insert into staging tables, and a single transaction then copies the rows to all targets. Writing
        directly to the targets would duplicate rows whenever an executor is lost just after its commit.
        """
        created_tables: list[str] = []
        try:
            staging_tables = {
                table: self._stage(table, df, created_tables)
                for table, df in tables.items()
            }
            with self._transaction() as statement:
                for table, staging_table in staging_tables.items():
                    statement.executeUpdate(
                        f"INSERT INTO {table} SELECT * FROM {staging_table}"
                    )
        finally:
            with self._transaction() as statement:
                for staging_table in created_tables:
                    statement.executeUpdate(f"DROP TABLE {staging_table}")

    def append_directly(self, tables: Mapping[str, DataFrame]) -> None:
        """Batch-insert rows into existing tables, matching columns by position, without creating staging tables.

        Each Spark task commits independently, so a failure can leave a partial write and a retry can insert duplicates.
        """
        for table, df in tables.items():
            self._write(table, df.toDF(*self.read(table).columns), "append")

    def _stage(self, table: str, df: DataFrame, created_tables: list[str]) -> str:
        """Write to a new staging table and return its name. Start over if a retried Spark task inserted duplicates."""
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            self.create(staging_table, df.limit(0))
            created_tables.append(staging_table)
            self._write(staging_table, df, "append")
            if self.count(staging_table) == expected_count:
                return staging_table
        raise RuntimeError(f"Could not stage exactly {expected_count} rows for {table}")

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(
            **{**_WRITE_OPTIONS, **self._options}, dbtable=table
        ).mode(mode).save()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
