"""Compares DataFrames with expected rows and with the library's SQL definitions."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.definitions import sql_definition
from shoptrail.schemas import INPUT_SCHEMAS


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    non_float_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        records, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _run_duckdb_query(source: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def sql(source: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the input tables and return the sorted rows."""
    return _to_sorted_tuples(_run_duckdb_query(source, statement))


def get_reference_rows(source: str, name: str) -> list[tuple]:
    """Run one of the library's SQL definitions and return the sorted rows."""
    return sql(source, sql_definition(name))


def assert_matches_definition(
    result: DataFrame | pa.Table, source: str, name: str
) -> None:
    """Assert that column names, column types and rows match the named SQL definition."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = _run_duckdb_query(source, sql_definition(name))
    assert _schema_string(actual) == _schema_string(expected)
    assert _to_sorted_tuples(actual) == [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in _to_sorted_tuples(expected)
    ]


def list_data_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so an unchanged set means nothing was written."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
