"""Read corpus tables and join narrow per-document decision tables back to the full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, min_by, to_json, xxhash64

# Broadcast threshold in rows. A decision row has three or four numeric columns, so the hash table stays under 100 MB.
BROADCAST_DECISIONS = 1_000_000


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{source}/documents.parquet")


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``benchmark`` table: the ``item_id`` and ``text`` of each model evaluation item."""
    return spark.read.parquet(f"{source}/benchmark.parquet")


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``labels`` table: ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{source}/labels.parquet")


def content_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Hash ``text`` and any extra columns to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(*(docs[name] for name in ("text", *extra_cols)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized, narrow table and add a broadcast hint if it is small, to avoid shuffling document text.
    Otherwise a join shuffles both sides. The join result is the same either way.
    """
    return broadcast(df) if df.count() <= BROADCAST_DECISIONS else df


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join documents to a materialized, narrow decision table on ``doc_id`` (null-safe) and ``content_key``."""
    join_cond = docs["doc_id"].eqNullSafe(decisions["doc_id"]) & (
        content_key(docs, *extra_cols) == decisions["content_key"]
    )
    return docs.join(broadcast_if_small(decisions), join_cond, how)


def pick_canonical_row(row: Column) -> Column:
    """Aggregate row structs with the same text, picking the one whose other columns sort first as JSON."""
    return min_by(row, to_json(row.dropFields("text")))
