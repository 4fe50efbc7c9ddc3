"""Stores a tokenized corpus in ORC files that support parallel reads and document lookups during training.

A token table is a directory with two datasets:

* ``tokens``: one ORC file per *shard*, a range of document ids. Shards and their rows are sorted by ascending
  ``doc_id``. All columns are integers, which ORC run-length encodes. Each stripe can be read by a separate task
  and has a row index and a Bloom filter on ``doc_id``, so lookups skip data that cannot contain the requested ids.
* ``shards``: one row per shard, with its id range, document and token counts, and global token offset. It is
  written last, so its presence marks the table as complete.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from shoptrail.llm.batches import share, split_batches, text_or_empty
from shoptrail.llm.kernels.arrays import counts_to_bounds
from shoptrail.llm.kernels.tokenizing import Encoder

_ROW_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"

# Larger batches need fewer distinct-word lookups per byte, but use more memory.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Stripes are the unit of parallel reads, and ``index_rows`` sets the granularity of data
    skipping. If ``shards`` is unset, Spark chooses the number of partitions when it shuffles the texts.
    """

    shards: int | None = None
    stripe_bytes: int = 32 << 20
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer. Format 0.12 uses RLE v2 for integers."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def _summarise_shards(spark: SparkSession, path: str) -> DataFrame:
    """Compute shard metadata without reading the ``ids`` column. Collects one row per file to the driver."""
    id_range = F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias(
        "last_doc_id"
    )
    sizes = count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    tokens = spark.read.schema(_ROW_SCHEMA).orc(f"{path}/tokens")
    shards = tokens.groupBy("shard").agg(*id_range, *sizes).toArrow().sort_by("shard")
    shard_offsets = counts_to_bounds(shards["n_tokens"].to_numpy())[:-1]
    return spark.createDataFrame(
        shards.append_column("start", pa.array(shard_offsets)), _SHARD_SCHEMA
    )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
    special_tokens_as_text: bool = False,
) -> None:
    """Tokenize each text without truncation, append ``end_id`` and write a token table. Fails if it already exists.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. The tokenizer adds no special tokens; any that
    appear in a text are encoded as their special ids unless ``special_tokens_as_text`` is set.

    A null or empty text produces only ``end_id``. Rows are not deduplicated. Rows with the same id are ordered by a
    hash of their text, and null ids sort last. Empty input produces an empty table.
    """
    spark = docs.sparkSession
    encoder = share(
        spark,
        Encoder(
            Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id,
            special_tokens_as_text,
        ),
    )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker may still hold Arrow buffers from earlier jobs.
        pa.default_memory_pool().release_unused()
        token_offset = 0
        for batch in split_batches(batches, batch_bytes=_BATCH_BYTES):
            ids = encoder.value.encode(batch["text"])
            bounds = token_offset + ids.offsets.to_numpy().astype("int64")
            token_offset = bounds[-1]
            span_columns = {"offset": bounds[:-1], "n_tokens": bounds[1:] - bounds[:-1]}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    **span_columns,
                    "ids": ids,
                }
            )

    # The hash breaks ties, spreads duplicate ids across shards and keeps texts out of the range partitioner's sample.
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    partitioned = texts.repartitionByRange(
        *([layout.shards] if layout.shards else []), *sort_keys
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    sorted_texts.mapInArrow(encode_shard, _ROW_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")
    encoder.destroy()
    _summarise_shards(spark, path).coalesce(1).write.orc(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table's shard metadata, one row per file."""
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC scan, which prunes using statistics, row indexes and Bloom filters.
    """
    shard_offsets = broadcast(read_shards(spark, path).select("shard", "start"))
    tokens = (
        spark.read.schema(_ROW_SCHEMA)
        .orc(f"{path}/tokens")
        .join(shard_offsets, "shard")
    )
    return tokens.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an array of ids, serialized as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy()
        bounds = id_lists.offsets.to_pylist()
        spans = zip(bounds, bounds[1:], strict=False)
        return pa.array(
            [zlib.crc32(values[start:end].astype("<u4")) for start, end in spans],
            pa.int64(),
        )

    return crc32(ids)
