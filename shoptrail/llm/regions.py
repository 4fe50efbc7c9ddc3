"""Groups a document's seed matches into regions, and fetches the excerpts to align each region against.

Nearby matches with the same source document (``holder``) form a *cluster*, and nearby clusters form a *region*.
Words are shuffled as four-byte hashes in fixed-size chunks, so the cost of a request depends on the requested range
rather than on the document's length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    substring,
    when,
    zeroifnull,
)

from shoptrail.functions.logic import any_of
from shoptrail.llm.batches import apply_text_kernel
from shoptrail.llm.corpus import content_key
from shoptrail.llm.kernels.arrays import counts_to_bounds, lists, pack, concat_ranges
from shoptrail.llm.kernels.seeds import FEWEST_WORDS, MOST_WORDS, SEED_WINDOW
from shoptrail.llm.kernels.words import split_words
from shoptrail.operators.joins import fits_broadcast, lookup_join
from shoptrail.storage.scratch import MaterializeFn

REGION_KEYS = ("number", "region")

_CHUNK_WORDS = 256


def _is_self_match() -> Column:
    return col("holder") == col("number")


def with_seeded_spans(matches: DataFrame, passage_words: int) -> DataFrame:
    """Duplicate the matches whose strides together cover half a passage's length, with the document as its own holder.

    Such a *seeded span* may be a passage even though its seeds have different sources. An exact repeat always is one.
    """
    position = col("position")
    window = Window.partitionBy("number").orderBy("position")
    min_coverage = min(
        passage_words // 2, passage_words - MOST_WORDS - 2 * SEED_WINDOW + 3
    )
    # Subtract two running sums: Spark recomputes a sliding frame for each row, but updates a growing one incrementally.
    sum_before, sum_through = (
        F.sum("stride").over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (-1, passage_words - 1)
    )
    span_start = when(sum_through - zeroifnull(sum_before) >= min_coverage, position)
    in_span = (
        position - F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
        < passage_words
    )
    marked = matches.withColumn("opens", span_start).withColumn(
        "own", when(in_span, col("number"))
    )
    return marked.select(
        "number", position, "held_at", explode(array("holder", "own")).alias("holder")
    ).dropna()


def cluster_matches(
    matches: DataFrame,
    seed_words: int,
    margin: int,
    max_shift: int,
    *extra_aggs: Column
) -> DataFrame:
    """Cluster each document's matches by ``holder``. A cluster has ``n_seeds`` matches from position ``first`` to
    ``last``, and needs the words ``start`` to ``end`` from that holder.

    A cluster is ``confirmed`` if two of its seeds are the same distance apart in both documents, to within
    ``max_shift`` words, which rarely happens by chance. A seeded span is always confirmed.
    """
    position = col("position")
    window = Window.partitionBy("number", "holder").orderBy("position", "held_at")
    diagonal = position - col("held_at")
    is_near = position - F.lag(position).over(window) <= when(
        _is_self_match(), margin // 2
    ).otherwise(2 * margin + seed_words)
    is_confirmed = any_of(
        (position - F.lag(position, lag).over(window)).between(FEWEST_WORDS, 2 * margin)
        & (F.abs(diagonal - F.lag(diagonal, lag).over(window)) <= max_shift)
        for lag in range(1, FEWEST_WORDS + 1)
    )
    # Only a seed's first position in its source is known, so the source range may extend further if the seed recurs.
    source_last = greatest(
        F.max("held_at"), F.min("held_at") + F.max(position) - F.min(position)
    )
    return (
        matches.withColumns(
            {
                "opens": when(is_near, None).otherwise(position),
                "confirms": _is_self_match() | is_confirmed,
            }
        )
        .withColumn(
            "first",
            F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("number", "holder", "first")
        .agg(
            F.count("*").alias("n_seeds"),
            bool_or("confirms").alias("confirmed"),
            F.max(position).alias("last"),
            greatest(F.min("held_at") - margin, lit(0)).alias("start"),
            (source_last + seed_words + margin).alias("end"),
            *extra_aggs,
        )
    )


def _build_excerpt_requests(
    clusters: DataFrame, seed_words: int, margin: int
) -> DataFrame:
    """Return the word ranges each region needs from each source, and from its own document with its seeded ``spans``."""
    first = col("first")
    window = Window.partitionBy("number").orderBy("first")
    is_near = (
        first - F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        <= 2 * margin + seed_words
    )
    with_region_starts = clusters.withColumn(
        "region", when(is_near, None).otherwise(first)
    )
    regions = with_region_starts.withColumn("region", F.max("region").over(window))
    self_requests = regions.groupBy(*REGION_KEYS).agg(
        col("number").alias("holder"),
        greatest(F.min(first) - margin, lit(0)).alias("start"),
        (F.max("last") + seed_words + margin).alias("end"),
        collect_list(when(_is_self_match(), array(first, "last"))).alias("spans"),
    )
    return regions.where(~_is_self_match()).unionByName(
        self_requests, allowMissingColumns=True
    )


def _chunk_word_hashes(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    chunk_counts = -(-words.counts() // _CHUNK_WORDS)
    starts = np.repeat(words.bounds[:-1], chunk_counts) + _CHUNK_WORDS * concat_ranges(
        0, chunk_counts
    )
    return lists(
        pack(words.hashes().astype("<u4"), np.append(starts, words.bounds[-1])),
        counts_to_bounds(chunk_counts),
    )


def fetch_excerpts(
    clusters: DataFrame,
    texts: DataFrame,
    seed_words: int,
    margin: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Fetch the excerpts for all regions. Each request yields one or more rows with a chunk of its ``words`` and the
    ``doc_id`` and ``content_key`` of its holder.

    A region's rows are contiguous within one partition: its own words first, then its sources by descending seed count.
    """
    requests = materialize(
        _build_excerpt_requests(
            materialize(clusters.drop("confirmed")), seed_words, margin
        )
    )
    requested_ids = materialize(requests.select("holder").distinct())
    source_docs = texts.withColumnRenamed("number", "holder")
    # Prefilter by broadcast only: a shuffle join on the texts would move more bytes than the chunks of all texts.
    if fits_broadcast(requested_ids):
        source_docs = source_docs.join(broadcast(requested_ids), "holder", "left_semi")
    exploded_chunks = posexplode(
        apply_text_kernel(_chunk_word_hashes, "array<binary>")
    ).alias("chunk", "words")
    chunks = source_docs.select(
        "holder", "doc_id", content_key(source_docs).alias("content_key"), "text"
    )
    chunks = chunks.select("holder", "doc_id", "content_key", exploded_chunks)

    first_chunk, last_chunk = (
        floor(position / _CHUNK_WORDS).cast("int")
        for position in (col("start"), col("end") - 1)
    )
    chunk_requests = requests.withColumn(
        "chunk", explode(sequence(first_chunk, last_chunk))
    )
    offset = col("chunk") * _CHUNK_WORDS
    start = greatest(col("start"), offset)
    count = least(col("end") - start, lit(_CHUNK_WORDS))
    return (
        lookup_join(chunk_requests, chunks, ["holder", "chunk"])
        .withColumn("words", substring("words", 4 * (start - offset) + 1, 4 * count))
        .repartition(*REGION_KEYS)
        .sortWithinPartitions(
            *REGION_KEYS, ~_is_self_match(), desc("n_seeds"), "holder", "first", "chunk"
        )
    )
