"""Finds near-duplicate sets using MinHash and locality-sensitive hashing (LSH).

Sets are stored as one row per item throughout, so even a crawler's very large set is never collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptrail.operators.joins import join_in_tiles, lookup_join
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

# Two sets with similarity s collide in some band with a probability of about 1 - (1 - s**4)**24: 99.8% at s = 0.7.
BANDS = 24
BINS_PER_BAND = 4


def _fingerprints(items: DataFrame, min_size: int) -> DataFrame:
    """Compute each owner's set ``size`` and a 128-bit ``fingerprint`` shared by identical sets."""
    hash_halves = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    ]
    sets = items.groupBy("owner").agg(
        count("*").alias("size"), struct(*hash_halves).alias("fingerprint")
    )
    return sets.where(col("size") >= min_size)


def _lsh_candidate_pairs(items: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Return the pairs of sets ``a < b`` whose signatures match in at least one full band.

    Each band hashes the items into bins and takes the minimum hash per bin (Li et al., 2012). The minima therefore
    come from different items, so a single very common item cannot put most sets in the same bucket.
    """
    hashes = {f"hash_{band}": xxhash64(lit(band), "item") for band in range(BANDS)}

    def hash_band(name: str) -> Column:
        minima = (
            f"min({name}) FILTER (WHERE pmod({name}, {BINS_PER_BAND}) = {bin_})"
            for bin_ in range(BINS_PER_BAND)
        )
        return xxhash64(*map(expr, minima))

    signatures = (
        items.withColumns(hashes)
        .groupBy("set")
        .agg(array(*map(hash_band, hashes)).alias("buckets"))
    )
    buckets = materialize_fn(signatures.select("set", explode("buckets")))
    pairs = join_in_tiles(
        buckets.toDF("a", "bucket"), buckets.toDF("b", "bucket"), "bucket"
    )
    return pairs.where(col("a") < col("b")).select("a", "b").distinct()


def _compute_overlap(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the exact intersection size (``shared``) and union size (``either``) of each pair."""
    return (
        join_in_tiles(
            pairs,
            items.select(col("set").alias("a"), col("size").alias("size_a"), "item"),
            "a",
        )
        .join(items.withColumnRenamed("set", "b"), ["b", "item"])
        .groupBy("a", "b", (col("size_a") + col("size")).alias("sizes"))
        .agg(count("*").alias("shared"))
        .select("a", "b", "shared", (col("sizes") - col("shared")).alias("either"))
    )


def similar_sets(items: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return the pairs ``owner_a < owner_b`` whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``items`` has the columns ``owner`` and ``item``. Reported similarities are exact, and false negatives are rare
    at a threshold of 0.7 or higher. Identical sets are deduplicated before candidate search and scoring.
    """
    with scratch_tables(items.sparkSession) as materialize_fn:
        items = materialize_fn(items.distinct())
        owners = materialize_fn(_fingerprints(items, min_size))
        sets = owners.groupBy("fingerprint").agg(
            F.min("owner").alias("set"), F.max("size").alias("size")
        )
        distinct_items = materialize_fn(
            lookup_join(items.toDF("set", "item"), sets.drop("fingerprint"), ["set"])
        )

        self_pairs = sets.select("set", "set", "size", "size")
        pairs = materialize(
            _compute_overlap(
                _lsh_candidate_pairs(distinct_items, materialize_fn), distinct_items
            )
            .union(self_pairs)
            .withColumn("similarity", col("shared") / col("either"))
            .where(col("similarity") >= threshold)
        )
        members = materialize(
            lookup_join(owners.drop("size"), sets, ["fingerprint"]).select(
                "set", "owner"
            )
        )
    for side in ("a", "b"):
        pairs = join_in_tiles(pairs, members.toDF(side, f"member_{side}"), side)
    return pairs.where(
        (col("a") != col("b")) | (col("member_a") < col("member_b"))
    ).select(
        least("member_a", "member_b").alias("owner_a"),
        greatest("member_a", "member_b").alias("owner_b"),
        "shared",
        "similarity",
    )
