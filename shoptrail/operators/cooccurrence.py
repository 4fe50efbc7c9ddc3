"""Exact top-k item co-occurrence counts, computed the same way for baskets of any size.

Items that appear in exactly the same baskets form an equivalence class, identified by a fingerprint of those baskets.
They have the same counts, so only one representative per class is counted. Ties go to the lower id, so only the lowest
few ids in a class can rank as partners. Pairs come from a tiled self-join on the basket, which spreads large baskets
across tasks, and are partially aggregated within each task. The cost per basket is quadratic in its number of classes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, desc, lit, struct, xxhash64

from shoptrail.operators.joins import join_in_tiles, lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.scratch import materialize, scratch_tables

MIN_COOCCURRENCES = 2


def _top_pairs(pairs: DataFrame, group_key: str, k: int) -> DataFrame:
    return top_per_group(pairs, [group_key], [desc("together"), "partner"], k, "rank")


def top_cooccurring_items(items: DataFrame, k: int, tile_rows: int = 1000) -> DataFrame:
    """Return the top ``k`` ``partner`` items per ``item`` by shared basket count (``together``, at least two).

    ``items`` must contain distinct ``basket`` and ``item`` pairs. The output ``rank`` ranges from 1 to ``k``.
    """
    fingerprint = struct(
        *(
            bit_xor(xxhash64(lit(half), "basket")).alias(half)
            for half in ("high", "low")
        )
    )
    with scratch_tables(items.sparkSession) as checkpoint:
        item_fingerprints = checkpoint(
            items.groupBy("item").agg(fingerprint.alias("baskets"))
        )
        # Keep k + 1 rows until self-pairs are removed, because each item co-occurs with itself.
        lowest_ids = top_per_group(
            item_fingerprints, ["baskets"], ["item"], k + 1, "rank"
        )
        candidates = checkpoint(lookup_join(items, lowest_ids, ["item"]))
        representatives = candidates.where(col("rank") == 1).select(
            "basket", "baskets.*"
        )
        counts = (
            join_in_tiles(
                representatives,
                candidates.select("basket", col("item").alias("partner")),
                "basket",
                tile_rows,
            )
            .groupBy("high", "low", "partner")
            .agg(count("*").alias("together"))
            .where(col("together") >= MIN_COOCCURRENCES)
            .select(struct("high", "low").alias("baskets"), "partner", "together")
        )
        pairs = lookup_join(
            item_fingerprints, _top_pairs(counts, "baskets", k + 1), ["baskets"]
        ).drop("baskets")
        return materialize(
            _top_pairs(pairs.where(col("item") != col("partner")), "item", k)
        )
