"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.functions.logic import all_of

# Row limit for broadcasting a narrow table, which keeps its hash table to about 100 MB at most.
BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(lookup, keys, how)``, where ``lookup`` has few rows per key and ``rows`` may be skewed.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Splitting only applies if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Those conditions tend to fail where they matter most: the lookup
    is usually an aggregate on the join key, and another such aggregate often follows. Adding a hash of the keys
    to the join condition prevents Spark from reusing a partitioning across the join, and speeds up sorting.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hashes_match = xxhash64(*keys) == xxhash64(*key_aliases.values())
    keys_match = all_of(col(key) == col(alias) for key, alias in key_aliases.items())
    # Cast the lookup keys, since equal numbers of different types can hash differently.
    aligned = lookup.withColumns(
        {key_aliases[key]: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    return rows.join(aligned.drop(*keys), hashes_match & keys_match, how).drop(
        *key_aliases.values()
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Perform a salted inner join on a many-to-many key.

    Such keys produce large output from small input, which AQE cannot anticipate. The right rows of each key are
    salted into tiles of about ``tile_rows``, and the left rows are replicated so that tiles are joined in parallel.
    """
    tile_counts = right.groupBy(key).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    all_salts = explode(sequence(lit(0), col("_tiles") - 1))
    row_salt = pmod(xxhash64(*right.columns), "_tiles")
    return (
        lookup_join(left, tile_counts, [key])
        .withColumn("_tile", all_salts)
        .join(
            lookup_join(right, tile_counts, [key]).withColumn("_tile", row_salt),
            [key, "_tile"],
        )
        .drop("_tile", "_tiles")
    )
