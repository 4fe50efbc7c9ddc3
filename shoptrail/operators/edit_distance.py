"""An exact similarity join for texts within a Levenshtein distance of two.

Each target is split evenly into ``SEGMENTS`` segments. Two edits affect at most two segments, so a matching text
shares a *signature* with the target: a hash of the remaining segments. Signatures act as blocking keys, so only
texts that share one are compared. The number of signatures per text is fixed, regardless of its length.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    right,
    substr,
    when,
    xxhash64,
)

from shoptrail.operators.joins import join_in_tiles, lookup_join

MAX_EDITS = 2
SEGMENTS = 6

# An edit pattern holds the indices of the first and last edited segments and their length changes in code points.
_EditPattern = tuple[int, int, int, int]
_LENGTH_DELTAS = (-1, 0, 1)
_EDIT_PATTERNS: list[_EditPattern] = [
    *(
        (segment, segment, delta, 0)
        for segment in range(SEGMENTS)
        for delta in _LENGTH_DELTAS
    ),
    *(
        (*pair, *deltas)
        for pair in combinations(range(SEGMENTS), 2)
        for deltas in product(_LENGTH_DELTAS, _LENGTH_DELTAS)
    ),
]


def _with_signatures(texts: DataFrame, patterns: list[_EditPattern]) -> DataFrame:
    """Return one row per text and edit pattern, with the pattern's number of ``edits`` and its ``signature``."""
    first, last, first_delta, last_delta = (col("guess")[i] for i in range(4))
    length = col("target_length")
    text = col("text")

    def start_offset(segment: Column) -> Column:
        return floor(segment * length / SEGMENTS).cast("int")

    unedited_parts = (
        left(text, start_offset(first)),
        substr(
            text,
            start_offset(first + 1) + first_delta + 1,
            greatest(start_offset(last) - start_offset(first + 1), lit(0)),
        ),
        right(text, length - start_offset(last + 1)),
    )
    exploded_patterns = expr(
        f"explode(array({', '.join(f'array{pattern}' for pattern in patterns)}))"
    )
    return (
        texts.select(
            "*", F.length(text).alias("own_length"), exploded_patterns.alias("guess")
        )
        .withColumn("target_length", col("own_length") - first_delta - last_delta)
        .withColumn("edits", when(first == last, 1).otherwise(2))
        .withColumn("signature", xxhash64(length, first, last, *unedited_parts))
    )


def edit_distance_join(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Match each ``id`` to every other ``target_id`` whose text is within its ``max_edits`` (0, 1 or 2).

    Both inputs need a unique ``id`` and a ``text``, and are scanned more than once. ``distance`` counts code point
    insertions, deletions and substitutions.
    """
    probes = (
        _with_signatures(texts, _EDIT_PATTERNS)
        .where(col("edits") == col("max_edits"))
        .select("id", "signature")
    )
    zero_delta_patterns = [
        pattern for pattern in _EDIT_PATTERNS if pattern[2:] == (0, 0)
    ]
    index = _with_signatures(targets, zero_delta_patterns).select(
        col("id").alias("target_id"), "signature"
    )
    candidates = join_in_tiles(probes, index, "signature").where(
        col("id") != col("target_id")
    )
    pairs = lookup_join(
        candidates.select("id", "target_id").distinct(),
        texts.select("id", "text", "max_edits"),
        ["id"],
    )
    return (
        lookup_join(
            pairs,
            targets.select("id", "text").toDF("target_id", "target"),
            ["target_id"],
        )
        .withColumn("distance", levenshtein("text", "target", MAX_EDITS))
        .where(col("distance").between(0, col("max_edits")))
        .select("id", "target_id", "distance")
    )
