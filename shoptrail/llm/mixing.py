"""Mix sources to target weights by systematic sampling.

Within each source, documents are assigned consecutive intervals whose lengths are their expected copy counts. The
intervals are shifted by a single random offset, and a document is sampled once for every integer in its interval.
Each document therefore gets its expected count rounded up or down, without bias. Because documents are sorted by
size, a source's sampled word count also differs from its target by no more than its largest document.

Only ids and sizes are shuffled, and the prefix sum for a large source is distributed over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import content_key, pick_canonical_row, join_decisions
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import rank_all
from shoptrail.operators.skew import shuffle_partitions
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

# Sum expected copy counts in fixed point so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24

# Replicate each row in blocks of this size so that the work can be spread across tasks.
_BLOCK_ROWS = 10_000


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    ranked = rank_all(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "place"
    )
    weight = lit([float(weight) for weight in weights])[
        (col("place") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def _with_null_safe_source_key(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in a struct named ``group`` to use as a null-safe join key."""
    return df.withColumn("group", struct("source")).drop("source")


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    size = col("source_size")
    weight = col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = size * max_copies <= weight * level
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return sources.withColumn(
                "target", least(weight * level, size * max_copies)
            )
        level = max(
            level, (total_size * fraction - capped_size * max_copies) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_prefix_sums(df: DataFrame, materialize_temp: MaterializeFn) -> DataFrame:
    """Add ``reached``, the inclusive prefix sum of ``expected`` within each source.

    Rows are range-partitioned evenly, and each partition's running sum is offset by the total of those before it.
    """
    sort_keys = ["size", xxhash64("doc_id", "content_key"), "doc_id", "content_key"]
    partitioned = materialize_temp(
        df.repartitionByRange("group", *sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy("group", "range").agg(F.sum("expected").alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy("group").orderBy("range")
    ) - col("total")
    offsets = totals.select("group", "range", preceding_total.alias("before"))
    window = (
        Window.partitionBy("group", "range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("before") + F.sum("expected").over(window)
    return partitioned.join(offsets, ["group", "range"]).withColumn(
        "reached", prefix_sum
    )


def _sample_systematically(
    docs: DataFrame, weights: DataFrame, fraction: float, max_copies: int, seed: int
) -> DataFrame:
    """Materialize the sampling intervals of the distinct rows. Each row represents ``n_rows`` duplicates with
    consecutive intervals of length ``rate``, beginning at ``start``.
    """
    if fraction < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id",
        "source",
        content_key(docs, "source").alias("content_key"),
        word_count.alias("size"),
    )
    weight = F.sum(greatest(col("weight").cast("double"), lit(0.0))).alias("weight")
    with scratch_tables(docs.sparkSession) as materialize_temp:
        distinct_docs = materialize_temp(
            _with_null_safe_source_key(
                doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
            )
        )
        source_sizes = distinct_docs.groupBy("group").agg(
            F.sum(col("size") * col("n_rows")).alias("source_size")
        )
        weighted = source_sizes.join(
            _with_null_safe_source_key(weights.groupBy("source").agg(weight)),
            "group",
            "left",
        )
        targets = _with_targets(
            materialize_temp(weighted.fillna({"weight": 0.0})), fraction, max_copies
        )

        rate = when(
            col("size") > 0,
            F.round(col("target") / col("source_size") * _FIXED_POINT_SCALE),
        ).otherwise(0)
        with_rates = lookup_join(distinct_docs, targets, ["group"]).withColumn(
            "rate", rate.cast("long")
        )
        intervals = _with_prefix_sums(
            with_rates.withColumn("expected", col("rate") * col("n_rows")),
            materialize_temp,
        )
        start = (
            col("reached")
            - col("expected")
            + pmod(xxhash64(lit(seed), "group"), lit(_FIXED_POINT_SCALE))
        )
        output_cols = (
            "doc_id",
            "content_key",
            "n_rows",
            "group.source",
            "size",
            "source_size",
            "target",
            "rate",
        )
        return materialize(
            intervals.select(*output_cols, (start % _FIXED_POINT_SCALE).alias("start"))
        )


def _cumulative_copies(n_rows: Column) -> Column:
    """Count the copies sampled from a row's first ``n_rows`` duplicates, i.e. the integers in their intervals."""
    return call_function(
        "div", col("start") + n_rows * col("rate"), lit(_FIXED_POINT_SCALE)
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times (must be at least 1), adding a zero-based ``repeat`` index."""
    first = col("first_repeat")
    last = col(count_col) - 1
    blocks = df.withColumn(
        "first_repeat", explode(sequence(lit(0), last, lit(_BLOCK_ROWS)))
    )
    repartitioned = blocks.repartition(shuffle_partitions(df))
    return repartitioned.withColumn(
        "repeat", explode(sequence(first, least(first + _BLOCK_ROWS - 1, last)))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample. ``weights`` has ``source`` and ``weight`` columns.

    A budget of ``fraction`` of all words is allocated to the sources by weight. Each is capped at ``max_copies`` times
    its size, and the excess is redistributed to the others by weight. Returns each row's ``doc_id``, ``size`` in words,
    ``source_size``, source ``target``, sampled word count (``taken``), ``copies`` and ``source``.

    Null and empty texts have size 0 and are never sampled. Null sources and ids are treated as ordinary values.
    A source without a positive weight is not sampled, and multiple weights for one source are summed. Duplicate rows
    are sampled consecutively, like any other rows. Ties in size are broken by a hash, so the result depends on the
    seed but not on row order or partitioning. Empty input returns an empty result.
    """
    copies = _cumulative_copies(col("repeat") + 1) - _cumulative_copies(col("repeat"))
    intervals = _sample_systematically(docs, weights, fraction, max_copies, seed)
    plan = _replicate_rows(intervals, "n_rows").withColumn("copies", copies.cast("int"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, as many times as :func:`plan_mix` specifies.

    Rows with the same id, text and source split their copies evenly. The remainder goes to the row whose other
    columns sort first.
    """
    total_copies = _cumulative_copies(col("n_rows"))
    n_rows = col("n_rows")
    intervals = _sample_systematically(docs, weights, fraction, max_copies, seed)
    base_counts, remainder_counts = (
        intervals.select("doc_id", "content_key", copies.alias("copies")).where(
            col("copies") > 0
        )
        for copies in (
            call_function("div", total_copies, n_rows),
            total_copies % n_rows,
        )
    )

    def join_docs(copy_counts: DataFrame) -> DataFrame:
        return join_decisions(docs, copy_counts, "inner", "source").select(
            struct(docs["*"]).alias("row"), copy_counts["copies"]
        )

    mixed = (
        join_docs(base_counts)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
    if remainder_counts.isEmpty():
        return mixed
    duplicate_groups = join_docs(remainder_counts).groupBy(
        "row.doc_id", "row.text", "row.source", "copies"
    )
    return mixed.union(
        _replicate_rows(
            duplicate_groups.agg(pick_canonical_row(col("row")).alias("row")), "copies"
        ).select("row.*")
    )
