"""Recommend alternative products from click transitions.

Most products are clicked only once or twice, so their own transitions yield few alternatives, and their nearest
neighbours in embedding space are just as rarely clicked. The score therefore sums three signals, all measured in
transitions: the product's own, those of its nearest neighbours (*lookalikes*), and those of its category.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.functions.actions import action_time
from shoptrail.functions.clock import start_of_day
from shoptrail.functions.logic import sums
from shoptrail.operators.graphs.parts import graph_parts
from shoptrail.operators.graphs.vectors import nearest_neighbours, node_embeddings
from shoptrail.operators.graphs.walks import with_normalized_weights
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.mentions import primary_categories
from shoptrail.operators.paths import to_undirected_edges, product_transitions
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.task_size import limit_task_size
from shoptrail.session import changed_settings
from shoptrail.sources.tables import read_log
from shoptrail.storage.files import overwrite_table
from shoptrail.storage.scratch import materialize, resolve_output_folder, scratch_tables

# Pseudo-counts for each lookalike and for the category, in units of a product's own transitions.
LOOKALIKE_MOVES = 1
CATEGORY_MOVES = 20

# Weights are summed as fixed-point integers, so that totals and ties do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20

# Products with more edges than this are salted to spread their aggregation over several tasks.
SLICE_EDGES = 1_000_000

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def _top_edges(edges: DataFrame, size: int, *extra_keys: str) -> DataFrame:
    return top_per_group(
        edges, ["source", *extra_keys], [desc("weight"), "target"], size, "rank"
    )


def _impute_transitions(
    recipients: DataFrame, donors: DataFrame, totals: DataFrame, count: int, size: int
) -> DataFrame:
    """Distribute ``count`` transitions from each recipient over its ``source``'s top targets, by edge weight."""
    shares = lookup_join(
        recipients,
        with_normalized_weights(_top_edges(donors, size + 1), totals),
        ["source"],
    )
    return shares.select(
        "borrower", "target", ceil(col("share") * count * _FIXED_POINT_SCALE)
    )


def _top_summed_edges(edges: DataFrame, size: int, *extra_keys: str) -> DataFrame:
    """Sum the weights per pair and return the top edges, using one shuffle for both aggregation and ranking."""
    by_pair = edges.repartition("source", *extra_keys).groupBy(
        "source", "target", *extra_keys
    )
    return _top_edges(
        by_pair.agg((F.sum("weight") / _FIXED_POINT_SCALE).alias("weight")),
        size,
        *extra_keys,
    )


def rank_alternatives(
    edges: DataFrame, lookalikes: DataFrame, categories: DataFrame, size: int
) -> DataFrame:
    """Return each ``source``'s top targets with their combined ``weight`` and ``rank``. Ties go to the lower id."""
    totals = edges.groupBy(col("source").alias("product_id")).agg(
        *sums("weight"), F.count("*").alias("edges")
    )
    products = materialize(totals.join(categories, "product_id", "left"))
    lookalike_pairs = lookalikes.select("source", "target").toDF("borrower", "source")
    edges_with_loops = edges.union(products.select("product_id", "product_id", lit(1)))
    totals_with_loops = products.select("product_id", col("weight") + 1).toDF(
        "source", "weight"
    )
    category_edges = products.select("category_id", "product_id", "weight").toDF(
        *edges.columns
    )
    product_categories = category_edges.select(
        col("target").alias("borrower"), "source"
    )
    candidates = (
        edges.withColumn("weight", col("weight") * _FIXED_POINT_SCALE)
        .union(
            _impute_transitions(
                lookalike_pairs,
                edges_with_loops,
                totals_with_loops,
                LOOKALIKE_MOVES,
                size,
            )
        )
        .union(
            _impute_transitions(
                product_categories, category_edges, category_edges, CATEGORY_MOVES, size
            )
        )
        .where(col("source") != col("target"))
    )
    hubs = products.where(col("edges") > SLICE_EDGES).select(
        col("product_id").alias("source"), "edges"
    )
    if hubs.isEmpty():
        return _top_summed_edges(candidates, size)
    salt = pmod(xxhash64("target"), ceil(col("edges") / SLICE_EDGES)).alias("slice")
    salted = candidates.join(broadcast(hubs), "source", "left").select(
        *edges.columns, salt
    )
    return _top_edges(
        _top_summed_edges(salted, size, "slice").select(edges.columns), size
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return least(aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(1.0))


def hit_rates(holdout: DataFrame, **rankings: DataFrame) -> DataFrame:
    """Evaluate each named ranking against held-out transitions.

    ``moves`` counts the transitions from products that the ranking covers, and ``hit_share`` is the fraction of them
    that went to a recommended product.
    """
    tagged = (
        df.select(lit(name).alias("list"), "source", "target")
        for name, df in rankings.items()
    )
    by_source = (
        reduce(DataFrame.union, tagged)
        .groupBy("list", "source")
        .agg(collect_list("target").alias("targets"))
    )
    hits = F.sum(
        when(array_contains("targets", col("target")), col("weight")).otherwise(0)
    )
    by_ranking = lookup_join(holdout, by_source, ["source"]).groupBy("list")
    return by_ranking.agg(
        F.sum("weight").alias("moves"), (hits / F.sum("weight")).alias("hit_share")
    )


def similar_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    size: int = 5,
    cutoff: date | None = None,
) -> DataFrame:
    """Train and write product embeddings from click sequences, and return each product's top alternatives.

    ``score`` is an alternative's combined weight, in transitions, and ``similarity`` is the cosine similarity of the
    two embeddings. Nearest neighbours are written to ``product_lookalike``. A product that was never clicked directly
    before or after another has no training data, and therefore no alternatives.

    With a ``cutoff``, only earlier clicks are used for training. Hit rates on the held-out transitions are then written
    to ``alternative_hit_share`` for the alternatives, the lookalikes and a baseline of most frequent adjacent clicks.
    """
    log = read_log(spark, source)
    folder = resolve_output_folder(spark, output)
    train = log if cutoff is None else log.where(action_time() < start_of_day(cutoff))

    def write_vectors(vectors: DataFrame) -> DataFrame:
        return overwrite_table(
            vectors.toDF("product_id", "vector"), f"{folder}/product_vector"
        ).toDF(*vectors.columns)

    # Spark's default codec compresses tables of ids and floats poorly.
    codec_override = changed_settings(
        spark, {_CODEC_SETTING: spark.conf.get(_CODEC_SETTING, None) or "zstd"}
    )
    with limit_task_size(log), codec_override, scratch_tables(spark) as checkpoint:
        edges = checkpoint(to_undirected_edges(product_transitions(train)))
        categories = checkpoint(primary_categories(train))
        vectors = node_embeddings(
            edges, categories.toDF("node", "label"), store=write_vectors
        )
        lookalikes = nearest_neighbours(vectors, size)
        lookalike_table = lookalikes.toDF(
            "product_id", "lookalike_id", "similarity", "rank"
        )
        overwrite_table(lookalike_table, f"{folder}/product_lookalike")

        ranked = checkpoint(rank_alternatives(edges, lookalikes, categories, size))
        if cutoff is not None:
            holdout = product_transitions(
                log.where(action_time() >= start_of_day(cutoff))
            )
            baseline = _top_edges(edges, size)
            metrics = hit_rates(
                holdout,
                alternatives=ranked,
                clicked_beside=baseline,
                lookalikes=lookalikes,
            )
            overwrite_table(metrics, f"{folder}/alternative_hit_share")
        with graph_parts(ranked) as partitions:
            ranked = partitions.with_ends(ranked, vectors, "vector")
            scored = ranked.select(
                "source",
                "rank",
                "target",
                _cosine_similarity("source_vector", "target_vector"),
                "weight",
            )
            columns = (
                "product_id",
                "similar_rank",
                "similar_product_id",
                "similarity",
                "score",
            )
            return materialize(scored.toDF(*columns))
