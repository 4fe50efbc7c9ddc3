"""Recommend products to show after a click.

The model consists of three candidate score tables: per clicked product, per category and overall. Product-level
scores dominate for frequently clicked products, while cold-start products fall back to their category. All three
are trained with aggregations and applied with joins, so they scale to any number of products.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.clock import start_of_day, add_seconds
from shoptrail.functions.logic import sums
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.paths import to_undirected_edges
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit
from shoptrail.operators.task_size import limit_task_size
from shoptrail.plans.models import DEFAULT_CUTOFF
from shoptrail.sources.tables import read_log
from shoptrail.storage.files import overwrite_table
from shoptrail.storage.scratch import materialize, resolve_output_folder, scratch_tables

# Votes are integers, so totals and ties do not depend on summation order.
VOTES_PER_MOVE = 1_000_000

# Strength of the category prior: the combined weight of a category's candidates, in observed transitions.
CATEGORY_MOVES = 20


class NextProductModel(NamedTuple):
    """Tables of ``votes`` per ``candidate``. Votes in ``overall`` are negative, so its candidates are only fallbacks."""

    by_product: DataFrame
    by_category: DataFrame
    overall: DataFrame


def _clicks_with_successors(log: DataFrame, lane: SkewBranch) -> DataFrame:
    """Deduplicate clicks and add the session's next click on a different product, ordered by time and then product."""
    keys = (
        "session_id",
        col("time").alias("click_time"),
        col("click_product_id").alias("product_id"),
    )
    clicks = (
        timed_actions(log)
        .groupBy(*keys)
        .agg(F.min("click_category_id").alias("category_id"))
    )
    backwards = lane.timeline(["session_id"], "click_time", "product_id").backwards()
    next_if_changed = when(
        col("successor.product_id") != col("product_id"), col("successor")
    )
    return backwards.fill(
        backwards.previous(clicks, "successor").withColumn(
            "successor", next_if_changed
        ),
        "successor",
    )


def _build_examples(clicks: DataFrame, lane: SkewBranch) -> DataFrame:
    """Add ``next_product_id``, the first different product clicked in a later second, and drop clicks without one."""
    first_click = F.min(
        struct(
            col("product_id").alias("first"), col("successor.product_id").alias("then")
        )
    )
    first_per_second = clicks.groupBy(
        "session_id", col("click_time").alias("second")
    ).agg(first_click.alias("opening"))
    with_join_key = clicks.withColumn("earliest", add_seconds(col("click_time"), 1))
    next_product = coalesce(
        nullif("opening.first", "product_id"), "opening.then"
    ).alias("next_product_id")
    joined = lane.asof_join(
        with_join_key, first_per_second, "earliest", "second", forward=True
    )
    return joined.select(*clicks.drop("successor").columns, next_product).where(
        isnotnull("next_product_id")
    )


def fit_next_product_model(
    clicks: DataFrame, cutoff: date, size: int
) -> NextProductModel:
    """Fit the model from click and transition counts before the cutoff. Transitions count in both directions.

    A category's candidates are the products clicked in it or immediately after it. The category and overall tables
    keep the top ``size + 1`` candidates, because the clicked product is excluded from its own recommendations.
    """
    successor = when(
        col("successor.click_time") < start_of_day(cutoff), col("successor.product_id")
    )
    train_df = clicks.where(col("click_time") < start_of_day(cutoff)).withColumn(
        "target", successor
    )
    transitions = train_df.select(
        col("product_id").alias("source"), "target", lit(VOTES_PER_MOVE).alias("weight")
    ).dropna()

    candidates = train_df.select(
        "category_id", explode(array("product_id", "target")).alias("candidate")
    ).dropna()
    counts = candidates.groupBy("category_id", "candidate").count()
    order_by = [desc("count"), "candidate"]
    totals = counts.groupBy("category_id").agg(F.sum("count").alias("total"))
    top_by_category = lookup_join(
        top_per_group(counts, ["category_id"], order_by, size + 1, "rank"),
        totals,
        ["category_id"],
    )
    votes = ceil(
        col("count") / (col("total") + CATEGORY_MOVES) * CATEGORY_MOVES * VOTES_PER_MOVE
    ).alias("votes")
    popularity = train_df.groupBy(col("product_id").alias("candidate")).count()
    top_overall = top_per_group(popularity, [], order_by, size + 1, "rank")
    return NextProductModel(
        to_undirected_edges(transitions).toDF("product_id", "candidate", "votes"),
        top_by_category.select("category_id", "candidate", votes),
        top_overall.select("candidate", (-col("rank")).cast("long").alias("votes")),
    )


def with_predictions(
    clicks: DataFrame, model: NextProductModel, size: int
) -> DataFrame:
    """Add ranked ``predicted_product_ids``, breaking ties by lowest ID. Each product-category pair is scored once."""
    context = struct("product_id", "category_id").alias("context")
    contexts = clicks.select("product_id", "category_id").distinct()
    top_overall = model.overall.agg(collect_list(struct("candidate", "votes"))).scalar()
    fallbacks = contexts.withColumn("favourites", top_overall).select(
        *contexts.columns, inline("favourites")
    )
    scores = (
        fallbacks.unionByName(lookup_join(model.by_product, contexts, ["product_id"]))
        .unionByName(lookup_join(contexts, model.by_category, ["category_id"]))
        .where(col("candidate") != col("product_id"))
        .groupBy(context, "candidate")
        .agg(*sums("votes"))
    )
    top_candidates = top_per_group(
        scores, ["context"], [desc("votes"), "candidate"], size, "rank"
    )
    sorted_candidates = sort_array(collect_list(struct("rank", "candidate")))
    recommendations = top_candidates.groupBy("context").agg(
        sorted_candidates["candidate"].alias("listed")
    )
    joined = lookup_join(
        clicks.select("*", context), recommendations, ["context"], "left"
    )
    return joined.select(
        *clicks.columns, coalesce("listed", array()).alias("predicted_product_ids")
    )


def predict_next_product(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Train on clicks before the cutoff, save the model, and recommend ``size`` products for each held-out click.

    Each row includes the product actually clicked next, and the hit rate is saved with the model as
    ``hit_share``. Clicks that are not followed by a different product are excluded.
    """
    log = read_log(spark, source).where(isnotnull("click_product_id"))
    model_path = f"{resolve_output_folder(spark, output)}/next_product_model"
    skew_split = SessionSkewSplit(log)
    with limit_task_size(log), scratch_tables(spark) as save_scratch:
        clicks = save_scratch(skew_split.run(log, _clicks_with_successors))
        tables = fit_next_product_model(clicks, cutoff, size)._asdict()
        model = NextProductModel(
            *(
                overwrite_table(table, f"{model_path}/{name}")
                for name, table in tables.items()
            )
        )
        examples = save_scratch(
            skew_split.run(
                clicks.where(col("click_time") >= start_of_day(cutoff)), _build_examples
            )
        )
        predictions = materialize(
            with_predictions(examples, model, size).drop("category_id")
        )
    hit = array_contains("predicted_product_ids", col("next_product_id")).cast("int")
    overwrite_table(
        predictions.agg(count("*").alias("lists"), avg(hit).alias("hit_share")),
        f"{model_path}/hit_share",
    )
    return predictions
