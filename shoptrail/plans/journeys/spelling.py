"""Spelling corrections for search keywords, since a task's keyword filter only matches exact text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from shoptrail.functions.actions import is_search
from shoptrail.operators.edit_distance import MAX_EDITS, edit_distance_join
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize, scratch_tables

CODE_POINTS_PER_EDIT = 3


def keyword_spelling_corrections(
    spark: SparkSession, source: str, min_ratio: int = 5
) -> DataFrame:
    """Return every keyword with its ``correction``, if any.

    The correction is the closest keyword by edit distance that is searched at least ``min_ratio`` times as often.
    One edit is allowed per three code points, up to a maximum of two. Ties go to the most searched keyword, then to
    the lexicographically smallest. Text is not normalised, and corrections are not chained.
    """
    searches = (
        read_log(spark, source)
        .where(is_search())
        .groupBy(col("search_keyword").alias("text"))
    )
    max_edits = least(floor(length("text") / CODE_POINTS_PER_EDIT), lit(MAX_EDITS))
    with scratch_tables(spark) as checkpoint:
        keywords = checkpoint(
            searches.count().withColumns(
                {"id": monotonically_increasing_id(), "max_edits": max_edits}
            )
        )
        frequent = keywords.where(col("count") >= min_ratio).select(
            "id", "text", "count"
        )
        candidates = lookup_join(
            edit_distance_join(keywords, frequent),
            keywords.select("id", "count"),
            ["id"],
        )
        correction = struct(
            "correction", col("distance").alias("edit_distance"), "correction_count"
        )
        best_matches = (
            lookup_join(
                candidates,
                frequent.toDF("target_id", "correction", "correction_count"),
                ["target_id"],
            )
            .where(col("correction_count") >= min_ratio * col("count"))
            .groupBy("id")
            .agg(
                min_by(
                    correction,
                    struct("distance", -col("correction_count"), "correction"),
                ).alias("best")
            )
        )
        keyword_cols = col("text").alias("search_keyword"), col("count").alias(
            "search_count"
        )
        return materialize(
            keywords.join(best_matches, "id", "left").select(*keyword_cols, "best.*")
        )
