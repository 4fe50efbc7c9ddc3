"""Build the search autocomplete table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    left,
    length,
    lit,
    sequence,
)

from shoptrail.functions.actions import is_search
from shoptrail.functions.logic import sums
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.sources.tables import read_log
from shoptrail.storage.files import overwrite_table
from shoptrail.storage.scratch import (
    MaterializeFn,
    resolve_output_folder,
    scratch_tables,
)

# Prefixes are processed in length bands. This is the first band's limit in code points; each later band quadruples it.
_FIRST_BAND = 8


def _with_prefixes(df: DataFrame, min_len: int) -> DataFrame:
    lengths = df.withColumn("typed", explode(sequence(lit(min_len), length("stem"))))
    return lengths.withColumn("typed_text", left("stem", "typed"))


def _listed_prefixes(
    stems: DataFrame, min_len: int, size: int, checkpoint: MaterializeFn
) -> DataFrame:
    counts = checkpoint(
        _with_prefixes(stems, min_len)
        .groupBy("typed", "typed_text")
        .agg(*sums("match_count"))
    )
    parents = counts.where(col("match_count") > size).select(
        col("typed_text").alias("parent")
    )
    children = lookup_join(
        counts.withColumn("parent", left("typed_text", col("typed") - 1)),
        parents,
        ["parent"],
    )
    return (
        counts.where(col("typed") == min_len)
        .union(children.drop("parent"))
        .drop("typed")
    )


def completions(keywords: DataFrame, size: int, checkpoint: MaterializeFn) -> DataFrame:
    """Return the top ``size`` completions per prefix from the materialized ``keywords``.

    A prefix is included if it is a single code point or if its parent prefix has more than ``size`` matches.

    Within a length band, keywords are first reduced to the top ``size`` per *stem*, their longest prefix in that band.
    Only keywords whose stem has more than ``size`` matches advance to the next band, which avoids exploding long
    keywords into unused prefixes.
    """
    order = [desc("session_count"), "search_keyword"]
    bands = []
    min_len = 1
    max_len = _FIRST_BAND
    while not (bands and keywords.isEmpty()):
        stemmed = keywords.withColumn("stem", left("search_keyword", lit(max_len)))
        stems = checkpoint(stemmed.groupBy("stem").agg(count("*").alias("match_count")))
        top_keywords = _with_prefixes(
            top_per_group(stemmed, ["stem"], order, size, "suggestion_rank"), min_len
        )
        candidates = lookup_join(
            top_keywords,
            _listed_prefixes(stems, min_len, size, checkpoint),
            ["typed_text"],
        )
        bands.append(
            top_per_group(candidates, ["typed_text"], order, size, "suggestion_rank")
        )

        remaining = stemmed.where(length("search_keyword") > max_len)
        keywords = checkpoint(
            lookup_join(
                remaining, stems.where(col("match_count") > size), ["stem"], "left_semi"
            )
        )
        min_len, max_len = max_len + 1, 4 * max_len
    columns = (
        "typed_text",
        "suggestion_rank",
        "search_keyword",
        "session_count",
        "match_count",
    )
    return reduce(DataFrame.union, bands).select(*columns)


def search_suggestions(
    spark: SparkSession, source: str, output: str | None = None, size: int = 10
) -> DataFrame:
    """Write and return the top ``size`` keywords for each prefix, ranked by session count.

    Text is compared exactly, and ties are broken lexicographically. A longer prefix is included only if its parent
    prefix's ``match_count`` exceeds ``size``. Rerunning overwrites the table.
    """
    searches = read_log(spark, source).where(is_search() & isnotnull("session_id"))
    with scratch_tables(spark) as checkpoint:
        keywords = checkpoint(
            searches.groupBy("search_keyword").agg(
                count_distinct("session_id").alias("session_count")
            )
        )
        return overwrite_table(
            completions(keywords, size, checkpoint),
            f"{resolve_output_folder(spark, output)}/search_suggestion",
        )
