"""Finds frequent search keywords (heavy hitters) without shuffling the long tail."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.actions import is_search
from shoptrail.operators.skew import frequent_values
from shoptrail.sources.tables import read_log


def approx_heavy_keywords(
    spark: SparkSession, source: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the keywords estimated to make up at least ``min_share`` of all searches, with approximate counts.

    Allowing for sketch error, the default threshold returns every keyword above 0.2% and none below 0.1%.
    """
    frequent = frequent_values(
        read_log(spark, source).where(is_search()), "search_keyword", min_share
    )
    return frequent.toDF("search_keyword", "approx_count", "total_searches")
