"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one. Stage results are materialized as Parquet under
``spark.checkpoint.dir`` and read back, so an executor failure recomputes at most part of one stage.

Every stage processes texts without truncation, passes through extra columns, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.corpus import read_benchmark, read_documents
from shoptrail.llm.decontamination import decontaminate
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.mixing import assign_round_robin_weights, mix_sources
from shoptrail.llm.queries import SOURCE_WEIGHTS, store_and_digest_tokens
from shoptrail.llm.repetition import drop_repetitive
from shoptrail.storage.scratch import materialize, scratch_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and empty texts count as too short. Duplicate rows and rows with a null id get no special handling.
    """
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null ids sort last. Null and empty texts never count as near duplicates and are kept. Ties on id and text are
    broken by the sort order of the remaining columns.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Rows with duplicate or null ids are evaluated independently, by their own text.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, weighting the remaining sources 5, 2, 1 in round-robin order.

    Null and empty texts are never sampled, and the null source sorts last. Duplicate rows get no special handling.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to ORC as token ids and return a summary of the written data.

    Null or empty text encodes to just the end token. Rows with the same id are ordered by hash; null ids sort last.
    """
    return store_and_digest_tokens(docs, output)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Applies all stages to the folder's documents. The token table goes to ``output``, or else to a new folder
    under ``spark.checkpoint.dir``; it is empty if no document remains.
    """
    *selection_stages, (_, encode) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as materialize_temp:
        for _, stage in selection_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir, output))
