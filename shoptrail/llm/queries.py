"""Queries that run each operator with its production parameters on the whole corpus in the ``source`` folder."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from shoptrail.llm.corpus import read_benchmark, read_documents, read_labels
from shoptrail.llm.decontamination import build_contamination_report
from shoptrail.llm.filter_audit import LABELS, audit_filters, evaluate_standard_filters
from shoptrail.llm.jaccard_join import similarity_classes
from shoptrail.llm.language_id import identify_languages, train_language_model
from shoptrail.llm.license_scan import scan_licenses
from shoptrail.llm.license_texts import COMMON_NAMES, build_standard_templates
from shoptrail.llm.mixing import assign_round_robin_weights, plan_mix
from shoptrail.llm.passages import repeated_passages
from shoptrail.llm.pseudo_likelihood import score_corpus
from shoptrail.llm.pseudonyms import pseudonymize
from shoptrail.llm.repetition import evaluate_repetition
from shoptrail.llm.secret_scan import (
    SECRET_PATTERNS,
    generate_training_samples,
    find_secrets,
    fit_randomness_model,
)
from shoptrail.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from shoptrail.llm.token_files import ids_checksum, read_tokens, write_tokens
from shoptrail.storage.scratch import resolve_output_folder, scratch_tables

logger = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0
SECRET_CONF_KEY = "spark.shoptrail.pseudonyms.secret"
DEMO_SECRET = "a public key for trial runs"


def repetition_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_documents(spark, source))


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key in ``spark.shoptrail.pseudonyms.secret``."""
    key = spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    if key == DEMO_SECRET:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return pseudonymize(read_documents(spark, source), key)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's similarity class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_classes(read_documents(spark, source))


def store_and_digest_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token table, read it back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = resolve_output_folder(docs.sparkSession, output)
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    summary_columns = size("ids").cast("long").alias("n_tokens"), ids_checksum(
        "ids"
    ).alias("ids_crc32")
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", *summary_columns
    )


def orc_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token ids to ORC files and return a summary of the stored tokens."""
    return store_and_digest_tokens(read_documents(spark, source), output, tokenizer_dir)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark test item, and which item it matches best."""
    return build_contamination_report(
        read_documents(spark, source), read_benchmark(spark, source)
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return the secrets in each document as a comma-separated list of ``kind:start:end``.

    Matches of the fixed patterns are also counted by kind, and their list is hashed as ``base_sha256``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, source)
    return find_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Return how many words each document adds to a corpus-sized mix, with sources weighted 5, 2, 1 round-robin."""
    docs = read_documents(spark, source)
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), seed=seed)


def chained_passages(spark: SparkSession, source: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of one in a document with a lower id."""
    return repeated_passages(read_documents(spark, source)).drop("content_key")


def masked_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the corpus itself."""
    return score_corpus(read_documents(spark, source))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training, so that accuracy can be measured."""
    docs = read_documents(spark, source)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``labels`` of the licenses each document names or quotes, and its highest similarity as ``score``.

    Matches of the four most common license names are also counted as ``n_base``, along with their ``base_labels`` and
    the start positions of the first and last match.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template_id"] < len(COMMON_NAMES)
    )
    return scan_licenses(
        read_documents(spark, source), build_standard_templates(spark)
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["similarity"])).alias("score"),
    )


def tokenizer_alignment(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how typical the alignment is.

    The alignment groups are hashed as ``groups_sha256``, which is empty if there are no tokens. ``tokenizer_dir``
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair(
        os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_MODEL_FILE)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read_documents(spark, source), tokenizers)
    with scratch_tables(spark) as materialize:
        hashed = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
        scored = score_links(hashed, count_links(hashed, tokenizers))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Report what five common filters keep, remove and cost per source, at each step of all 120 orderings."""
    filter_results = evaluate_standard_filters(
        read_documents(spark, source), read_labels(spark, source)
    )
    return audit_filters(filter_results, "ABCDE", list(LABELS))
