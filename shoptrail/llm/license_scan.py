"""Exact and fuzzy matching of license names and notices by diagonal voting, using only Spark built-in functions.

1. The hash of every word k-gram is joined to its positions in the *templates*.
2. Each hit votes for a *diagonal*: its position in the text minus its position in the template. An exact copy puts
   all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
3. A diagonal with more votes than its neighbours is credited with theirs. An edit destroys at most k of a template's
   k-grams, which gives a lower bound on the votes for a match (Ukkonen, 1992).
4. Candidate spans with enough votes are verified by comparing their words, not hashes, with the template. The edit
   distance is exact for the best-matching word range around the diagonal.

The texts are scanned twice. The search shuffles only the votes and the words of texts that have a candidate span.
A *word* is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    log2,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract_all,
    repeat,
    sequence,
    sort_array,
    stack,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from shoptrail.functions.logic import prevent_inlining
from shoptrail.llm.corpus import broadcast_if_small, content_key, join_decisions
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, scratch_tables

GRAM_WORDS = 3

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ROW_KEYS = ("doc_id", "content_key")

# Template words are encoded as code points offset from _FIRST_SYMBOL. The padding character never matches a word.
_FIRST_SYMBOL = 0x10000
_PADDING = "#"


def _text_or_empty() -> Column:
    return coalesce(make_valid_utf8("text"), lit(""))


def _words() -> Column:
    return regexp_extract_all(
        translate(_text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _hash_ngrams(
    df: DataFrame, sizes: Sequence[int], *passthrough_cols: str
) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its hash (``gram``), ``position`` and ``size``."""
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max(sizes))
    )
    windows = df.select(
        *passthrough_cols, posexplode(arrays_zip(*shifted)).alias("position", "run")
    )
    words = [col(f"run.word_{offset}") for offset in range(max(sizes))]
    hashed = [
        (lit(size), when(words[size - 1].isNotNull(), xxhash64(*words[:size])))
        for size in sizes
    ]
    stacked = stack(
        lit(len(sizes)), *(column for pair in hashed for column in pair)
    ).alias("size", "gram")
    return windows.select(*passthrough_cols, "position", stacked).where(
        isnotnull("gram")
    )


def _prepare_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    """Compute each template's ``words``, allowed ``edits`` and the largest ``gram_size`` that guarantees a hit."""
    length, edits = col("length"), col("edits")
    max_edit_ratio = 1 - least(
        greatest(coalesce("min_similarity", lit(1.0)), lit(0.5)), lit(1.0)
    )
    return (
        templates.select(
            col("template_id").cast("long"),
            "label",
            _words().alias("words"),
            max_edit_ratio.alias("share"),
        )
        .withColumn("length", F.size("words"))
        .where((length > 0) & isnotnull("template_id"))
        .withColumn("edits", floor(F.round(length * col("share"), 6)).cast("int"))
        .withColumn(
            "gram_size", least(floor(length / (edits + 1)).cast("int"), lit(gram_words))
        )
        .drop("share")
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Return the diagonals that are local maxima and, together with their neighbours, meet the vote threshold."""
    diagonal = col("diagonal")
    votes = col("count")
    offset = (col("position") - col("template_position")).alias("diagonal")
    diagonals = hits.groupBy(
        *_ROW_KEYS, "template_id", "length", "edits", "gram_size", offset
    ).count()
    # Window frame bounds must be constants, so divide each diagonal by slightly more than the allowed edits.
    window = (
        Window.partitionBy(*_ROW_KEYS, "template_id")
        .orderBy(diagonal / (col("edits") + 0.5))
        .rangeBetween(-1, 1)
    )
    rank_key = struct(votes, (-diagonal).alias("earliness"))
    is_local_max = F.max(rank_key).over(window) == rank_key
    total_votes = F.sum(votes).over(window)
    min_votes = col("length") + 1 - col("gram_size") * (col("edits") + 1)
    candidates = diagonals.withColumn(
        "elected", is_local_max & (total_votes >= min_votes)
    ).where("elected")
    return candidates.select(*_ROW_KEYS, "template_id", diagonal)


def _encode_words_as_chars(words: Column, template: Column) -> Column:
    """Encode each word as one character for word-level edit distance. Words not in the template share a character."""
    symbols = transform(
        words, lambda word: (array_position(template, word) + _FIRST_SYMBOL).cast("int")
    )
    return array_join(
        transform(symbols, lambda symbol: format_string("%c", symbol)), ""
    )


def _with_excerpt(span: Column) -> Column:
    """Add the encoded ``excerpt`` of the row's ``words`` that could contain the template, and its ``offset``."""
    offset = greatest(span["diagonal"] - span["edits"], lit(0))
    words = F.slice(
        "words", offset + 1, span["diagonal"] + span["length"] + span["edits"] - offset
    )
    return span.withField("offset", offset).withField(
        "excerpt", _encode_words_as_chars(words, span["template_words"])
    )


def _max_extra_words() -> Column:
    """Return the maximum number of excerpt words that can fall outside a match."""
    return 3 * col("edits")


def _min_edit_distance(excerpt: Column) -> Column:
    """Return the edit distance between the encoded template (``spelled``) and the closest substring of an excerpt.

    Each padding character costs one edit whether it is substituted or deleted, so a padded template skips the words
    before and after that substring at a constant cost.
    """
    padding = repeat(lit(_PADDING), _max_extra_words())
    return (
        levenshtein(concat(padding, "spelled", padding), excerpt)
        - 2 * _max_extra_words()
    )


def _max_trim_length(trim_fn: Callable[[Column], Column]) -> Column:
    """Binary search for the most words that ``trim_fn`` can remove without changing the edit ``distance``."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(
            _min_edit_distance(trim_fn(candidate)) == col("distance"), candidate
        ).otherwise(acc)

    return aggregate(
        sequence(log2(_max_extra_words() + 1).cast("int"), lit(0), lit(-1)),
        lit(0),
        try_set_bit,
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Return a ``match`` for each span within the allowed edit distance of its template.

    Ties between word ranges are broken by earliest end, then by shortest length.
    """
    distance = col("distance")
    edits = col("edits")
    end = col("end")
    size = F.length("excerpt")
    verified = spans.withColumn(
        "distance", prevent_inlining(_min_edit_distance(col("excerpt")))
    ).where(distance <= edits)
    with_end = verified.withColumn(
        "end",
        prevent_inlining(size - _max_trim_length(lambda n: left("excerpt", size - n))),
    )
    start = _max_trim_length(lambda n: substr("excerpt", n + 1, end - n))
    bounds = (
        (col("offset") + pos).cast("long").alias(name)
        for name, pos in (("start", start), ("end", end))
    )
    match = struct(
        *bounds,
        "template_id",
        "label",
        (1 - distance / col("length")).alias("similarity"),
    )
    return with_end.select("row", match.alias("match"), (edits > 0).alias("editable"))


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop each fuzzy match whose middle word lies in a more similar one, or in an equally similar but longer one.

    Related licenses have nearly identical notices, so each is a fuzzy match for the other. A license name inside a
    notice does not compete with that notice.
    """
    start = col("match.start")
    end = col("match.end")
    exploded = (
        matches.where("editable")
        .distinct()
        .withColumn("word", explode(sequence(start, end - 1)))
    )
    rank_key = struct("match.similarity", (end - start).alias("words"))
    flagged = exploded.withColumn(
        "best", F.max(rank_key).over(Window.partitionBy("row", "word")) == rank_key
    )
    best = flagged.where(col("best") & (col("word") == floor((start + end) / 2)))
    return (
        matches.where(~col("editable"))
        .select("row", "match")
        .union(best.select("row", "match"))
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, with matches sorted by start and then end.

    ``templates`` has a unique ``template_id``, a ``label``, a ``text`` and a ``min_similarity`` from 0.5 to 1 (null
    means 1). A match locates a template at words ``start`` to ``end`` (zero-based, end exclusive). Its ``similarity``
    is 1 minus the ratio of word-level edit distance to template length. Exact-match templates are reported at every
    occurrence, including overlapping ones. For fuzzy templates, only the best matches for a span are reported,
    including ties.

    Null and empty texts have no words and no matches. Texts are never truncated. Duplicate rows and rows with a null
    id are scanned normally. Templates with no words or a null id are ignored. Empty input returns an empty result.
    """
    with scratch_tables(docs.sparkSession) as materialize_temp:
        prepared = materialize_temp(_prepare_templates(templates, gram_words))
        sizes = sorted(
            size for (size,) in prepared.select("gram_size").distinct().collect()
        ) or [gram_words]
        template_ngrams = _hash_ngrams(
            prepared, sizes, "template_id", "length", "edits", "gram_size"
        ).where("size = gram_size")
        index = materialize_temp(
            template_ngrams.withColumnRenamed("position", "template_position").drop(
                "size"
            )
        )

        tokenized = docs.select(
            "doc_id", content_key(docs).alias("content_key"), _words().alias("words")
        )
        spans = materialize_temp(
            _merge_diagonals(
                lookup_join(
                    _hash_ngrams(tokenized, sizes, *_ROW_KEYS),
                    broadcast_if_small(index),
                    ["gram"],
                )
            )
        )

        texts = docs.select("doc_id", "text")
        row_key = struct(*_ROW_KEYS).alias("row")
        candidate_keys = materialize_temp(
            spans.select(*_ROW_KEYS).distinct().withColumn("voted", lit(True))
        )
        with_counts = materialize_temp(
            join_decisions(texts, candidate_keys, "left").select(
                struct(texts["doc_id"], content_key(texts).alias("content_key")).alias(
                    "row"
                ),
                regexp_count(_text_or_empty(), lit(_WORD_PATTERN))
                .cast("long")
                .alias("n_words"),
                when(col("voted"), col("text")).alias("text"),
            )
        )
        encoded_templates = prepared.withColumn(
            "spelled", _encode_words_as_chars(col("words"), col("words"))
        )
        enriched = lookup_join(
            spans,
            encoded_templates.withColumnRenamed("words", "template_words"),
            ["template_id"],
        )
        spans_by_row = enriched.groupBy(row_key).agg(
            collect_list(struct(*enriched.drop(*_ROW_KEYS).columns)).alias("spans")
        )
        with_words = (
            with_counts.where(isnotnull("text"))
            .distinct()
            .withColumn("words", prevent_inlining(_words()))
        )
        excerpts = with_words.join(spans_by_row, "row").select(
            "row", inline(transform("spans", _with_excerpt))
        )
        matches = materialize_temp(_verify_spans(excerpts))
        matches_by_row = (
            _resolve_overlapping_matches(matches)
            .groupBy("row")
            .agg(sort_array(collect_list("match")).alias("matches"))
        )
        result = lookup_join(with_counts.drop("text"), matches_by_row, ["row"], "left")
        return materialize(
            result.select(
                "row.doc_id", "n_words", coalesce("matches", array()).alias("matches")
            )
        )
