"""Detects secrets in texts using three fixed regex patterns and a token randomness score.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A token is a secret if their log-likelihood ratio classifies it as random. This detects keys in
formats that no pattern covers, and ignores long words and names that entropy alone would flag. The scan is one
pass without a shuffle; the size of the models depends only on their alphabet.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    elt,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    substr,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from shoptrail.llm.batches import apply_text_kernel, share
from shoptrail.llm.kernels import markov

# Maps each kind to a pattern whose last group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
_SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class RandomnessRules:
    """Thresholds for classifying a token as random: at least ``min_length`` characters, and a log-likelihood ratio
    of ``min_bits`` in total and ``min_bits_per_character`` on average.
    """

    min_length: int = 16
    min_bits: float = 20.0
    min_bits_per_character: float = 0.75


def _select_by_modulo(choices: list[Column], selector: Column) -> Column:
    return elt(pmod(selector, lit(len(choices))).cast("int") + 1, *choices)


def _as_identifier(phrase: Column) -> Column:
    """Format a phrase as a source code identifier or path, sometimes with a numeric suffix."""
    case_variants = [lower(phrase), lower(phrase), initcap(phrase), upper(phrase)]
    camel_case = concat(lower(left(phrase, lit(1))), substr(initcap(phrase), lit(2)))
    words = _select_by_modulo([*case_variants, camel_case], F.hash(phrase, lit("case")))
    suffix = when(
        F.hash(phrase, lit("numbered")) % 5 == 0, pmod(F.hash(phrase), lit(2100))
    )
    separator = _select_by_modulo(
        [lit(sep) for sep in ("", "", "_", "_", "-", "/")],
        F.hash(phrase, lit("separator")),
    )
    return replace(concat_ws(" ", words, suffix), lit(" "), separator)


def _as_random_string(phrase: Column) -> Column:
    """Encode a phrase's hash in one of the alphabets commonly used for keys."""
    hexadecimal = sha2(phrase, 256)
    base64 = F.base64(unhex(hexadecimal))
    alphanumeric = translate(base64, "+/", "")
    case_variants = [
        hexadecimal,
        upper(hexadecimal),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    return left(
        _select_by_modulo(
            [*case_variants, base64, translate(base64, "+/", "-_")], F.hash(phrase)
        ),
        lit(24),
    )


def generate_training_samples(docs: DataFrame, max_texts: int = 500) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus from the ``max_texts`` distinct texts with the lowest hashes.

    Each phrase of up to four plain words yields an ordinary identifier, so that the model learns the corpus's own
    languages, and its hash yields a random string.
    """
    hashed = docs.where(col("text").isNotNull()).select(
        "text", xxhash64("text").alias("hash")
    )
    max_hash = (
        hashed.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(max_texts)
        .agg(F.max("hash"))
        .first()[0]
    )
    sampled = hashed.where(col("hash") <= max_hash).select("text").distinct()

    phrase_pattern = r"(?<![\w+/-])[A-Za-z][a-z]*+(?: [A-Za-z][a-z]*+){0,3}(?![\w+/-])"
    phrases = sampled.select(
        explode(regexp_extract_all("text", lit(phrase_pattern), 0)).alias("phrase")
    ).distinct()
    phrase = col("phrase")
    samples_by_label = create_map(
        lit(False), _as_identifier(phrase), lit(True), _as_random_string(phrase)
    )
    return phrases.select(explode(samples_by_label).alias("is_random", "sample"))


def fit_randomness_model(samples: DataFrame) -> np.ndarray:
    """Train both models on all rows of ``sample`` and ``is_random``, and return their log-likelihood ratio in bits for
    each character given the previous two. Rows with a null are ignored; without samples no token scores as random.
    """
    token = explode(regexp_extract_all("sample", lit(markov.TOKEN_PATTERN), 0)).alias(
        "token"
    )
    trigram = explode(
        regexp_extract_all(concat(lit("  "), "token"), lit("(?=(...))"), 1)
    ).alias("trigram")
    trigrams = samples.select("is_random", token).select("is_random", trigram)
    counts = trigrams.groupBy("is_random", "trigram").count().toArrow()
    counts_by_label = (
        counts.filter(pc.field("is_random") == label) for label in (True, False)
    )
    random_probs, ordinary_probs = (
        markov.fit(rows["trigram"].combine_chunks(), rows["count"].to_numpy())
        for rows in counts_by_label
    )
    return np.log2(random_probs / ordinary_probs).astype(np.float32)


def _find_spans(
    texts: pa.Array, log_ratios: np.ndarray, rules: RandomnessRules
) -> pa.ListArray:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            match_spans = (
                match.span(match.lastindex)
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
            )
            spans[row] += [
                (kind, start, end)
                for start, end in match_spans
                if end - start >= min_length
            ]
    thresholds = rules.min_length, rules.min_bits, rules.min_bits_per_character
    for row, start, end in markov.find_high_scoring_tokens(
        texts, log_ratios, *thresholds
    ):
        spans[row].append((RANDOM_KIND, start, end))
    return pa.array(
        [
            sorted(row_spans, key=lambda span: (span[1], _SECRET_KINDS.index(span[0])))
            for row_spans in spans
        ],
        _SPANS_TYPE,
    )


def find_secrets(
    docs: DataFrame, log_ratios: np.ndarray, rules: RandomnessRules = RandomnessRules()
) -> DataFrame:
    """Return each row's ``spans``: the ``kind``, ``start`` and ``end`` of each secret, in code points, end exclusive.

    The kinds are ``assign`` (a value assigned to a name such as password), ``access`` (an access key id), ``hex``
    and ``random`` (detected by the models from :func:`fit_randomness_model`). Spans of the same kind do not overlap;
    spans of different kinds may. They are sorted by start, with ties broken by kind in the order above.

    A null or empty text has no spans, and texts are never truncated. Duplicate rows and rows with a null id are
    scanned like any other. Empty input returns no rows.
    """
    shared_ratios = share(docs.sparkSession, log_ratios)
    spans = apply_text_kernel(
        lambda texts: _find_spans(texts, shared_ratios.value, rules),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", spans.alias("spans"))
