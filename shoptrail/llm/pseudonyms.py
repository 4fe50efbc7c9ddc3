"""Replaces PII with format-preserving pseudonyms, using only Spark's built-in functions.

A value is encoded as a list of *symbols*, each less than its own *radix*, such that every such list decodes to a valid
value of the same format. A keyed Feistel network permutes those lists. As a result, a pseudonym is always valid, needs
no retries, and maps back to exactly one value. Equal values get equal pseudonyms across documents and runs, regardless
of punctuation, without a lookup table or a shuffle.

Adjacent numbers can be parsed in several ways, so a *candidate* is extracted at every position where one starts, even
inside another candidate, and all candidates are validated before any is selected.
"""

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    nvl2,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from shoptrail.functions.logic import prevent_inlining
from shoptrail.llm.personal_formats import (
    EMAIL_PATTERN,
    PII_FORMATS,
    CARD_NETWORK_PATTERN,
    PiiFormat,
    extract_all_matches,
    let,
)

FEISTEL_ROUNDS = 10

# The lookahead captures a candidate. Only its first character is consumed, so that candidates can overlap. Email
# addresses are consumed whole, so nothing is matched inside them.
_CANDIDATE_PATTERN = (
    f"(?=({'|'.join(fmt.pattern for fmt in PII_FORMATS)}))(?:{EMAIL_PATTERN}|.)"
)


def _feistel_permute(pairs: Column, secret: Column, backwards: bool) -> Column:
    """Permute the symbols with a Feistel network whose halves are the even and odd positions. Each round shifts every
    symbol of one half, modulo its radix, by a keyed SHA-256 of the other half.
    """

    def apply_round(symbols: Column, round_index: Column) -> Column:
        def shift_symbol(symbol: Column, place: Column, context: Column) -> Column:
            shift = conv(
                sha2(concat_ws(":", context, place), 256).substr(1, 15), 16, 10
            ).cast("long")
            shifted = pmod(
                symbol - shift if backwards else symbol + shift, pairs[place]["radix"]
            ).cast("int")
            return when((place + round_index) % 2 == 0, shifted).otherwise(symbol)

        fixed_half = F.filter(symbols, lambda _, place: (place + round_index) % 2 == 1)
        return let(
            concat_ws(
                ":", secret, round_index, size(pairs), pairs["radix"], fixed_half
            ),
            lambda context: transform(
                symbols, lambda symbol, place: shift_symbol(symbol, place, context)
            ),
        )

    return aggregate(
        lit(sorted(range(FEISTEL_ROUNDS), reverse=backwards)),
        pairs["symbol"],
        apply_round,
    )


def _dispatch_by_format(name: Column, handler: Callable[[PiiFormat], Column]) -> Column:
    return coalesce(*(when(name == fmt.name, handler(fmt)) for fmt in PII_FORMATS))


def _detect_format(value: Column) -> Column:
    """Return the name of a value's PII format, or null if the value fails validation."""
    name = coalesce(
        *(when(value.rlike(f"^{fmt.pattern}$"), fmt.name) for fmt in PII_FORMATS)
    )
    return let(
        name,
        lambda detected: when(
            _dispatch_by_format(detected, lambda fmt: fmt.valid(value)), detected
        ),
    )


def _candidate_confidence(value: Column, name: Column) -> Column:
    """Return a valid candidate's confidence level. One in ten digit sequences has a valid check digit by chance."""
    is_unknown_network = (name == "card") & ~value.rlike(CARD_NETWORK_PATTERN)
    return (
        when(name == "email", 2).when(is_unknown_network, 0).when(name.isNotNull(), 1)
    )


def _count_overlapping_candidates(value: Column, place: Column) -> Column:
    """Count the candidates that start inside the one at index ``place``, including itself."""

    def advance(acc: Column, length: Column) -> Column:
        return array(acc[0] + length, acc[1] + (acc[0] < F.length(value)).cast("int"))

    return aggregate(
        F.slice("lengths", place + 1, len(string.ascii_lowercase)), lit([0, 0]), advance
    )[1]


def _keep_leftmost_non_overlapping(span_lengths: Column) -> Column:
    """Scan from left to right and zero out the entries covered by an earlier span that was kept.

    Each span length is encoded as a letter, so that a regex can do the scan in linear time.
    """
    letters = array_join(
        transform(span_lengths, lambda length: char(ord("a") - 1 + length)), ""
    )
    matches = extract_all_matches(
        letters,
        "|".join(
            letter + "." * n_skipped
            for n_skipped, letter in enumerate(string.ascii_lowercase)
        ),
    )
    kept_lengths = transform(matches, lambda match: F.length(match))
    return flatten(
        transform(
            kept_lengths,
            lambda length: array_prepend(array_repeat(lit(0), length - 1), length),
        )
    )


def _with_selected_candidates(docs: DataFrame) -> DataFrame:
    """Split each text into ``pieces``, one starting at each candidate in ``values``. ``lead`` is the text before them.

    A valid candidate is discarded if one with higher confidence starts inside it; among the rest, the leftmost wins.
    ``kinds`` holds the format of each selected value, and ``taken`` the number of pieces each candidate consumes.
    """
    text, values, confidences, overlap_counts = map(
        col, ("text", "values", "strengths", "covered")
    )

    def build_piece(value: Column, gap: Column) -> Column:
        return concat(
            when(value.contains("@"), value).otherwise(value.substr(1, 1)), gap
        )

    def keep_if_most_confident(name: Column, place: Column) -> Column:
        return when(
            array_max(F.slice(confidences, place + 1, overlap_counts[place]))
            == confidences[place],
            name,
        )

    stages = {
        "values": when(
            text.rlike("[0-9@]"), regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 1)
        ).otherwise(array()),
        "gaps": when(size(values) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
            array()
        ),
        "pieces": zip_with(values, F.slice("gaps", 2, size(values)), build_piece),
        "lengths": transform("pieces", lambda piece: F.length(piece)),
        "covered": transform(values, _count_overlapping_candidates),
        "valid": transform(values, _detect_format),
        "strengths": zip_with(values, "valid", _candidate_confidence),
        "surest": transform("valid", keep_if_most_confident),
        "taken": _keep_leftmost_non_overlapping(
            zip_with(
                "surest", overlap_counts, lambda name, count: nvl2(name, count, lit(1))
            )
        ),
        "kinds": zip_with(
            "surest", "taken", lambda name, n_pieces: when(n_pieces > 0, name)
        ),
    }
    df = docs.select("doc_id", "text")
    for name, column in stages.items():
        df = df.withColumn(name, prevent_inlining(column))
    return df.withColumn("lead", get("gaps", 0))


def _rewrite(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("The key of the pseudonyms must not be empty")
    secret = lit(hashlib.sha256(key.encode()).hexdigest())

    def permute_value(value: Column, name: Column) -> Column:
        symbols = let(
            _dispatch_by_format(name, lambda fmt: fmt.read(value)),
            lambda pairs: _feistel_permute(pairs, concat(secret, name), backwards),
        )
        return let(
            symbols,
            lambda permuted: _dispatch_by_format(
                name, lambda fmt: fmt.write(value, permuted)
            ),
        )

    def rewrite_segment(value: Column, place: Column) -> Column:
        name = col("kinds")[place]
        segment = array_join(F.slice("pieces", place + 1, col("taken")[place]), "")
        replaced = concat(
            permute_value(value, name), substr(segment, F.length(value) + 1)
        )
        return when(name.isNull(), segment).otherwise(replaced)

    def count_matches(fmt: PiiFormat) -> Column:
        return (
            size(F.filter("kinds", lambda name: name == fmt.name))
            .cast("long")
            .alias(f"n_{fmt.name}")
        )

    new_text = when(
        size("values") > 0, concat_ws("", "lead", transform("values", rewrite_segment))
    )
    text = new_text.otherwise(col("text")).alias("text")
    return _with_selected_candidates(docs).select(
        "doc_id", text, *map(count_matches, PII_FORMATS)
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's ``doc_id``, its pseudonymized ``text``, and the match count per format as ``n_email``,
    ``n_phone``, ``n_card``, ``n_ssn``, ``n_ip`` and ``n_date``.

    Dates are year-month-day, day.month.year or month/day/year. Invalid values are left unchanged, such as a card number
    with a wrong check digit, 30 February or an IP octet above 255. When valid values overlap, email addresses take
    precedence over numbers, cards of no known network come last, and otherwise the leftmost wins.

    A null text stays null with counts of 0, and texts are never truncated. Duplicate rows and rows with a null id are
    processed like any other. Empty input returns no rows.

    Anyone with the key can reverse the pseudonyms. The key's digest is part of the query plan, so protect Spark's event
    logs like the key itself.
    """
    return _rewrite(docs, key, backwards=False)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize`. A single-digit day or month may be restored with a leading zero.

    A card can be misparsed if it directly follows four digits that happen to form a valid card with its pseudonym.
    """
    return _rewrite(docs, key, backwards=True)
