"""Parse and format the comma-separated lists used in the log and the task form.

A valid id is a token of ASCII digits, with an optional leading minus, that fits in a bigint. Invalid tokens,
such as ``""`` or ``" 12"``, are skipped without affecting the rest of the list.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
)


def _build_range_pattern(max_value: int) -> str:
    """Build a regex for 0 to ``max_value``: fewer digits, a common prefix then a smaller digit, or an exact match."""
    digits = str(max_value)
    prefix_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        "0*(?:"
        + "|".join([f"[0-9]{{1,{len(digits) - 1}}}", *prefix_patterns, digits])
        + ")"
    )


# The regex also validates the bigint range, so casts cannot fail and no higher-order function is needed to
# filter out nulls. This keeps list parsing inside whole-stage code generation.
_ID_PATTERN = f"(?:{_build_range_pattern(2**63 - 1)}|-{_build_range_pattern(2**63)})"
_ID_TOKEN_PATTERN = f"(?<![^,]){_ID_PATTERN}(?![^,])"
_INVALID_TOKEN_PATTERN = f"(?<![^,])(?!{_ID_PATTERN}(?![^,]))"


def is_id(text: Column) -> Column:
    """Check whether the entire string is a single valid id."""
    return text.rlike(rf"\A{_ID_PATTERN}\z")


def ids(text: Column) -> Column:
    """Extract the valid ids from a list, preserving order and duplicates. Return null for null input."""
    return regexp_extract_all(text, lit(_ID_TOKEN_PATTERN), 0).cast("array<bigint>")


def has_id(text: Column) -> Column:
    """Check whether the list contains a valid id. The result is never null."""
    return text.isNotNull() & text.rlike(_ID_TOKEN_PATTERN)


def has_junk(text: Column) -> Column:
    """Check whether the list contains an invalid token. Return false for null or empty input."""
    return text.isNotNull() & (text != "") & text.rlike(_INVALID_TOKEN_PATTERN)


def tokens(text: Column) -> Column:
    """Split a list of names into non-empty tokens, without trimming whitespace."""
    return array_remove(split(text, ","), "")


def join_with_commas(values: Column) -> Column:
    """Join an array into a comma-separated string, or return null if the array is empty."""
    return when(size(values) > 0, array_join(values.cast("array<string>"), ","))
