"""Measures the marginal contribution of each filter under every possible filter ordering.

All filters are evaluated on the corpus once. For each ``part``, Spark counts the documents with each combination of
passes and failures. These counts form a contingency tensor with one axis of length two per filter. Every metric of
every ordering is a contraction of that tensor with one selector vector per axis (pass, fail or all). As a result, 120
orderings need no more corpus scans than one, and only ids, digests and counts are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    shiftleft,
    size,
    unhex,
)

from shoptrail.functions.logic import sum_columns
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize

LABELS = {"good": "quality", "toxic": "toxic"}

# Seven filters have 5,040 orderings, which produce 35,280 rows per part.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]])


def _build_text_filters(text: Column, words: Column) -> dict[str, Column]:
    return {
        "A": size(words) < 200,
        "B": 2 * size(array_distinct(words)).cast("long") < size(words),
        "C": 50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def evaluate_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's source as ``part``, its ``good`` and ``toxic`` labels, and a failure flag per filter.

    A row fails ``A`` if it has fewer than 200 words (split on ASCII whitespace), ``B`` if fewer than half of its words
    are distinct, ``C`` if over 2% of its code points are A-Z, ``D`` if it contains any of ``#$%&*|``, and ``E`` if a
    row with a smaller id in any part has the same text. ``labels`` has a ``doc_id`` column and 0/1 ``quality`` and
    ``toxic`` columns.

    A null text or source is treated as an empty string, and texts are never truncated. Rows that tie for a text's
    smallest id all pass ``E``. A row with a null id also passes it, never causes another row to fail it, and has no
    labels. A document has a label if any of its rows in ``labels`` sets it to 1. Empty input produces empty output.
    """
    text = col("text")
    filled = docs.select(
        "doc_id", *(coalesce(name, lit("")).alias(name) for name in ("text", "source"))
    )
    tokenized = filled.withColumn(
        "words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    fail_flags = (
        condition.alias(name)
        for name, condition in _build_text_filters(text, col("words")).items()
    )
    digest = unhex(sha2(text, 256)).alias("digest")
    evaluated = materialize(
        tokenized.select("doc_id", col("source").alias("part"), digest, *fail_flags)
    )

    canonical_ids = evaluated.groupBy("digest").agg(F.min("doc_id").alias("original"))
    is_duplicate = (col("original") < col("doc_id")).eqNullSafe(True)
    label_aggs = (
        bool_or(col(column) == 1).alias(name) for name, column in LABELS.items()
    )
    doc_labels = labels.groupBy("doc_id").agg(*label_aggs)
    flagged = (
        lookup_join(evaluated, canonical_ids, ["digest"])
        .withColumn("E", is_duplicate)
        .drop("digest", "original")
    )
    return lookup_join(flagged, doc_labels, ["doc_id"], "left").fillna(
        False, list(LABELS)
    )


def _build_contingency_tables(
    filter_results: DataFrame, filters: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return one row per part. Each entry of ``cells`` holds a failure bitmask (first filter in the highest bit),
    followed by the total document count and the count per label for that bitmask.
    """
    fail_bits = [col(name).eqNullSafe(True).cast("long") for name in filters]
    bitmask = sum_columns(
        shiftleft(bit, shift) for shift, bit in enumerate(reversed(fail_bits))
    ).alias("pattern")
    counts = array(count("*"), *map(count_if, labels)).alias("counts")
    cells = filter_results.groupBy(col("part").cast("string"), bitmask).agg(counts)
    return cells.groupBy("part").agg(
        collect_list(array_prepend("counts", col("pattern"))).alias("cells")
    )


class _FilterSteps:
    """Enumerates every step of every filter ordering and computes metrics using one selector per step and axis."""

    def __init__(self, filters: Sequence[str]):
        self._axes = num_filters = len(filters)
        orders = np.array(list(permutations(range(num_filters))))
        separator = "" if all(len(name) == 1 for name in filters) else ","
        self._names = np.repeat(
            [separator.join(filters[axis] for axis in order) for order in orders],
            num_filters,
        )
        self._step = np.tile(np.arange(num_filters, dtype=np.int32), len(orders))
        self._filter = orders.ravel()
        self._timing = np.sign(
            np.repeat(orders.argsort(axis=1), num_filters, axis=0) - self._step[:, None]
        )

    def _count(
        self,
        tensor: np.ndarray,
        earlier: np.ndarray,
        current: np.ndarray,
        later: np.ndarray,
    ) -> np.ndarray:
        """Count the documents at each step that match the selectors for the earlier, current and later filters."""
        selectors = np.stack([earlier, current, later])[self._timing + 1]
        step_axis = self._axes
        operands = (
            item
            for axis in range(self._axes)
            for item in (selectors[:, axis], [step_axis, axis])
        )
        return np.einsum(tensor, list(range(self._axes)), *operands, [step_axis])

    def figures(
        self, cells: np.ndarray, labels: Sequence[str]
    ) -> Mapping[str, np.ndarray]:
        """Compute the report columns for one part."""
        flat_counts = np.zeros((1 + len(labels), 2**self._axes), np.int64)
        flat_counts[:, cells[:, 0]] = cells[:, 1:].T
        doc_counts, *label_counts = flat_counts.reshape(-1, *[2] * self._axes)
        removed = self._count(doc_counts, _PASS, _FAIL, _ALL)
        removed_by_filter = removed @ np.eye(self._axes, dtype=np.int64)[self._filter]
        removed_by_label = (
            self._count(tensor, _PASS, _FAIL, _ALL) for tensor in label_counts
        )
        return {
            "filter_order": self._names,
            "step": self._step + 1,
            "kept": self._count(doc_counts, _PASS, _PASS, _ALL),
            "removed": removed,
            "redundant": self._count(doc_counts, _ALL, _FAIL, _ALL) - removed,
            "unique_fails": self._count(doc_counts, _PASS, _FAIL, _PASS),
            **{
                f"{label}_lost": counts
                for label, counts in zip(labels, removed_by_label, strict=True)
            },
            "shapley": removed_by_filter[self._filter],
        }


def audit_filters(
    filter_results: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filter_results`` has one row per document, with its ``part``, a failure flag for each of the ``filters`` and a
    flag for each of the ``labels``. Null flags are treated as false. ``filter_order`` lists the filter names in order,
    comma-separated unless all names are single characters. The metrics are document counts within the part:

    * ``kept`` remain after the step and ``removed`` are dropped by it; ``<label>_lost`` are removed and have the label.
    * ``redundant`` fail the step's filter but were removed earlier; ``unique_fails`` fail only the step's filter.
    * ``shapley`` sums the filter's removals over all orderings: its Shapley value times the number of orderings.

    Duplicate rows are counted separately, a null part forms its own group, and empty input produces empty output.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")

    def compute_metrics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _FilterSteps(filters)
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"], strict=True):
                metrics = steps.figures(np.array(cells.as_py()), labels)
                yield pa.record_batch(
                    {"part": pa.repeat(part, len(metrics["step"])), **metrics}
                )

    count_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{label}_lost" for label in labels),
        "shapley",
    )
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"`{name}` long" for name in count_cols
    )
    return _build_contingency_tables(filter_results, filters, labels).mapInArrow(
        compute_metrics, schema
    )
