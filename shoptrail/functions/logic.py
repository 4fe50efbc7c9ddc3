"""General helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, columns, lit(0))


def sums(*column_names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in column_names]


def prevent_inlining(column: Column) -> Column:
    """Prevent a ``withColumn`` expression from being inlined into downstream filters.

    The optimizer copies a plain expression into every filter that references it, which doubles the cost of
    string parsing. Wrapping it in a generator acts as an optimization barrier.
    """
    return explode(array(column))
