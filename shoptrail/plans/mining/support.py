"""Support thresholds for Spark's frequent pattern mining algorithms."""


def to_min_support(min_count: int, row_count: int) -> float:
    """Convert ``min_count`` to a support fraction, allowing for Spark's floating-point ``ceil(support * row_count)``."""
    return min(1.0, (min_count - 0.5) / max(row_count, 1))
