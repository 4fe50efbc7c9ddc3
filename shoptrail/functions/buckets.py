"""Visit-length and step-length buckets for the distribution report."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Bucket:
    """An inclusive range of a session metric, with no upper bound if ``high`` is None."""

    measure: str
    label: str
    low: int
    high: int | None = None

    @property
    def name(self) -> str:
        """The base name for the bucket's columns."""
        return f"{self.measure}_{self.label}"

    def holds(self) -> Column:
        """Check whether a session falls in the bucket."""
        bounds = (
            f">= {self.low}"
            if self.high is None
            else f"BETWEEN {self.low} AND {self.high}"
        )
        return expr(f"{self.measure} {bounds}")


# Buckets in report column order. Visit length is in seconds and step length in rows. Sessions with zero duration
# or no valid timestamp fall in no visit-length bucket.
BUCKETS = (
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801),
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61),
)


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two named columns, rounding half up to two decimals. Return null if ``denominator`` is 0.

    Integer arithmetic avoids floating-point error on ties: 3/40 rounds to 0.08, although as a double it is below 0.075.
    """
    return expr(
        f"(200 * {numerator} + {denominator}) DIV nullif(2 * {denominator}, 0) / 100"
    )
