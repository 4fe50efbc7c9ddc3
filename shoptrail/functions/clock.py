"""Timezone-naive date and timestamp helpers.

Source timestamps have no time zone, so ``timestamp_ntz`` is used throughout. ``date_trunc``, ``date_format``
and ``unix_timestamp`` would apply the session time zone and shift values near daylight-saving transitions,
so these helpers use interval arithmetic instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, floor, lit, translate, weekday, when

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{1,2}:[0-9]{2}:[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def valid_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def valid_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd H:mm:ss`` format (1-2 hour digits), or return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(expr(_EPOCH), time)


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return time + expr("INTERVAL 1 SECOND") * seconds


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return add_seconds(expr(_EPOCH), seconds)


def time_slot_index(time: Column, slot_seconds: int) -> Column:
    """Return the index of the tumbling window of ``slot_seconds`` that contains the timestamp."""
    return floor(to_epoch_seconds(time) / slot_seconds)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_seconds(time_slot_index(time, HOUR) * HOUR)


def hour_label(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH``."""
    return translate(time.cast("string").substr(1, len("yyyy-MM-dd_HH")), " ", "_")


def week_start(time: Column) -> Column:
    """Return the Monday of the week that contains the timestamp."""
    day = time.cast("date")
    return date_sub(day, weekday(day))
