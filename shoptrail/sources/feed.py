"""Parses raw lines from the message queue using the action log schema.

Each line has the log's twelve fields, tab-delimited. ``\\N`` represents null, and nothing is quoted, escaped or
trimmed. A redelivered message is an exact duplicate of the original row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from shoptrail.functions.actions import action_time
from shoptrail.functions.clock import HOUR, add_seconds
from shoptrail.functions.lists import is_id
from shoptrail.functions.logic import any_of, prevent_inlining
from shoptrail.schemas import INPUT_SCHEMAS, LOG, LONG

ACCEPTED = "ok"
ON_TIME_SECONDS = 2 * HOUR

_NULL_FIELD = "\\N"
_LOG_SCHEMA = INPUT_SCHEMAS[LOG]


def parse_lines(messages: DataFrame) -> DataFrame:
    """Add a parse ``status`` (``ok``, ``field_count`` or ``bad_number``) and the log columns, null unless ``ok``.

    Only the line's structure is validated. Invalid dates, timestamps and ID lists pass through, as they do in the log.
    """
    raw_values = {
        field.name: nullif(get("_fields", index), lit(_NULL_FIELD))
        for index, field in enumerate(_LOG_SCHEMA)
    }
    has_invalid_number = any_of(
        ~is_id(raw_values[field.name])
        for field in _LOG_SCHEMA
        if field.dataType == LONG
    )
    status = (
        when(
            col("line").isNull() | (size("_fields") != len(_LOG_SCHEMA)), "field_count"
        )
        .when(has_invalid_number, "bad_number")
        .otherwise(ACCEPTED)
    )
    typed_cols = {
        field.name: when(is_accepted(), raw_values[field.name].try_cast(field.dataType))
        for field in _LOG_SCHEMA
    }
    split_df = messages.withColumn("_fields", prevent_inlining(split("line", "\t")))
    return (
        split_df.withColumn("status", prevent_inlining(status))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def is_accepted() -> Column:
    """Return a predicate matching successfully parsed lines."""
    return col("status") == ACCEPTED


def received_date() -> Column:
    """Return the date the queue received a message, which is the same across redeliveries."""
    return col("received_at").cast("date").alias("received_date")


def parse_valid_actions(messages: DataFrame) -> DataFrame:
    """Parse valid lines into log rows with ``message_id`` and ``received_at``. Redeliveries are not deduplicated."""
    return (
        parse_lines(messages)
        .where(is_accepted())
        .select("message_id", "received_at", *_LOG_SCHEMA.names)
    )


def parse_deduplicated_actions(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, then apply :func:`parse_valid_actions`. Identical lines with different IDs are all kept."""
    return parse_valid_actions(messages.distinct())


def parse_on_time_actions(messages: DataFrame) -> DataFrame:
    """Parse valid lines and add their event ``time``, excluding historical replays. Redeliveries are not deduplicated.

    An action is on time if its event time is at most two hours before or after ``received_at``.
    """
    bounds = (
        add_seconds(col("received_at"), sign * ON_TIME_SECONDS) for sign in (-1, 1)
    )
    actions = parse_valid_actions(messages).withColumn(
        "time", prevent_inlining(action_time())
    )
    return actions.where(col("time").between(*bounds))
