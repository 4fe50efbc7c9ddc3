"""Detect unpaid and overdue orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.functions.actions import action_time
from shoptrail.functions.clock import DAY, add_seconds
from shoptrail.operators.payments import explode_products, with_next_payment
from shoptrail.operators.sessions import timed_actions
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize


def overdue_products(log: DataFrame, grace_seconds: int = DAY) -> DataFrame:
    """Return ordered products that the user did not pay for in any session within the grace period.

    ``paid_later_at`` is the time of the first payment after the deadline. ``still_open`` is true if the log ends
    before the deadline.
    """
    actions = timed_actions(log, "user_id")
    orders = materialize(explode_products(actions, "order", "user_id"))
    payments = materialize(explode_products(actions, "pay", "user_id"))
    deadline = add_seconds(col("order_time"), grace_seconds)
    log_end = log.agg(F.max(action_time())).scalar()
    return (
        with_next_payment(orders, payments, "user_id")
        .where(col("pay_time").isNull() | (col("pay_time") > deadline))
        .select(
            *orders.columns,
            col("pay_time").alias("paid_later_at"),
            (deadline > log_end).alias("still_open")
        )
    )


def unpaid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Report ordered products that were not paid for within a day."""
    return overdue_products(read_log(spark, source))
