"""Streaming job that matches orders to their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.functions.clock import HOUR, MINUTE, seconds_between, time_slot_index
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.payments import explode_products, with_next_payment
from shoptrail.plans.upkeep.journal import MessageJournal
from shoptrail.schemas import FEED
from shoptrail.sources.feed import parse_on_time_actions
from shoptrail.sources.tables import stream_table
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.scratch import resolve_output_folder
from shoptrail.streaming.runner import CATCH_UP, StreamOptions, run_stream

PAYMENT_WINDOW_SECONDS = 30 * MINUTE

# Must be at least PAYMENT_WINDOW_SECONDS, so that a payment falls in the same partition as its order or the next one.
_PARTITION_SECONDS = 2 * HOUR

_ORDER_SCHEMA = "message_id long, product_id long, session_id string, order_time timestamp_ntz, pay_time timestamp_ntz"
_PAYMENT_SCHEMA = "session_id string, product_id long, pay_time timestamp_ntz"
_ORDER_KEY = ("session_id", "product_id", "order_time")


def _shift_partitions(partitions: set[int], offset: int) -> set[int]:
    return {partition + offset for partition in partitions}


def _get_earliest_payments(orders: DataFrame) -> DataFrame:
    return orders.groupBy("message_id", *_ORDER_KEY).agg(
        F.min("pay_time").alias("pay_time")
    )


class OrderPaymentStore:
    """Stores and matches orders and payments, either of which may arrive first.

    A stream-stream join would pair each order with all of its payments and delay unpaid orders until the
    watermark passes. This store writes every order immediately and finds its payment with an as-of join.
    Each batch reads only the time partitions around its rows and writes only new or updated orders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        order_partition, payment_partition = (
            time_slot_index(col(time_col), _PARTITION_SECONDS)
            for time_col in ("order_time", "pay_time")
        )
        self._journal = MessageJournal(spark, folder)
        self._orders = BatchTable(
            spark,
            f"{folder}/ordered_product",
            _ORDER_SCHEMA,
            _get_earliest_payments,
            order_partition,
        )
        self._payments = BatchTable(
            spark,
            f"{folder}/paid_product",
            _PAYMENT_SCHEMA,
            DataFrame.distinct,
            payment_partition,
        )

    def read(self) -> DataFrame:
        """Return one row per message and ordered product, with a null ``pay_time`` if unpaid."""
        return self._orders.read()

    def add(self, actions: DataFrame) -> None:
        """Store the orders and payments from new messages and update the matches in the affected partitions."""
        self._journal.merge_once(actions.distinct(), self._settle)

    def _settle(self, batch: int, actions: DataFrame) -> None:
        new_orders = explode_products(
            actions, "order", "message_id", "session_id"
        ).withColumn("is_new", lit(True))
        new_payments = explode_products(actions, "pay", "session_id")
        self._payments.add(batch, new_payments)
        self._orders.begin(batch)

        payment_partitions = self._payments.parts_of(new_payments)
        rematch_partitions = payment_partitions | _shift_partitions(
            payment_partitions, -1
        )
        affected_partitions = self._orders.parts_of(new_orders) | rematch_partitions
        stored_orders = self._orders.read(
            rematch_partitions, before=batch
        ).withColumnRenamed("pay_time", "stored_pay_time")
        orders = stored_orders.unionByName(new_orders, allowMissingColumns=True)
        payments = self._payments.read(
            affected_partitions | _shift_partitions(affected_partitions, 1)
        )
        matches = with_next_payment(
            orders.select(*_ORDER_KEY).distinct(), payments, "session_id"
        )
        matches_in_window = matches.where(
            seconds_between(col("order_time"), col("pay_time"))
            <= PAYMENT_WINDOW_SECONDS
        )
        is_changed = col("is_new") | ~col("pay_time").eqNullSafe(col("stored_pay_time"))
        self._orders.write(
            batch,
            lookup_join(orders, matches_in_window, _ORDER_KEY, "left").where(
                is_changed
            ),
        )


def stream_order_payments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Match each ordered product to its first payment in the same session within 30 minutes, keeping unpaid orders."""
    has_products = (
        col("order_product_ids").isNotNull() | col("pay_product_ids").isNotNull()
    )
    actions = (
        parse_on_time_actions(
            stream_table(spark, source, FEED, options.files_per_batch)
        )
        .where(col("session_id").isNotNull() & has_products)
        .select(
            "message_id",
            "received_at",
            "session_id",
            "time",
            "order_product_ids",
            "pay_product_ids",
        )
    )
    folder = f"{resolve_output_folder(spark, output)}/order_book"
    store = OrderPaymentStore(spark, folder)
    run_stream(actions, folder, lambda _, batch_df: store.add(batch_df), options)
    return store.read()
