"""Match ordered products with their payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from shoptrail.functions.lists import ids
from shoptrail.operators.timeline import asof_join


def explode_products(actions: DataFrame, action_type: str, *columns: str) -> DataFrame:
    """Explode timestamped actions into distinct rows of ``columns``, ``product_id`` and ``<action_type>_time``.

    ``action_type`` must be ``"order"`` or ``"pay"``.
    """
    product_ids = col(f"{action_type}_product_ids")
    return (
        actions.where(product_ids.isNotNull())
        .select(
            *columns,
            explode(ids(product_ids)).alias("product_id"),
            col("time").alias(f"{action_type}_time"),
        )
        .distinct()
    )


def with_next_payment(
    orders: DataFrame, payments: DataFrame, buyer_col: str
) -> DataFrame:
    """Add ``pay_time``, the time of the same buyer's first payment for the product at or after ``order_time``."""
    return asof_join(
        orders,
        payments,
        [buyer_col, "product_id"],
        "order_time",
        "pay_time",
        forward=True,
    )
