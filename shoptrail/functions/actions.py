"""Column expressions for parsing and classifying rows of the raw action log.

The log has no action type column. The type is inferred from the populated payload fields, so a row can have
several types at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from shoptrail.functions.clock import valid_date, valid_time
from shoptrail.functions.lists import has_id, ids

ACTION_TYPES = ("click", "order", "pay")


def is_typed(log_df: DataFrame) -> bool:
    """Check whether the log has the typed schema, with timestamps and id lists already parsed."""
    return ("action_time", "timestamp_ntz") in log_df.dtypes


def log_date() -> Column:
    """Return the date on which the server logged the row, or null if invalid."""
    return valid_date(col("date"))


def action_time() -> Column:
    """Return the event timestamp, or null if invalid."""
    return valid_time(col("action_time"))


def keyword() -> Column:
    """Return the search keyword, or null if the field is null or empty."""
    return when(col("search_keyword") != "", col("search_keyword"))


def is_search() -> Column:
    """Check whether the row has a non-empty search keyword."""
    return col("search_keyword").isNotNull() & (col("search_keyword") != "")


def is_click() -> Column:
    """Check whether the row has a clicked category. Category id 0 is valid."""
    return col("click_category_id").isNotNull()


def is_order() -> Column:
    """Check whether the row has at least one valid order category id."""
    return has_id(col("order_category_ids"))


def is_payment() -> Column:
    """Check whether the row has at least one valid payment category id."""
    return has_id(col("pay_category_ids"))


def ids_by_action_type(entity: str, typed: bool = False) -> Column:
    """Return one id array for each of ``ACTION_TYPES``. ``entity`` is ``"category"`` or ``"product"``."""
    click_id = col(f"click_{entity}_id")
    id_lists = [col(f"{action}_{entity}_ids") for action in ("order", "pay")]
    return array(
        when(click_id.isNotNull(), array(click_id)),
        *(id_lists if typed else map(ids, id_lists)),
    )
