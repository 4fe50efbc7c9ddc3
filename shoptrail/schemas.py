"""Schema definitions for the input tables and a task's five result tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shoptrail.functions.buckets import BUCKETS

LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACTION_FIELDS = dict(
    user_id=LONG,
    session_id=TEXT,
    page_id=LONG,
    action_time=TEXT,
    search_keyword=TEXT,
    click_category_id=LONG,
    click_product_id=LONG,
    order_category_ids=TEXT,
    order_product_ids=TEXT,
    pay_category_ids=TEXT,
    pay_product_ids=TEXT,
)
_ACCOUNT_FIELDS = dict(
    username=TEXT, name=TEXT, age=IntegerType(), professional=TEXT, city=TEXT, sex=TEXT
)

ACTION_COLUMNS = tuple(_ACTION_FIELDS)
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
ACCOUNT_COLUMNS = tuple(_ACCOUNT_FIELDS)
PROFILE_COLUMNS = ("age", "professional", "city", "sex")

# Input table names.
LOG = "user_visit_action"
USERS = "user_info"
TASKS = "task"
FEED = "action_feed"
USER_CHANGES = "user_info_change"

INPUT_SCHEMAS = {
    LOG: schema_of(date=TEXT, **_ACTION_FIELDS),
    USERS: schema_of(user_id=LONG, **_ACCOUNT_FIELDS),
    TASKS: schema_of(
        task_id=LONG,
        task_name=TEXT,
        create_time=TEXT,
        start_time=TEXT,
        finish_time=TEXT,
        task_type=TEXT,
        task_status=TEXT,
        task_param=TEXT,
    ),
    FEED: schema_of(message_id=LONG, received_at=TIME, line=TEXT),
    USER_CHANGES: schema_of(
        change_id=LONG,
        changed_at=TIME,
        change_type=TEXT,
        user_id=LONG,
        **_ACCOUNT_FIELDS,
    ),
}

# Result table names. The web platform reads task results from these tables.
SESSION_STATS = "session_aggr_stat"
SESSION_SAMPLE = "session_random_extract"
SESSION_DETAIL = "session_detail"
TOP_CATEGORIES = "top10_category"
TOP_SESSIONS = "top10_session"

RESULT_SCHEMAS = {
    SESSION_STATS: schema_of(
        task_id=LONG,
        session_count=LONG,
        **{f"{bucket.name}_ratio": DoubleType() for bucket in BUCKETS},
    ),
    SESSION_SAMPLE: schema_of(
        task_id=LONG,
        session_id=TEXT,
        start_time=TEXT,
        search_keywords=TEXT,
        click_category_ids=TEXT,
    ),
    SESSION_DETAIL: schema_of(task_id=LONG, **_ACTION_FIELDS),
    TOP_CATEGORIES: schema_of(
        task_id=LONG,
        category_id=LONG,
        click_count=LONG,
        order_count=LONG,
        pay_count=LONG,
    ),
    TOP_SESSIONS: schema_of(
        task_id=LONG, category_id=LONG, session_id=TEXT, click_count=LONG
    ),
}
