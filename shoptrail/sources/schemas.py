"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID, _TEXT = LongType(), StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOG = _build_schema(
    date=_TEXT,
    user_id=_ID,
    session_id=_TEXT,
    page_id=_ID,
    action_time=_TEXT,
    search_keyword=_TEXT,
    click_category_id=_ID,
    click_product_id=_ID,
    order_category_ids=_TEXT,
    order_product_ids=_TEXT,
    pay_category_ids=_TEXT,
    pay_product_ids=_TEXT,
    city_id=_ID,
)
USERS = _build_schema(
    user_id=_ID,
    username=_TEXT,
    name=_TEXT,
    age=IntegerType(),
    professional=_TEXT,
    city=_TEXT,
    sex=_TEXT,
)
PRODUCTS = _build_schema(product_id=_ID, product_name=_TEXT, extend_info=_TEXT)
TASKS = _build_schema(
    task_id=_ID,
    task_name=_TEXT,
    create_time=_TEXT,
    start_time=_TEXT,
    finish_time=_TEXT,
    task_type=_TEXT,
    task_status=_TEXT,
    task_param=_TEXT,
)
FEED = _build_schema(message_id=_ID, received_at=TimestampNTZType(), payload=_TEXT)

BY_TABLE = {
    "user_visit_action": LOG,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "analysis_task": TASKS,
    "action_feed": FEED,
}

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
