"""Declared schemas of the source tables and the fixed model feature order."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine model inputs, in the order the model was trained on.  The order is
# something training and scoring must agree on.
FEATURES: list[str] = [
    "actual_delivery_days",
    "delivery_diff_days",
    "is_delayed",
    "items_count",
    "total_order_value",
    "total_freight_value",
    "avg_product_weight",
    "avg_photos_qty",
    "avg_description_length",
]

# Inputs that must be whole numbers in a scoring request.
WHOLE_FEATURES: tuple[str, ...] = ("is_delayed", "items_count")

_TS = T.TimestampNTZType()
_STR = T.StringType()
_INT = T.IntegerType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_ORDERS = _schema(
    ("order_id", _STR),
    ("customer_id", _STR),
    ("order_status", _STR),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_LINES = _schema(
    ("order_id", _STR),
    ("order_item_id", _INT),
    ("product_id", _STR),
    ("seller_id", _STR),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", _STR),
    ("order_id", _STR),
    ("review_score", _INT),
    ("review_comment_title", _STR),
    ("review_comment_message", _STR),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

PRODUCTS = _schema(
    ("product_id", _STR),
    ("product_category_name", _STR),
    # The misspelling "lenght" is the source data's own.
    ("product_name_lenght", _INT),
    ("product_description_lenght", _INT),
    ("product_photos_qty", _INT),
    ("product_weight_g", _INT),
    ("product_length_cm", _INT),
    ("product_height_cm", _INT),
    ("product_width_cm", _INT),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", _STR),
    ("product_category_name_english", _STR),
)

SHOPPERS = _schema(
    ("customer_id", _STR),
    ("customer_unique_id", _STR),
    ("customer_zip_code_prefix", _STR),
    ("customer_city", _STR),
    ("customer_state", _STR),
)

RISK_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("order_id", _STR),
    ("sent_at", _TS),
    ("received_at", _TS),
    ("body", _STR),
)

BOOSTER_NODES = _schema(
    ("tree", _INT),
    ("tree_weight", T.DoubleType()),
    ("node", _INT),
    ("feature", _STR),
    ("threshold", T.DoubleType()),
    ("left_child", _INT),
    ("right_child", _INT),
    ("leaf_value", T.DoubleType()),
    ("cover", T.DoubleType()),
)

# The six tables the analysis and training jobs read.
SOURCE_TABLES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "shoppers": SHOPPERS,
}

ALL_TABLES: dict[str, T.StructType] = {
    **SOURCE_TABLES,
    "risk_requests": RISK_REQUESTS,
    "booster_nodes": BOOSTER_NODES,
}
