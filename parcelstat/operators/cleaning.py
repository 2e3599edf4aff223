"""Cleaned order and product dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.functions.dates import delay_flag, whole_days

# Product attributes whose NULLs cleaning sets to 0, named as they come out.
PRODUCT_ATTRIBUTES: list[tuple[str, str]] = [
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
]

DELIVERED = "delivered"


def cleaned_orders(orders: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Delivered orders with whole-day delivery time, deviation and delay flag.

    Only status exactly ``'delivered'`` is kept (other case or padding is
    not).  The status filter is a plain comparison, so it reaches the Parquet
    scan as a pushed filter.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return orders.where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id",
        "customer_id",
        "order_status",
        purchase.alias("purchase_time"),
        delivered.alias("delivered_to_customer_time"),
        estimated.alias("estimated_delivery_time"),
        whole_days(purchase, delivered).alias("actual_delivery_days"),
        delay_flag(delivered, estimated, as_of).cast("int").alias("is_delayed"),
        whole_days(estimated, delivered).alias("delivery_diff_days"),
    )


def cleaned_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """One row per product: English category (else own name, else 'unknown'),
    NULL numeric attributes set to 0.

    The category lookup matches names exactly (case, spaces and accents
    matter).  It is a left join against a small dimension; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    names = category_names.select("product_category_name", "product_category_name_english")
    joined = products.join(names, on="product_category_name", how="left")
    return joined.select(
        "product_id",
        F.coalesce(
            F.col("product_category_name_english"), F.col("product_category_name"), F.lit("unknown")
        ).alias("product_category"),
        *[F.coalesce(F.col(src), F.lit(0)).cast("int").alias(dst) for src, dst in PRODUCT_ATTRIBUTES],
    )
