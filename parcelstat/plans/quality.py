"""Data-quality reports on the source tables: what the cleaning and joins drop or repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.plans import common


def category_translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names without an exact English translation, and their product counts."""
    t = common.tables(spark, data_dir, "products", "category_names")
    names = t["category_names"].select("product_category_name")
    products = t["products"].where(F.col("product_category_name").isNotNull())
    return (
        products.join(names, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def product_attribute_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each product attribute, with the table size, in one pass."""
    products = common.tables(spark, data_dir, "products")["products"]
    columns = [c for c in products.columns if c != "product_id"]
    wide = products.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"), F.col("__total").alias("total_rows"))
        for c in columns
    ])
    return wide.select(F.inline(entries))


def order_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts per status spelling; which the delivered filter keeps or misses."""
    o = common.tables(spark, data_dir, "shop_orders")["shop_orders"]
    agg = o.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    s = F.col("order_status")
    return agg.select(
        "order_status",
        "orders",
        (s == F.lit("delivered")).alias("kept"),
        ((F.lower(F.regexp_replace(s, r"^\s+|\s+$", "")) == F.lit("delivered")) & (s != F.lit("delivered"))).alias("near_delivered"),
    )


def multi_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with two or more review rows: rows, distinct scores and exact copies."""
    reviews = common.tables(spark, data_dir, "order_reviews")["order_reviews"]
    # Copies per distinct whole row first (partial aggregation), then per order.
    whole = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_order = whole.groupBy("order_id").agg(
        F.sum("copies").alias("review_rows"),
        F.count_distinct("review_score").alias("distinct_scores"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_order.where(F.col("review_rows") >= 2).select(
        "order_id",
        F.col("review_rows").cast("long").alias("review_rows"),
        F.col("distinct_scores").cast("long").alias("distinct_scores"),
        (F.col("review_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def reused_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids that appear with two or more different orders."""
    reviews = common.tables(spark, data_dir, "order_reviews")["order_reviews"]
    per_pair = reviews.groupBy("review_id", "order_id").agg(F.count(F.lit(1)).alias("rows"))
    per_id = per_pair.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rows").cast("long").alias("rows")
    )
    return per_id.where(F.col("orders") >= 2)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order or product is missing (the inner joins drop them)."""
    t = common.tables(spark, data_dir, "order_lines", "shop_orders", "products")
    orders = t["shop_orders"].select("order_id", F.lit(True).alias("__order"))
    products = t["products"].select("product_id", F.lit(True).alias("__product"))
    rows = (
        t["order_lines"].select("order_id", "order_item_id", "product_id")
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
    )
    missing_order = F.col("__order").isNull()
    missing_product = F.col("__product").isNull()
    return rows.where(missing_order | missing_product).select(
        "order_id", "order_item_id", "product_id",
        missing_order.alias("missing_order"), missing_product.alias("missing_product"),
    )


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose delivery timestamps contradict their status or each other."""
    o = common.tables(spark, data_dir, "shop_orders")["shop_orders"]
    delivered = F.col("order_delivered_customer_date")
    status = F.col("order_status")
    checks = [
        ("delivered_before_purchase", delivered < F.col("order_purchase_timestamp")),
        ("delivered_without_date", (status == F.lit("delivered")) & delivered.isNull()),
        ("date_without_delivered", delivered.isNotNull() & (status != F.lit("delivered"))),
        ("no_estimate", F.col("order_estimated_delivery_date").isNull()),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return o.select("order_id", "order_status", F.explode(flags).alias("anomaly"))
