"""Shared inputs of the jobs: bound source tables and the cleaned dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelstat.operators import cleaning, orders
from parcelstat.operators.skew import skew_safe_join
from parcelstat.operators.trees import TreeEnsemble
from parcelstat.session import table_path
from parcelstat.sources.tables import load_tables, read_table
from parcelstat.schemas import BOOSTER_NODES

AsOf = str | dt.date | None


def tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, names)


def clean_orders(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return cleaning.cleaned_orders(tables(spark, data_dir, "shop_orders")["shop_orders"], as_of)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "products", "category_names")
    return cleaning.cleaned_products(t["products"], t["category_names"])


def pairs(spark: SparkSession, data_dir: str, as_of: AsOf = None, keep_null_scores: bool = False) -> DataFrame:
    reviews = tables(spark, data_dir, "order_reviews")["order_reviews"]
    return orders.review_delay_pairs(clean_orders(spark, data_dir, as_of), reviews, keep_null_scores)


def training_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = tables(spark, data_dir, "order_reviews", "order_lines")
    return orders.training_table(
        clean_orders(spark, data_dir, as_of), t["order_reviews"], t["order_lines"], clean_products(spark, data_dir)
    )


def rollup_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = tables(spark, data_dir, "order_reviews", "order_lines")
    return orders.order_rollup(
        clean_orders(spark, data_dir, as_of), t["order_reviews"], t["order_lines"], clean_products(spark, data_dir)
    )


def order_feature_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    lines = tables(spark, data_dir, "order_lines")["order_lines"]
    return orders.order_features(clean_orders(spark, data_dir, as_of), lines, clean_products(spark, data_dir))


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order_id, product_category) over lines with a known product, partitioned by order for joins with orders."""
    lines = tables(spark, data_dir, "order_lines")["order_lines"].select("order_id", "order_item_id", "product_id")
    prods = clean_products(spark, data_dir).select("product_id", "product_category")
    joined = skew_safe_join(lines, prods, "product_id", ["order_id", "order_item_id"])
    return joined.select("order_id", "product_category").repartition("order_id").distinct()


def order_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order_id, seller_id) over all order lines, partitioned by order for joins with orders."""
    lines = tables(spark, data_dir, "order_lines")["order_lines"]
    return lines.select("order_id", "seller_id").repartition("order_id").distinct()


def stored_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """The stored tree model; fails (before any request is read) when it is absent."""
    nodes = read_table(spark, table_path(data_dir, "booster_nodes"), BOOSTER_NODES, "booster_nodes")
    return TreeEnsemble.from_node_table(nodes)
