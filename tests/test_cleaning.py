"""Delivery arithmetic, the delivered filter and the training roll-up on hand-made orders."""

import datetime as dt

import pytest

from parcelstat.operators.cleaning import cleaned_orders, cleaned_products
from parcelstat.operators.orders import order_rollup, training_table
from parcelstat.schemas import CATEGORY_NAMES, ORDER_LINES, ORDER_REVIEWS, PRODUCTS, SHOP_ORDERS

T = dt.datetime


def _orders(spark):
    rows = [
        # order, status, purchased, delivered, estimated
        ("o1", "delivered", T(2018, 1, 1, 23), T(2018, 1, 2, 1), T(2018, 1, 10)),
        ("o2", "delivered", T(2018, 1, 1), T(2018, 1, 10, 9), T(2018, 1, 10)),
        ("o3", "delivered", T(2018, 1, 1), T(2018, 1, 7, 12), T(2018, 1, 10)),
        ("o4", "delivered", T(2018, 1, 1), None, T(2018, 1, 10)),
        ("o5", "delivered", T(2018, 1, 20), None, T(2018, 2, 1)),
        ("o6", "delivered", T(2018, 1, 1, 9), T(2018, 3, 17, 10), None),
        ("o7", "canceled", T(2018, 1, 1), T(2018, 1, 3), T(2018, 1, 10)),
        ("o8", "delivered", T(2018, 1, 1), T(2018, 1, 10), T(2018, 1, 10)),
        ("o9", "Delivered ", T(2018, 1, 1), T(2018, 1, 3), T(2018, 1, 10)),
        ("o10", "delivered", T(2018, 3, 1), T(2018, 1, 29, 12), T(2018, 3, 10)),
    ]
    full = [(o, "c" + o, s, p, None, None, d, e) for o, s, p, d, e in rows]
    return spark.createDataFrame(full, SHOP_ORDERS)


def test_cleaned_orders_edge_cases(spark):
    out = {r["order_id"]: r for r in cleaned_orders(_orders(spark), "2018-02-01").collect()}
    assert set(out) == {"o1", "o2", "o3", "o4", "o5", "o6", "o8", "o10"}
    expect = {
        "o1": (0, -7, 0),     # 2 hours across midnight is no day
        "o2": (9, 0, 1),      # nine hours late: flag 1, deviation 0
        "o3": (6, -2, 0),     # truncation toward zero
        "o4": (None, None, 1),  # overdue without a delivery time
        "o5": (None, None, 0),  # estimate equals as_of
        "o6": (75, None, 0),  # no estimate
        "o8": (9, 0, 0),      # exactly on time
        "o10": (-30, -39, 0),  # delivered 30.5 days before purchase
    }
    for oid, (days, diff, delayed) in expect.items():
        r = out[oid]
        assert (r["actual_delivery_days"], r["delivery_diff_days"], r["is_delayed"]) == (days, diff, delayed), oid


def test_cleaned_orders_default_as_of_is_today(spark):
    out = {r["order_id"]: r["is_delayed"] for r in cleaned_orders(_orders(spark)).collect()}
    assert out["o5"] == 1


def _products(spark):
    products = spark.createDataFrame(
        [
            ("p1", "casa", 10, 400, 2, 1000, 1, 1, 1),
            ("p2", "jogos", 12, 600, 4, None, None, None, None),
            ("p3", None, None, None, None, None, None, None, None),
            ("p4", "CASA", 5, 5, 5, 5, 5, 5, 5),
        ],
        PRODUCTS,
    )
    names = spark.createDataFrame([("casa", "home"), ("unused", "never")], CATEGORY_NAMES)
    return products, names


def test_cleaned_products(spark):
    products, names = _products(spark)
    out = {r["product_id"]: r for r in cleaned_products(products, names).collect()}
    assert [out[p]["product_category"] for p in ["p1", "p2", "p3", "p4"]] == ["home", "jogos", "unknown", "CASA"]
    assert out["p3"]["product_weight_g"] == 0 and out["p2"]["product_width_cm"] == 0
    assert out["p1"]["product_description_length"] == 400


def test_rollup_and_training_table(spark):
    products, names = _products(spark)
    cp = cleaned_products(products, names)
    co = cleaned_orders(_orders(spark), "2018-02-01")
    reviews = spark.createDataFrame(
        [("r", o, s, None, None, T(2018, 2, 1), T(2018, 2, 2))
         for o, s in [("o1", 5), ("o1", 5), ("o2", 1), ("o2", 4), ("o3", None), ("o4", 1), ("o7", 1)]],
        ORDER_REVIEWS,
    )
    lines = spark.createDataFrame(
        [(o, i, p, "s", T(2018, 1, 1), price, freight) for i, (o, p, price, freight) in enumerate([
            ("o1", "p1", 100, 10.0), ("o1", "p2", 50, 5.5), ("o2", "p3", 20, 3.0), ("o2", "p9", 99, 9.0),
            ("o3", "p1", 10, 1.0), ("o4", "p1", 10, 1.0), ("o8", "p1", 10, 1.0)])],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price int, freight_value double",
    ).selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in ORDER_LINES.fields])
    rolled = {(r["order_id"], r["review_score"]): r for r in order_rollup(co, reviews, lines, cp).collect()}
    assert set(rolled) == {("o1", 5), ("o2", 1), ("o2", 4), ("o3", None), ("o4", 1)}
    o1 = rolled[("o1", 5)]
    assert (o1["items_count"], o1["total_order_value"], o1["total_freight_value"]) == (4, 300.0, 31.0)
    assert (o1["avg_product_weight"], o1["avg_photos_qty"], o1["avg_description_length"]) == (500.0, 3.0, 500.0)
    assert rolled[("o2", 1)]["items_count"] == 1 and rolled[("o2", 1)]["avg_product_weight"] == 0.0
    table = training_table(co, reviews, lines, cp).collect()
    got = sorted((r["order_id"], r["is_low_rating"], r["items_count"]) for r in table)
    assert got == [("o1", 0, 4), ("o2", 0, 1), ("o2", 1, 1), ("o3", 0, 1)]


def test_delivery_days_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [("d1", "c", "delivered", T(2023, 3, 11, 12), None, None, T(2023, 3, 12, 12, 30), T(2023, 3, 12))]
        out = cleaned_orders(spark.createDataFrame(rows, SHOP_ORDERS), "2024-01-01").first()
        # 24.5 hours of wall-clock time is one day even across the daylight-saving change.
        assert out["actual_delivery_days"] == 1 and out["delivery_diff_days"] == 0 and out["is_delayed"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
