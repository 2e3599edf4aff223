"""The salted join equals the plain join, with and without adaptive skew handling."""

from parcelstat.operators.orders import order_baskets
from parcelstat.operators.skew import hot_keys, skew_safe_join
from parcelstat.plans import common
from tests.helpers import rows_of


def test_salted_join_equals_plain_join(spark):
    # One key holds most rows of the large side.
    large = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}", float(i)) for i in range(3000)], "id int, key string, v double"
    )
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), ("none", 4)], "key string, w int")
    assert "hot" in hot_keys(large, "key", sample_fraction=0.5)
    salted = skew_safe_join(large, small, "key", ["id"], salt_buckets=8, force_salting=True)
    plain = large.join(small, "key", "inner")
    assert rows_of(salted.collect()) == rows_of(plain.select(*salted.columns).collect())


def test_baskets_without_adaptive_skew_handling(spark, sf001):
    lines = common.tables(spark, sf001, "order_lines")["order_lines"]
    products = common.clean_products(spark, sf001)
    expected = rows_of(order_baskets(lines, products).collect())
    previous = spark.conf.get("spark.sql.adaptive.skewJoin.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
        assert rows_of(order_baskets(lines, products).collect()) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", previous)


def test_the_dominant_product_is_found(spark, sf01):
    lines = common.tables(spark, sf01, "order_lines")["order_lines"]
    top = lines.groupBy("product_id").count().orderBy("count", ascending=False).first()
    share = top["count"] / lines.count()
    if share > 0.05:
        assert top["product_id"] in hot_keys(lines, "product_id", sample_fraction=0.2)
