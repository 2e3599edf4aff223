"""Running totals, hash split and exact positional split."""

import hashlib
import random

from pyspark.sql import functions as F

from parcelstat.operators.prefix import totals_before
from parcelstat.operators.split import hash_split, ordered_split
from parcelstat.plans.frozen import holdout_split, label_balance_by_split, ordered_holdout_split


def test_totals_before_matches_brute_force(spark):
    rng = random.Random(1)
    rows = {}
    for _ in range(500):
        k = rng.randint(0, 300)
        rows[k] = rows.get(k, 0) + rng.randint(1, 5)
    df = spark.createDataFrame(sorted(rows.items()), "k int, c long")
    out = {r["k"]: r["c_before"] for r in totals_before(df, ["k"], ["c"], num_ranges=7).collect()}
    for k in rows:
        assert out[k] == sum(c for kk, c in rows.items() if kk < k)


def test_hash_split_is_md5_bucket(spark):
    ids = [f"id{i}" for i in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    got = {r["order_id"]: r["split"] for r in hash_split(df).collect()}
    for i in ids:
        bucket = int(hashlib.md5(i.encode()).hexdigest()[:8], 16) % 100
        assert got[i] == ("validation" if bucket >= 80 else "train")


def test_ordered_split_cuts_exactly(spark):
    rng = random.Random(2)
    rows = [(f"o{rng.randint(0, 40):03d}", rng.randint(0, 1)) for _ in range(103)]
    df = spark.createDataFrame(rows, "order_id string, label int")
    out = ordered_split(df, ["order_id", "label"], ["order_id", "label"]).orderBy("row_number").collect()
    assert [r["row_number"] for r in out] == list(range(1, 104))
    assert [(r["order_id"], r["label"]) for r in out] == sorted(rows)
    assert sum(r["split"] == "train" for r in out) == 82


def test_split_laws_on_tables(spark, sf001):
    split = holdout_split(spark, sf001)
    sides = split.groupBy("order_id").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    balance = {r["split"]: r for r in label_balance_by_split(spark, sf001).collect()}
    assert balance["train"]["rows"] + balance["validation"]["rows"] == split.count()
    ordered = ordered_holdout_split(spark, sf001)
    n = ordered.count()
    assert ordered.where("split = 'train'").count() == int(0.8 * n)
