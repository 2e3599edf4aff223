"""Drift of the model's inputs, the retention campaign, retraining, and types found in CSV files."""

import bisect
import os

import pytest

from parcelstat.operators.drift import sample_distances
from parcelstat.operators.requests import GENERATION_FAILED_TEXT
from parcelstat.plans import frozen
from parcelstat.plans.campaign import retention_campaign
from parcelstat.plans.exports import exported_tables
from parcelstat.plans.upkeep import request_feature_drift, retrain_and_promote
from parcelstat.schemas import FEATURES
from parcelstat.sources.csv import column_types, read_csv_text, write_csv_export
from parcelstat.sources.tables import MissingTablesError, SchemaMismatchError


def _distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect.bisect_right(a, v) / len(a) - bisect.bisect_right(b, v) / len(b)) for v in a + b)


def test_distances_equal_brute_force(spark):
    first = [(float(i % 7), -1.0 * i, 1.0) for i in range(40)]
    second = [(float(i % 5), 100.0 + i, None) for i in range(30)]
    names = "x double, y double, z double"
    got = {r["feature"]: r for r in sample_distances(spark.createDataFrame(first, names), spark.createDataFrame(second, names), ["x", "y", "z"]).collect()}
    assert got["x"]["ks_statistic"] == pytest.approx(_distance([r[0] for r in first], [r[0] for r in second]))
    assert got["y"]["ks_statistic"] == 1.0
    assert got["x"]["mean2"] == pytest.approx(2.0)
    assert (got["z"]["n1"], got["z"]["n2"], got["z"]["mean2"], got["z"]["ks_statistic"]) == (40, 0, None, None)


def test_drift_covers_all_inputs(spark, sf001):
    rows = request_feature_drift(spark, sf001).collect()
    assert {r["feature"] for r in rows} == set(FEATURES)
    assert all(0 <= r["ks_statistic"] <= 1 and r["n_requests"] > 0 for r in rows)


def test_campaign_writes_once_to_each_buyer_at_risk(spark, sf001):
    got = retention_campaign(spark, sf001).toPandas()
    people = spark.read.parquet(os.path.join(sf001, "shoppers.parquet")).select("customer_id", "customer_unique_id")
    orders = frozen.scored_orders(spark, sf001).join(people, "customer_id").toPandas()
    last = orders.sort_values(["purchase_time", "order_id"]).groupby("customer_unique_id").tail(1)
    want = last[last["probability"] >= 0.5]
    assert len(want) and dict(zip(got["customer_unique_id"], got["order_id"])) == dict(zip(want["customer_unique_id"], want["order_id"]))
    assert len(got) == len(want) and (got["message"] == got["message"].str.strip()).all()


def test_campaign_goes_on_when_the_generator_fails(spark, sf001):
    def broken():
        def draft(prompt):
            raise RuntimeError("no answer")
        return draft

    texts = {r["message"] for r in retention_campaign(spark, sf001, generator_factory=broken).select("message").collect()}
    assert texts == {GENERATION_FAILED_TEXT}


def test_promotion_adds_a_version_only_when_better(spark, sf001, scratch):
    registry = os.path.join(scratch, "registry")
    for _ in range(2):
        row = retrain_and_promote(spark, sf001, registry_dir=registry, trials=1).first()
    log = spark.read.parquet(f"{registry}/decisions").collect()
    versions = [x for x in os.listdir(registry) if x.startswith("version-")]
    assert row["promoted"] == (row["retrained_roc_auc"] > row["stored_roc_auc"])
    assert row["stored_roc_auc"] == pytest.approx(frozen.roc_auc_frozen(spark, sf001).first()["roc_auc"])
    assert len(log) == 2 and len(versions) == sum(r["promoted"] for r in log)


def test_files_are_bound_by_their_own_header(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    rows = spark.createDataFrame([("01", 5, "1.50", None), ("02", None, "-2", "a\n\"b\", c")], "code string, n int, x string, note string")
    write_csv_export(rows, path)
    write_csv_export(rows.select("note", "x", "n", "code"), path, mode="append")
    got = read_csv_text(spark, path)
    want = [("01", "5", "1.50", None), ("02", None, "-2", "a\n\"b\", c")] * 2
    assert sorted(map(tuple, got.select("code", "n", "x", "note").collect())) == sorted(want)
    types = {r["column_name"]: (r["inferred_type"], r["null_count"], r["row_count"]) for r in column_types(got).collect()}
    assert types == {"code": ("string", 0, 4), "n": ("bigint", 2, 4), "x": ("double", 0, 4), "note": ("string", 2, 4)}
    write_csv_export(rows.withColumnRenamed("x", "y"), path, mode="append")
    with pytest.raises(Exception, match=SchemaMismatchError.__name__):
        read_csv_text(spark, path).collect()


def test_absent_exports_are_named_together(spark, scratch):
    with pytest.raises(MissingTablesError) as err:
        exported_tables(spark, scratch)
    assert len(err.value.missing) == 6
