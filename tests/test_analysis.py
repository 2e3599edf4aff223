"""Laws of the analysis and explanation jobs that have no reference SQL."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstat.plans import analysis, frozen
from parcelstat.schemas import FEATURES
from tests.helpers import t_distribution


def _pairs(spark, data_dir):
    return analysis.review_delay_pairs(spark, data_dir).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_equals_its_parts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = analysis.delay_impact_report(spark, data_dir).first()
    mw = analysis.mann_whitney_delay_scores(spark, data_dir).first()
    ci = analysis.delivery_days_interval(spark, data_dir).first()
    means = {r["cohort"]: r["avg_score"] for r in analysis.cohort_score_means(spark, data_dir).collect()}
    assert report["u_statistic"] == mw["u_statistic"]
    assert report["z_score"] == pytest.approx(mw["z_score"], rel=1e-12)
    assert report["p_value_mann_whitney"] == pytest.approx(mw["p_value"], rel=1e-9)
    assert report["p_value_mann_whitney"] > 0
    assert report["mean_delivery_days"] == pytest.approx(ci["mean_delivery_days"], rel=1e-12)
    assert report["ci_95_lower"] == pytest.approx(ci["ci_95_lower"], rel=1e-9)
    assert report["avg_score_on_time"] == pytest.approx(means["on_time"])
    assert report["avg_score_delayed"] == pytest.approx(means["delayed"])


def test_rank_test_matches_pair_counting(spark, sf001):
    pairs = _pairs(spark, sf001)
    on = [r["review_score"] for r in pairs if r["cohort"] == "on_time"]
    late = [r["review_score"] for r in pairs if r["cohort"] == "delayed"]
    u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in on for b in late)
    mw = analysis.mann_whitney_delay_scores(spark, sf001).first()
    assert (mw["n_on_time"], mw["n_delayed"], mw["u_statistic"]) == (len(on), len(late), u)
    counts = defaultdict(int)
    for v in on + late:
        counts[v] += 1
    assert mw["tie_term"] == sum(t ** 3 - t for t in counts.values())


def test_interval_matches_numpy(spark, sf001):
    days = np.array([r["actual_delivery_days"] for r in _pairs(spark, sf001) if r["actual_delivery_days"] is not None],
                    dtype=float)
    ci = analysis.delivery_days_interval(spark, sf001).first()
    sem = days.std(ddof=1) / math.sqrt(len(days))
    t = (ci["ci_95_upper"] - days.mean()) / sem
    assert t_distribution(t, len(days) - 1) == pytest.approx(0.975, abs=1e-9)
    assert ci["n"] == len(days)
    assert ci["sem"] == pytest.approx(sem, rel=1e-10)
    assert ci["ci_95_lower"] == pytest.approx(days.mean() - t * sem, rel=1e-10)


def test_state_breakdowns_cover_every_pair(spark, sf001):
    by_state = analysis.delay_impact_by_state(spark, sf001).collect()
    total = sum(r["n_on_time"] + r["n_delayed"] for r in by_state)
    assert total == len(_pairs(spark, sf001))
    intervals = analysis.delivery_days_interval_by_state(spark, sf001).collect()
    assert all(r["n"] >= 1 for r in intervals)
    assert all((r["ci_95_lower"] is None) == (r["n"] < 2) for r in intervals)


def test_category_breakdown_counts_a_category_once_per_review(spark, sf001):
    rows = analysis.delay_impact_by_category(spark, sf001).collect()
    assert len({r["product_category"] for r in rows}) == len(rows)
    pairs = len(_pairs(spark, sf001))
    assert sum(r["n_on_time"] + r["n_delayed"] for r in rows) >= 0.9 * pairs


def test_approx_quantiles_within_rank_error(spark, sf001):
    pairs = _pairs(spark, sf001)
    for r in analysis.approx_delivery_quantiles(spark, sf001).collect():
        values = sorted(p["actual_delivery_days"] for p in pairs
                        if p["cohort"] == r["cohort"] and p["actual_delivery_days"] is not None)
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            first, last = values.index(v) + 1, n - values[::-1].index(v)
            target = q * n
            assert first - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


def test_approx_distinct_buyers(spark, sf01):
    got = {r["customer_state"]: r for r in analysis.approx_distinct_buyers_by_state(spark, sf01).collect()}
    exact = spark.read.parquet(f"{sf01}/shoppers.parquet").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_unique_id").alias("buyers")
    ).collect()
    assert set(got) == {r["customer_state"] for r in exact}
    for r in exact:
        assert got[r["customer_state"]]["customer_rows"] == r["rows"]
        assert abs(got[r["customer_state"]]["approx_buyers"] - r["buyers"]) <= 0.15 * r["buyers"]


def test_shap_jobs_agree(spark, sf001):
    values = frozen.shap_values_frozen(spark, sf001).collect()
    validation = frozen.holdout_split(spark, sf001).where("split = 'validation'").count()
    assert len(values) == validation * len(FEATURES)
    predicted = {}
    for r in frozen.predict_proba_frozen(spark, sf001).collect():
        predicted.setdefault(r["order_id"], set()).add(round(2 * r["margin"], 9))
    totals = defaultdict(float)
    base = {}
    for i in range(0, len(values), len(FEATURES)):
        chunk = values[i:i + len(FEATURES)]
        assert {r["feature"] for r in chunk} == set(FEATURES)
        assert len({r["order_id"] for r in chunk}) == 1
        oid = chunk[0]["order_id"]
        total = chunk[0]["base_value"] + sum(r["shap_value"] for r in chunk)
        assert round(total, 9) in predicted[oid]
    summary = frozen.shap_summary_frozen(spark, sf001).collect()
    assert sorted(r["rank"] for r in summary) == list(range(1, 10))
    top = frozen.shap_top_feature_per_order(spark, sf001).collect()
    assert len(top) == validation
    cohorts = frozen.shap_by_cohort(spark, sf001).collect()
    assert sum(r["rows"] for r in cohorts) == validation * len(FEATURES)
    quant = {r["feature"]: r for r in frozen.approx_shap_quantiles(spark, sf001).collect()}
    for f in FEATURES:
        col = sorted(abs(r["shap_value"]) for r in values if r["feature"] == f)
        n = len(col)
        assert quant[f]["n"] == n
        for q, name in [(0.5, "p50_abs_shap"), (0.9, "p90_abs_shap")]:
            v = quant[f][name]
            first = min(i for i, x in enumerate(col) if x == v) + 1
            last = max(i for i, x in enumerate(col) if x == v) + 1
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


def test_seller_breakdown_matches_pair_counting(spark, sf001):
    rows = {r["seller_id"]: r for r in analysis.delay_impact_by_seller(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").select("order_id", "seller_id").distinct().collect()
    sellers = defaultdict(set)
    for r in lines:
        sellers[r["order_id"]].add(r["seller_id"])
    samples = defaultdict(lambda: ([], []))
    for p in _pairs(spark, sf001):
        for s in sellers.get(p["order_id"], ()):
            samples[s][0 if p["cohort"] == "on_time" else 1].append(p["review_score"])
    assert set(rows) == set(samples)
    for s, (on, late) in samples.items():
        u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in on for b in late)
        assert (rows[s]["n_on_time"], rows[s]["n_delayed"], rows[s]["u_statistic"]) == (len(on), len(late), u)
