"""Training on the tables: reproducible fits, exact AUC, node extraction, SHAP, save and load."""

import math
import os

import pytest
from pyspark.sql import functions as F

from parcelstat.operators import gbt
from parcelstat.operators.curves import roc_auc
from parcelstat.operators.shap import shap_long
from parcelstat.plans import analysis, modeling, requests
from parcelstat.schemas import FEATURES

SMALL = gbt.GbtParams(n_estimators=6, max_depth=3)


def test_trial_draws_are_seeded_and_in_range():
    a, b = gbt.draw_trials(10, 42), gbt.draw_trials(10, 42)
    assert a == b and a != gbt.draw_trials(10, 7)
    for p in a:
        assert 50 <= p.n_estimators <= 150 and 3 <= p.max_depth <= 7
        assert 0.01 <= p.learning_rate <= 0.2 and 0.6 <= p.subsample <= 1.0 and 0.6 <= p.colsample_bytree <= 1.0


def test_exact_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.1), (0, 0.7)]
    df = spark.createDataFrame(rows, "is_low_rating int, probability double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert roc_auc(df).first()["roc_auc"] == pytest.approx(brute)
    one_class = spark.createDataFrame([(1, 0.3)], "is_low_rating int, probability double")
    assert roc_auc(one_class).first()["roc_auc"] is None


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    split = modeling.split_frames(spark, sf001)
    return split, modeling.fitted_model(spark, sf001, params=SMALL)


def test_fit_is_reproducible(spark, sf001, fitted):
    split, model = fitted
    again = gbt.fit(split.train, SMALL)
    a = gbt.positive_probability(model, split.validation).select("probability").collect()
    b = gbt.positive_probability(again, split.validation).select("probability").collect()
    assert a == b
    assert all(0.0 <= r["probability"] <= 1.0 for r in a)


def test_node_table_scores_like_mllib_and_shap_adds_up(spark, fitted):
    split, model = fitted
    ensemble = gbt.ensemble_of(spark, model)
    mine = ensemble.score(split.validation).select("order_id", "margin", "probability")
    theirs = gbt.positive_probability(model, split.validation).select("probability").collect()
    ours = mine.collect()
    assert [r["probability"] for r in ours] == pytest.approx([r["probability"] for r in theirs], abs=1e-12)
    keyed = split.validation.withColumn("rid", F.monotonically_increasing_id())
    shap = shap_long(keyed, ensemble, ["rid"]).groupBy("rid").agg(
        (F.first("base_value") + F.sum("shap_value")).alias("total")
    )
    margins = ensemble.score(keyed).select("rid", "margin")
    worst = shap.join(margins, "rid").select(F.max(F.abs(F.col("total") - 2 * F.col("margin")))).first()[0]
    assert worst < 1e-9


def test_roundtrip_and_missing_model(spark, sf001, fitted, scratch):
    path = os.path.join(scratch, "model")
    out = modeling.model_roundtrip(spark, sf001, model_path=path, params=SMALL)
    worst = out.select(F.max(F.abs(F.col("probability_before") - F.col("probability_after")))).first()[0]
    assert worst <= 1e-12
    with pytest.raises(modeling.ModelNotFoundError):
        modeling.load_model(spark, os.path.join(scratch, "nowhere"))


def test_requests_are_scored_with_the_saved_model(spark, sf001, fitted, scratch):
    _, model = fitted
    path = modeling.save_model(model, os.path.join(scratch, "model"))
    stored = {(r["request_id"], r["status"]) for r in requests.score_batch(spark, sf001).collect()}
    answers = requests.score_batch(spark, sf001, model_path=path).collect()
    assert {(r["request_id"], r["status"]) for r in answers} == stored
    inputs = requests.validate_requests(spark, sf001).where("is_valid").distinct()
    expected = {r["request_id"]: r["probability"] for r in gbt.positive_probability(model, inputs).collect()}
    for r in answers:
        if r["status"] == "success":
            assert r["churn_probability"] == pytest.approx(expected[r["request_id"]], abs=5.1e-5)
            assert r["is_high_risk"] == (expected[r["request_id"]] >= 0.5)
        else:
            assert r["churn_probability"] is None and r["is_high_risk"] is None
    with pytest.raises(modeling.ModelNotFoundError):
        requests.score_batch(spark, sf001, model_path=os.path.join(scratch, "nowhere"))


def test_attributions_explain_the_log_odds(spark, fitted):
    split, model = fitted
    rows = modeling.explained(spark, model, split.validation).collect()
    assert len(rows) == 9 * split.n_validation
    for k in range(0, len(rows), 9):
        p = rows[k]["probability"]
        assert rows[k]["base_value"] + sum(r["shap_value"] for r in rows[k : k + 9]) == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_training_writes_model_trials_attributions_and_metrics(spark, sf001, scratch, monkeypatch):
    trials = [SMALL, gbt.GbtParams(n_estimators=3, max_depth=2)]
    monkeypatch.setattr(gbt, "draw_trials", lambda n, seed: trials)
    table = modeling.train_and_explain(spark, sf001, output_dir=scratch).collect()
    best = [r for r in table if r["is_best"]]
    assert len(table) == 2 and len(best) == 1 and best[0]["roc_auc"] == max(r["roc_auc"] for r in table)
    metrics = spark.read.parquet(f"{scratch}/metrics").first()
    p_value = analysis.delay_impact_report(spark, sf001).first()["p_value_mann_whitney"]
    assert metrics["mann_whitney_p_value"] == pytest.approx(p_value)
    assert metrics["best_trial"] == best[0]["trial"] and metrics["roc_auc"] > 0.5
    assert spark.read.parquet(f"{scratch}/shap_values").count() == 9 * metrics["n_validation"]
    assert spark.read.parquet(f"{scratch}/shap_summary").count() == 9
    assert modeling.load_model(spark, f"{scratch}/model").stages


def test_search_reads_its_split_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        reads.add(1)
        return float(x % 17)

    rows = spark.range(400).select(
        (F.col("id") % 3 == 0).cast("int").alias("is_low_rating"),
        *[(counted("id") if i == 0 else (F.col("id") % (i + 2)).cast("double")).alias(f) for i, f in enumerate(FEATURES)],
    )
    trials = [gbt.GbtParams(n_estimators=2, max_depth=2), gbt.GbtParams(n_estimators=2, max_depth=3)]
    found = gbt.random_search(rows, rows.limit(0), trials)
    assert reads.value == 400 and found.aucs == [None, None]


def test_concurrent_fits_are_bounded_by_their_rows(spark, fitted, monkeypatch):
    split, _ = fitted
    active, most, fit = [], [], gbt.fit_assembled

    def watched(*args):
        active.append(1)
        most.append(len(active))
        try:
            return fit(*args)
        finally:
            active.pop()

    monkeypatch.setattr(gbt, "fit_assembled", watched)
    monkeypatch.setattr(gbt, "ROWS_IN_TRAINING", split.n_train)
    gbt.random_search(split.train, split.validation, [gbt.GbtParams(n_estimators=2, max_depth=2)] * 3)
    assert most == [1, 1, 1]


def test_partitions_follow_from_the_rows_and_grow_before_they_multiply():
    assert [gbt.training_partitions(n) for n in (0, 1, 100_000, 100_001, 1_200_000, 3_500_000, 24_000_001)] == [1, 1, 1, 2, 12, 12, 13]
