"""Request validation, scoring, retention routing and prompts on made-up requests."""

import datetime as dt
import json
import os

import pytest

from parcelstat.operators import requests as req
from parcelstat.operators.trees import TreeEnsemble
from parcelstat.schemas import FEATURES, RISK_REQUESTS
from tests.test_trees import COLS, SMALL_MODEL

EXAMPLE = dict(zip(FEATURES, [12.0, -2.5, 0, 1, 150.0, 15.5, 500.0, 2.0, 500.0]))


def _body(**changes):
    values = {**EXAMPLE, **changes}
    return json.dumps({k: v for k, v in values.items() if v is not _MISSING})


_MISSING = object()

BODIES = {
    # id: (body, valid)
    1: (_body(), True),
    2: (_body(extra_field="x"), True),
    3: (_body(total_order_value="150.0"), True),
    4: (_body(items_count=1.0), True),
    5: (_body(is_delayed=7), True),
    6: (_body(avg_photos_qty=_MISSING), False),
    7: (_body(avg_photos_qty=None), False),
    8: (_body(total_order_value="abc"), False),
    9: (_body(items_count=1.5), False),
    10: (_body().replace('"avg_photos_qty": 2.0', '"avg_photos_qty": NaN'), False),
    11: (_body()[:40], False),
    12: ("", False),
    13: (None, False),
    14: ("[1, 2, 3]", False),
    15: (_body(total_freight_value="Infinity"), False),
    16: (json.dumps(dict(reversed(list(EXAMPLE.items())))), True),
    17: (_body(avg_product_weight=True), False),
    18: (_body(is_delayed=7, delivery_diff_days=5.0, items_count=4), True),
    19: (_body(items_count=1e30), True),
    20: (_body(items_count=-2.5), False),
}


def _requests(spark, bodies=BODIES):
    t = dt.datetime(2024, 1, 1)
    rows = [(rid, f"order{rid}", t, t, body) for rid, (body, _) in sorted(bodies.items())]
    return spark.createDataFrame(rows, RISK_REQUESTS)


def _model():
    return TreeEnsemble.from_rows([dict(zip(COLS, r)) for r in SMALL_MODEL])


def test_validation(spark):
    out = {r["request_id"]: r for r in req.validate_requests(_requests(spark)).collect()}
    for rid, (_, valid) in BODIES.items():
        assert out[rid]["is_valid"] is valid, rid
        assert (len(out[rid]["errors"]) == 0) is valid, rid
        if not valid:
            assert all(out[rid][f] is None for f in FEATURES)
    assert out[3]["total_order_value"] == 150.0 and out[5]["is_delayed"] == 7.0
    assert out[9]["errors"] == ["items_count: not a whole number"]


def test_scoring_and_routing(spark):
    scored = req.score_requests(req.validate_requests(_requests(spark)), _model())
    out = {r["request_id"]: r for r in req.responses(req.attach_retention(scored)).collect()}
    assert out[1]["churn_probability"] == 0.1978 and out[1]["is_high_risk"] is False
    assert out[1]["retention_strategy"] == req.NO_ACTION_TEXT and out[1]["status"] == "success"
    assert out[5]["is_high_risk"] is False
    assert out[18]["is_high_risk"] is True and out[18]["retention_strategy"] == req.NOT_CONFIGURED_TEXT
    assert out[8]["status"] == "error" and out[8]["error"] and out[8]["churn_probability"] is None


def test_threshold_applies_before_rounding(spark):
    # A one-leaf model whose probability is 0.49996: reported as 0.5, still low risk.
    import math

    margin = 0.5 * math.log(0.49996 / (1 - 0.49996))
    model = TreeEnsemble.from_rows([dict(zip(COLS, (0, 1.0, 0, None, None, None, None, margin, 1.0)))])
    scored = req.score_requests(req.validate_requests(_requests(spark, {1: BODIES[1]})), model).first()
    assert scored["churn_probability"] == 0.5 and scored["is_high_risk"] is False


def _calls_counter():
    calls = []

    def factory():
        def generate(prompt):
            calls.append(prompt)
            if "delayed: 7" in prompt:
                raise RuntimeError("made-up generator failure for the test")
            return "   padded offer text   "

        return generate

    return factory


def test_generator_only_for_high_risk(spark):
    bodies = {1: BODIES[1], 2: (_body(is_delayed=1, delivery_diff_days=5.0, items_count=4), True),
              18: BODIES[18], 8: BODIES[8]}
    scored = req.score_requests(req.validate_requests(_requests(spark, bodies)), _model())
    out = {r["request_id"]: r for r in req.responses(req.attach_retention(scored, _calls_counter())).collect()}
    assert out[1]["retention_strategy"] == req.NO_ACTION_TEXT
    assert out[2]["retention_strategy"] == "padded offer text" and out[2]["error"] is None
    assert out[18]["retention_strategy"] == req.GENERATION_FAILED_TEXT and out[18]["status"] == "success"
    assert "RuntimeError" in out[18]["error"]
    assert out[8]["status"] == "error" and out[8]["retention_strategy"] is None


def test_prompt_holds_the_facts(spark):
    bodies = {2: (_body(is_delayed=1, delivery_diff_days=5.0, items_count=4), True)}
    scored = req.score_requests(req.validate_requests(_requests(spark, bodies)), _model())
    row = req.retention_prompts(scored).first()
    assert row["probability_percent"] == "76.85%"
    for text in ["76.85%", "12.0", "5.0", "4", "150.0", "15.5"]:
        assert text in row["prompt"]


@pytest.mark.parametrize("p,text", [(0.73406, "73.41%"), (0.73405, "73.41%"), (0.5, "50.00%"), (1.0, "100.00%")])
def test_percent_text_rounds_half_up(spark, p, text):
    from pyspark.sql import functions as F

    assert spark.range(1).select(req.percent_text(F.lit(p)).alias("t")).first()["t"] == text


def test_quarantine_and_offers_on_tables(spark, sf001, scratch):
    import os

    from parcelstat.plans import requests as plans

    quarantine = plans.request_quarantine(spark, sf001, output_path=os.path.join(scratch, "q")).collect()
    checked = plans.validate_requests(spark, sf001)
    invalid = checked.where("NOT is_valid").count()
    assert len(quarantine) == invalid
    assert all(len(r["reasons"]) > 0 for r in quarantine)
    raw = {r["request_id"]: r["body"] for r in spark.read.parquet(os.path.join(sf001, "risk_requests.parquet")).collect()}
    assert all(raw[r["request_id"]] == r["body"] for r in quarantine)
    offers = plans.retention_offer_generation(spark, sf001).collect()
    high = plans.score_batch(spark, sf001).where("status = 'success' AND is_high_risk").count()
    assert len(offers) == high
    assert all(r["retention_strategy"] and r["retention_strategy"] == r["retention_strategy"].strip() for r in offers)


def test_prompt_prints_numbers_plainly(spark):
    bodies = {2: (_body(is_delayed=1, delivery_diff_days=5.0, total_order_value=12345678.912, total_freight_value=0.0001), True)}
    scored = req.score_requests(req.validate_requests(_requests(spark, bodies)), _model())
    prompt = req.retention_prompts(scored).first()["prompt"]
    assert " 12345678.912," in prompt and " 0.0001 " in prompt


def test_body_is_exactly_one_json_object(spark):
    good = _body()
    bodies = {1: (good, True), 2: (good + " trailing", False), 3: (good + good, False), 4: (f"{good},{good}", False), 5: (good.replace('"', "'"), False), 6: (f"[{good}]", False), 7: (f" {good}\n", True)}
    out = {r["request_id"]: r["is_valid"] for r in req.validate_requests(_requests(spark, bodies)).collect()}
    assert out == {k: valid for k, (_, valid) in bodies.items()}


def test_text_after_the_object_is_refused(spark):
    good = _body()
    tails = ["", "  ", "]", "] any text", "],", ", {}", '] [{"a": "b"}', ',{"1":""}]', "}", " x"]
    bodies = {i: (good + tail, i < 2) for i, tail in enumerate(tails)} | {98: (f"[{good}]", False), 99: (f"{good}]]", False)}
    out = {r["request_id"]: r["is_valid"] for r in req.validate_requests(_requests(spark, bodies)).collect()}
    assert out == {k: valid for k, (_, valid) in bodies.items()}


def test_generator_reads_requests_once(spark, sf001):
    from parcelstat.plans.common import stored_model
    from parcelstat.plans.requests import score_requests_frame

    model = stored_model(spark, sf001)
    rows = spark.read.parquet(os.path.join(sf001, "risk_requests.parquet")).dropDuplicates(["request_id"])
    out = score_requests_frame(rows, model, req.template_drafter)
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    plain = {r.request_id: r for r in score_requests_frame(rows, model).collect()}
    for r in out.collect():
        same = plain[r.request_id]
        assert (r.churn_probability, r.is_high_risk, r.status, r.error) == (same.churn_probability, same.is_high_risk, same.status, same.error)
        assert r.retention_strategy.startswith("We are sorry") if r.is_high_risk else r.retention_strategy == same.retention_strategy
