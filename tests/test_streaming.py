"""Streaming jobs give the batch result and survive a restart from their checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from parcelstat.plans.analysis import cohort_score_means
from parcelstat.plans.requests import score_batch, validate_requests
from parcelstat.streaming.common import StreamTarget
from parcelstat.streaming.requests import (
    dedup_request_stream,
    score_stream,
    start_score_stream,
    windowed_risk_counts_stream,
)
from parcelstat.streaming.reviews import review_stream_cohort_means
from tests.helpers import rows_of


def test_score_stream_equals_batch_and_restart_adds_nothing(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streamed = score_stream(spark, sf001, out, ckpt)
    batch = score_batch(spark, sf001)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    start_score_stream(spark, sf001, StreamTarget(out, ckpt))
    assert spark.read.parquet(out).count() == batch.count()


def test_dedup_stream_keeps_one_row_per_request(spark, sf001, scratch):
    out = dedup_request_stream(spark, sf001, os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    raw = spark.read.parquet(os.path.join(sf001, "risk_requests.parquet"))
    assert out.count() == raw.select("request_id").distinct().count()
    assert rows_of(out.collect()) == rows_of(raw.distinct().collect())
    again = dedup_request_stream(spark, sf001, os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    assert again.count() == out.count()


def test_windowed_counts_match_batch(spark, sf001, scratch):
    streamed = windowed_risk_counts_stream(spark, sf001, os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    scored = score_batch(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "risk_requests.parquet")).select("request_id", "sent_at").distinct(),
        "request_id",
    )
    expected = scored.groupBy(F.window("sent_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == "success", 1)).alias("valid_requests"),
        F.count(F.when(F.col("is_high_risk"), 1)).alias("high_risk_requests"),
    )
    got = streamed.select("window_start", "requests", "valid_requests", "high_risk_requests")
    assert rows_of(got.collect()) == rows_of(expected.collect())
    valid = validate_requests(spark, sf001).where("is_valid").count()
    assert streamed.agg(F.sum("valid_requests")).first()[0] == valid


def test_review_stream_means_equal_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "o"), os.path.join(scratch, "c")
    streamed = review_stream_cohort_means(spark, sf001, None, out, ckpt)
    assert rows_of(streamed.collect()) == rows_of(cohort_score_means(spark, sf001).collect())
    again = review_stream_cohort_means(spark, sf001, None, out, ckpt)
    assert rows_of(again.collect()) == rows_of(streamed.collect())


def test_score_stream_resumes_on_new_files(spark, sf001, scratch):
    """A folder source: a second run after new files arrive adds exactly the new rows."""
    import shutil

    source = os.path.join(scratch, "data")
    os.makedirs(os.path.join(source, "risk_requests.parquet"))
    shutil.copy(os.path.join(sf001, "booster_nodes.parquet"), os.path.join(source, "booster_nodes.parquet"))
    raw = spark.read.parquet(os.path.join(sf001, "risk_requests.parquet"))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.mode("append").parquet(os.path.join(source, "risk_requests.parquet"))
    target = StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    start_score_stream(spark, source, target)
    n_first = spark.read.parquet(target.output).count()
    assert n_first == first.count()
    second.write.mode("append").parquet(os.path.join(source, "risk_requests.parquet"))
    start_score_stream(spark, source, target)
    out = spark.read.parquet(target.output)
    assert out.count() == raw.count()
    assert rows_of(out.collect()) == rows_of(score_batch(spark, sf001).collect())


def test_stream_with_generator_equals_batch(spark, sf001, scratch):
    from parcelstat.operators.requests import template_drafter

    target = StreamTarget(os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    start_score_stream(spark, sf001, target, generator_factory=template_drafter)
    streamed = spark.read.parquet(target.output)
    batch = score_batch(spark, sf001, generator_factory=template_drafter)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_second_run_with_the_same_output_goes_on(spark, sf001, scratch):
    from parcelstat.streaming.requests import score_stream

    data = os.path.join(scratch, "data")
    os.makedirs(os.path.join(data, "risk_requests.parquet"))
    whole = spark.read.parquet(f"{sf001}/risk_requests.parquet")
    spark.read.parquet(f"{sf001}/booster_nodes.parquet").write.parquet(f"{data}/booster_nodes.parquet")
    for part in (0, 1):
        whole.where(F.col("request_id") % 2 == part).write.mode("append").parquet(f"{data}/risk_requests.parquet")
        found = score_stream(spark, data, output_path=os.path.join(scratch, "answers")).count()
        assert found == score_batch(spark, data).count() > 50 * (part + 1)
    with pytest.raises(ValueError, match="belong together"):
        score_stream(spark, data, output_path=os.path.join(scratch, "answers"), checkpoint_path=os.path.join(scratch, "other"))


@pytest.mark.parametrize("ahead", ["requests", "reviews", "neither"])
def test_outcomes_match_whichever_stream_runs_ahead(spark, scratch, ahead):
    import datetime as dt
    import random

    from parcelstat.operators.trees import TreeEnsemble
    from parcelstat.schemas import FEATURES
    from parcelstat.streaming.outcomes import matched_outcomes, prediction_outcomes
    from tests.test_trees import COLS, SMALL_MODEL

    model = TreeEnsemble.from_rows([dict(zip(COLS, r)) for r in SMALL_MODEL])
    rng, start = random.Random(3), dt.datetime(2023, 1, 1)
    requests, reviews = [], [("o1", 3, start)]
    for i in range(200):  # made-up orders over 200 days, with reviews up to 40 days later
        sent = start + dt.timedelta(days=i)
        requests.append((f"o{i}", sent, *[float(rng.randrange(9)) for _ in FEATURES]))
        for days in rng.sample([-1, 0, 1, 29.9, 30, 30.1, 40], 2):
            reviews += [(f"o{i}", rng.choice([None, 1, 2, 3, 5]), sent + dt.timedelta(days=days))] * rng.choice([1, 1, 2])
    reviews.sort(key=lambda r: r[2])
    tables = {
        "requests": spark.createDataFrame(requests, "order_id string, sent_at timestamp_ntz, " + ", ".join(f"{f} double" for f in FEATURES)).coalesce(1).orderBy("sent_at"),
        "reviews": spark.createDataFrame(reviews, "order_id string, review_score int, review_answer_timestamp timestamp_ntz").coalesce(1).orderBy("review_answer_timestamp"),
    }
    for name in tables:
        os.makedirs(f"{scratch}/{name}")
    times = {"requests": "sent_at", "reviews": "review_answer_timestamp"}

    def arrive(name, first, last):
        rows = tables[name].where((F.col(times[name]) >= F.lit(start + first * dt.timedelta(days=1))) & (F.col(times[name]) < F.lit(start + last * dt.timedelta(days=1))))
        rows.write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        streams = {name: spark.readStream.schema(t.schema).parquet(f"{scratch}/{name}") for name, t in tables.items()}
        return prediction_outcomes(spark, streams["requests"], streams["reviews"], model, f"{scratch}/out", f"{scratch}/state")

    for step in range(4):
        for name in tables:
            if name == ahead:
                if step == 0:
                    arrive(name, -5, 999)
            else:
                arrive(name, -5 if step == 0 else step * 70, (step + 1) * 70)
        out = run()  # each run goes on from the checkpoint of the one before
    want = matched_outcomes(tables["requests"], tables["reviews"], model).collect()
    assert rows_of(out.collect()) == rows_of(want) and len(want) > 100
    assert all(dt.timedelta() < r.answered_at - r.sent_at <= dt.timedelta(days=30) for r in want)
    assert rows_of(run().collect()) == rows_of(want)


def test_jobs_with_a_watermark_equal_those_without(spark, sf001):
    for job in (dedup_request_stream, windowed_risk_counts_stream):
        assert rows_of(job(spark, sf001, watermark_delay="3 days").collect()) == rows_of(job(spark, sf001).collect())
