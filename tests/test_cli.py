"""The command line lists the jobs and runs one of them."""

import os

from parcelstat.__main__ import jobs, main


def test_jobs_are_listed():
    names = set(jobs())
    assert {"delay_impact_report", "score_batch", "score_stream", "train_and_explain"} <= names
    assert "request_stream" not in names and "split_frames" not in names


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = os.path.join(scratch, "means")
    assert main(["cohort_score_means", sf001, "--output", out, "--as-of", "2024-01-01"]) == 0
    assert {r["cohort"] for r in spark.read.parquet(out).collect()} == {"on_time", "delayed"}
