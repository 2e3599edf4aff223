"""Scoring requests in batch: validation, quarantine, scoring, retention texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.functions.dates import elapsed_seconds
from parcelstat.operators import requests as req
from parcelstat.operators.trees import TreeEnsemble
from parcelstat.plans import common, modeling
from parcelstat.plans.common import AsOf
from parcelstat.schemas import FEATURES
from parcelstat.session import scratch_path


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.tables(spark, data_dir, "risk_requests")["risk_requests"]


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request checked against the nine-field input schema, values parsed, not scored."""
    checked = req.validate_requests(_requests(spark, data_dir))
    return checked.select("request_id", "is_valid", "errors", *FEATURES)


def request_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Invalid requests with their original row and reasons, written to a quarantine table.

    Valid requests continue to scoring (see :func:`score_batch`); this job
    persists the rest to ``output_path`` (default: a fresh folder under the
    shared checkpoint folder) and returns that table.
    """
    checked = req.validate_requests(_requests(spark, data_dir))
    bad = checked.where(~F.col("is_valid")).select(
        "request_id", "order_id", "sent_at", "received_at", "body", F.col("errors").alias("reasons")
    )
    path = output_path or scratch_path(spark, "request-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scored_requests(requests: DataFrame, model: TreeEnsemble | PipelineModel) -> DataFrame:
    """Validated and scored requests (invalid ones kept with NULL scores)."""
    return req.score_requests(req.validate_requests(requests), model)


def score_requests_frame(
    requests: DataFrame,
    model: TreeEnsemble | PipelineModel,
    generator_factory: Callable[[], req.Generator] | None = None,
    template: str = req.DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """The response rows for a frame of requests (batch or stream)."""
    scored = scored_requests(requests, model)
    return req.responses(req.attach_retention(scored, generator_factory, template))


def score_batch(
    spark: SparkSession,
    data_dir: str,
    generator_factory: Callable[[], req.Generator] | None = None,
    template: str = req.DEFAULT_PROMPT_TEMPLATE,
    model_path: str | None = None,
) -> DataFrame:
    """One response per request: probability, high-risk flag, retention text, status.

    The model is the trained one saved at ``model_path``, or the stored node
    table.  It is read and validated first, so a missing model fails the job
    before any request is read.
    """
    model = modeling.scoring_model(spark, data_dir, model_path)
    return score_requests_frame(_requests(spark, data_dir), model, generator_factory, template)


def score_requests_trained(spark: SparkSession, data_dir: str, as_of: AsOf = None, model_path: str | None = None,
                           trials: int = 10, seed: int = 42) -> DataFrame:
    """Train and save a model, load it from its path and answer all requests with it.

    The model goes to ``model_path`` (default: a fresh folder under the shared checkpoint folder).
    """
    path = model_path or scratch_path(spark, "request-model")
    modeling.save_model(modeling.tuned(modeling.split_frames(spark, data_dir, as_of), trials, seed).model, path)
    return score_batch(spark, data_dir, model_path=path)


def retention_prompt(spark: SparkSession, data_dir: str, template: str = req.DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """The filled retention prompt of every valid high-risk request."""
    model = common.stored_model(spark, data_dir)
    prompts = req.retention_prompts(scored_requests(_requests(spark, data_dir), model), template)
    return prompts.select("request_id", "probability_percent", "prompt")


def retention_offer_generation(
    spark: SparkSession,
    data_dir: str,
    generator_factory: Callable[[], req.Generator] = req.template_drafter,
    template: str = req.DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """A drafted retention message per valid high-risk request.

    The caller supplies the text generator (by default an offline drafter);
    failures fall back to a fixed text with the exception in ``error``.
    """
    model = common.stored_model(spark, data_dir)
    scored = scored_requests(_requests(spark, data_dir), model)
    return req.drafted_messages(scored, generator_factory, template).select(
        "request_id", "order_id", "churn_probability", "retention_strategy", "error"
    )


def late_request_report(spark: SparkSession, data_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per arrival date: requests, those more than an hour late, and the worst lag."""
    r = _requests(spark, data_dir)
    lag = elapsed_seconds(F.col("sent_at"), F.col("received_at"))
    return (
        r.select(F.to_date("received_at").alias("received_date"), lag.alias("lag"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("lag") > F.lit(late_after_seconds), 1)).alias("late_requests"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
