"""Was the live prediction right? Scored requests meet the reviews that their buyers write later, while both still arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.functions.dates import event_clock
from parcelstat.operators.gbt import with_probability
from parcelstat.operators.orders import low_rating_label
from parcelstat.operators.requests import HIGH_RISK_THRESHOLD
from parcelstat.operators.trees import TreeEnsemble
from parcelstat.streaming.common import StreamTarget, run_available


def matched_outcomes(requests: DataFrame, reviews: DataFrame, model: TreeEnsemble | PipelineModel, days: int = 30, slack: str = "1 day") -> DataFrame:
    """Each request (order_id, sent_at and the model's inputs) with each scored review of its order that is written
    within ``days`` after it, as two streams or two tables.

    A request is forgotten once both streams have passed its last day, and a review once no request for it can come any
    more. ``slack`` is how far rows of one stream may lie behind its latest one. How far one stream runs ahead of the other doesn't matter, since
    the slower one sets the clock of both.
    """
    scored = with_probability(model, requests).select("order_id", "sent_at", "probability", event_clock(F.col("sent_at")).alias("sent")).withWatermark("sent", slack)
    answer = F.col("review_answer_timestamp")
    written = reviews.where("review_score IS NOT NULL").select(F.col("order_id").alias("of"), answer.alias("answered_at"), "review_score", event_clock(answer).alias("answered"))
    written = written.withWatermark("answered", slack)
    inside = (F.col("answered") > F.col("sent")) & (F.col("answered") <= F.col("sent") + F.expr(f"INTERVAL {24 * days} HOURS"))
    joined = scored.join(written, (F.col("order_id") == F.col("of")) & inside)
    return joined.select(
        "order_id", "sent_at", "answered_at", "probability", (F.col("probability") >= F.lit(HIGH_RISK_THRESHOLD)).alias("is_high_risk"),
        "review_score", low_rating_label(F.col("review_score")).alias("is_low_rating"),
    )


def prediction_outcomes(spark: SparkSession, requests: DataFrame, reviews: DataFrame, model: TreeEnsemble | PipelineModel, output_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Appends the matches of everything available in both streams to a table and returns it. With the same paths, a later run
    goes on where this one stopped."""
    target = StreamTarget.resolve(spark, "prediction-outcomes", output_path, checkpoint_path)
    out = matched_outcomes(requests, reviews, model)
    run_available(out.writeStream.format("parquet").option("path", target.output).option("checkpointLocation", target.checkpoint).outputMode("append"))
    return spark.read.parquet(target.output)
