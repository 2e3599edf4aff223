"""Streaming request scoring, de-duplication and hourly risk counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.functions.dates import event_clock, from_epoch_micros
from parcelstat.operators import requests as req
from parcelstat.plans import common, modeling
from parcelstat.plans.requests import score_requests_frame, scored_requests
from parcelstat.schemas import RISK_REQUESTS
from parcelstat.session import table_path
from parcelstat.sources.tables import stream_table
from parcelstat.streaming.common import StreamTarget, batch_folder_writer, latest_rows, run_available


def request_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``risk_requests`` as a file stream with the declared schema."""
    return stream_table(spark, table_path(data_dir, "risk_requests"), RISK_REQUESTS, max_files_per_trigger)


def start_score_stream(
    spark: SparkSession,
    data_dir: str,
    target: StreamTarget,
    generator_factory: Callable[[], req.Generator] | None = None,
    available_now: bool = True,
    model_path: str | None = None,
):
    """Start the scoring query; responses are appended to a Parquet table.

    The model is loaded and validated before the query starts, so a missing
    model fails it up front.  Each request is scored on its own (no window
    and no state), so late rows are handled like any other.
    """
    model = modeling.scoring_model(spark, data_dir, model_path)
    out = score_requests_frame(request_stream(spark, data_dir), model, generator_factory)
    writer = (
        out.writeStream.format("parquet")
        .option("path", target.output)
        .option("checkpointLocation", target.checkpoint)
        .outputMode("append")
    )
    return run_available(writer, available_now)


def score_stream(spark: SparkSession, data_dir: str, output_path: str | None = None,
                 checkpoint_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score all available requests as a stream and return the response table.

    The model is the trained one saved at ``model_path``, or the stored node table."""
    target = StreamTarget.resolve(spark, "score-stream", output_path, checkpoint_path)
    start_score_stream(spark, data_dir, target, model_path=model_path)
    return spark.read.parquet(target.output)


def dedup_request_stream(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         checkpoint_path: str | None = None, watermark_delay: str | None = None) -> DataFrame:
    """First copy of every request id; redeliveries are dropped with checkpointed state.

    Without ``watermark_delay`` every seen id stays in the state store, which
    is exact however late a redelivery comes.  With a delay (e.g. '7 days'),
    ids older than the watermark on ``sent_at`` are forgotten, bounding the
    state for redeliveries that arrive within that delay.
    """
    target = StreamTarget.resolve(spark, "dedup-requests", output_path, checkpoint_path)
    stream = request_stream(spark, data_dir)
    if watermark_delay:
        timed = stream.withColumn("__clock", event_clock(F.col("sent_at"))).withWatermark("__clock", watermark_delay)
        deduped = timed.dropDuplicatesWithinWatermark(["request_id"]).drop("__clock")
    else:
        deduped = stream.dropDuplicates(["request_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", target.output)
        .option("checkpointLocation", target.checkpoint)
        .outputMode("append")
    )
    run_available(writer)
    return spark.read.parquet(target.output)


WINDOW_COLUMNS = ["window_end", "requests", "valid_requests", "high_risk_requests", "mean_probability"]


def hourly_risk_counts(scored: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Per hour of ``sent_at``: all, valid and high-risk requests and mean probability."""
    scored = scored.withColumn("__clock", event_clock(F.col("sent_at")))
    if watermark_delay:
        scored = scored.withWatermark("__clock", watermark_delay)
    agg = scored.groupBy(F.window("__clock", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_requests"),
        F.count(F.when(F.col("is_valid") & F.col("is_high_risk"), 1)).alias("high_risk_requests"),
        F.avg("probability").alias("mean_probability"),
    )
    return agg.select(
        from_epoch_micros(F.unix_micros("w.start")).alias("window_start"), from_epoch_micros(F.unix_micros("w.end")).alias("window_end"),
        "requests", "valid_requests", "high_risk_requests", "mean_probability",
    )


def windowed_risk_counts_stream(spark: SparkSession, data_dir: str, output_path: str | None = None,
                                checkpoint_path: str | None = None,
                                watermark_delay: str | None = None) -> DataFrame:
    """Hourly request counts by send time, updated as rows arrive, however late.

    Window state lives in the checkpoint (one row per hour, so it stays small
    without a watermark); every micro-batch writes the windows it changed,
    and the result is the latest version of each window.
    """
    target = StreamTarget.resolve(spark, "hourly-risk", output_path, checkpoint_path)
    model = common.stored_model(spark, data_dir)
    counts = hourly_risk_counts(scored_requests(request_stream(spark, data_dir), model), watermark_delay)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", target.checkpoint)
        .foreachBatch(batch_folder_writer(target.output))
    )
    run_available(writer)
    return latest_rows(spark, target.output, ["window_start"], WINDOW_COLUMNS)
