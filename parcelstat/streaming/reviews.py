"""Cohort review means kept current while reviews arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators.orders import cohort_of
from parcelstat.plans import common
from parcelstat.plans.common import AsOf
from parcelstat.schemas import ORDER_REVIEWS
from parcelstat.session import table_path
from parcelstat.sources.tables import stream_table
from parcelstat.streaming.common import StreamTarget, batch_folder_writer, last_batch, run_available


def cohort_running_means(reviews: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Per cohort: scored review rows and mean score (stream-static join, then running sums)."""
    o = orders_clean.select("order_id", "is_delayed")
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = scored.join(o, "order_id", "inner").withColumn("cohort", cohort_of("is_delayed"))
    return joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("review_score").cast("double")).alias("avg_score")
    )


def review_stream_cohort_means(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                               output_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Stream reviews, keep per-cohort counts and sums in checkpointed state,
    write the complete result after every batch and return the latest one."""
    target = StreamTarget.resolve(spark, "review-cohorts", output_path, checkpoint_path)
    reviews = stream_table(spark, table_path(data_dir, "order_reviews"), ORDER_REVIEWS)
    means = cohort_running_means(reviews, common.clean_orders(spark, data_dir, as_of))
    writer = (
        means.writeStream.outputMode("complete")
        .option("checkpointLocation", target.checkpoint)
        .foreachBatch(batch_folder_writer(target.output))
    )
    run_available(writer)
    return last_batch(spark, target.output)
