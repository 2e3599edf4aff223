"""One retention message per buyer, from the order tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators import requests as req
from parcelstat.plans import common, frozen
from parcelstat.plans.common import AsOf
from parcelstat.schemas import FEATURES
from parcelstat.session import scratch_path


def retention_campaign(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    generator_factory: Callable[[], req.Generator] | None = req.template_drafter,
    template: str = req.DEFAULT_PROMPT_TEMPLATE,
    output_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """A message for each buyer whose latest delivered order is likely to be rated badly.

    Only a buyer's latest scored order counts (ties: the highest order_id), however risky earlier ones were. The generator
    is called for these buyers alone; a fixed text stands in where it fails or is missing. The campaign is written to
    ``output_path`` (default: a fresh folder under the shared checkpoint folder) and read back, so that no message is
    drafted anew. Risks come from the trained model saved at ``model_path``, or from the stored one.
    """
    shoppers = common.tables(spark, data_dir, "shoppers")["shoppers"]
    buyers = shoppers.select("customer_id", "customer_unique_id").where("customer_unique_id IS NOT NULL").distinct()
    order = F.struct("order_id", "probability", "is_high_risk", *FEATURES)
    latest = (
        frozen.scored_orders(spark, data_dir, as_of, model_path)
        .join(buyers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max_by(order, F.struct("purchase_time", "order_id")).alias("latest"))
        .select("customer_unique_id", "latest.*", F.lit(True).alias("is_valid"))
    )
    if generator_factory:
        drafted = req.drafted_messages(latest, generator_factory, template)
    else:
        drafted = latest.where("is_high_risk").withColumn("retention_strategy", F.lit(req.NOT_CONFIGURED_TEXT))
    path = output_path or scratch_path(spark, "retention-campaign")
    drafted.select("customer_unique_id", "order_id", "probability", F.col("retention_strategy").alias("message")).write.parquet(path)
    return spark.read.parquet(path)
