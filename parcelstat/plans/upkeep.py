"""Keeping the model fit for use: drift of its inputs, retraining and promotion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators import gbt
from parcelstat.operators.curves import roc_auc
from parcelstat.operators.drift import sample_distances
from parcelstat.operators.requests import validate_requests
from parcelstat.plans import common, modeling
from parcelstat.plans.common import AsOf
from parcelstat.schemas import FEATURES
from parcelstat.session import scratch_path


def request_feature_drift(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """How far the inputs of valid requests are from those the model was trained on, per input.

    A request that was delivered several times counts once.
    """
    requests = common.tables(spark, data_dir, "risk_requests")["risk_requests"].select("request_id", "body")
    valid = validate_requests(requests.dropDuplicates(["request_id"])).where("is_valid")
    found = sample_distances(common.training_rows(spark, data_dir, as_of), valid, FEATURES)
    return found.select(
        "feature", F.col("n1").alias("n_training"), F.col("n2").alias("n_requests"),
        F.col("mean1").alias("mean_training"), F.col("mean2").alias("mean_requests"), "ks_statistic",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str, as_of: AsOf = None, registry_dir: str | None = None,
                        trials: int = 10, seed: int = 42) -> DataFrame:
    """Retrains the model and registers it if it ranks the validation rows better than the stored one.

    A promoted model gets a folder of its own in ``registry_dir`` (default: a fresh folder under the shared checkpoint
    folder), so earlier versions stay as they are. Each run adds a row to the table ``decisions`` there: both scores, the
    decision, its time and the path of the new version.
    """
    registry = (registry_dir or scratch_path(spark, "registry")).rstrip("/")
    stored = common.stored_model(spark, data_dir)
    split = modeling.split_frames(spark, data_dir, as_of)
    model = modeling.tuned(split, trials, seed).model
    before = roc_auc(stored.score(split.validation)).first()
    after = roc_auc(gbt.positive_probability(model, split.validation)).first()
    promoted = after["roc_auc"] is not None and after["roc_auc"] > before["roc_auc"]
    path = f"{registry}/version-{uuid.uuid4().hex}" if promoted else None
    if path:
        model.write().save(path)
    row = (before["n_positive"], before["n_negative"], before["roc_auc"], after["roc_auc"], promoted)
    decision = spark.createDataFrame(
        [row], "n_positive bigint, n_negative bigint, stored_roc_auc double, retrained_roc_auc double, promoted boolean"
    )
    decision.select("*", F.lit(path).cast("string").alias("model_path"), F.current_timestamp().alias("decided_at")).write.mode(
        "append"
    ).parquet(f"{registry}/decisions")
    return decision
