"""Jobs around a finished tree model: scoring, splits, evaluation and SHAP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstat.functions.dates import month_start
from parcelstat.operators import curves
from parcelstat.operators.gbt import with_probability
from parcelstat.operators.orders import cohort_of
from parcelstat.operators.shap import shap_arrays, shap_long, shap_summary
from parcelstat.operators.split import VALIDATION, hash_split, ordered_split
from parcelstat.plans import common, modeling
from parcelstat.plans.common import AsOf
from parcelstat.schemas import FEATURES
from parcelstat.session import scratch_path

HIGH_RISK = 0.5


def holdout_split(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Reproducible 80/20 split keyed on MD5 of order_id; an order never straddles sides."""
    return hash_split(common.training_rows(spark, data_dir, as_of)).select("order_id", "is_low_rating", "split")


def ordered_holdout_split(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                          train_fraction: float = 0.8) -> DataFrame:
    """Exact positional cut of the training rows in (order_id, label, features) order."""
    order_cols = ["order_id", "is_low_rating", *FEATURES]
    return ordered_split(
        common.training_rows(spark, data_dir, as_of), order_cols, ["order_id", "is_low_rating"], train_fraction
    )


def label_balance_by_split(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rows, distinct orders and low-rating share on each side of the split."""
    rows = hash_split(common.training_rows(spark, data_dir, as_of))
    # Distinct orders per side: all rows of an order share a side, so counting
    # distinct orders after a de-duplication on (split, order) is exact.
    per_order = rows.groupBy("split", "order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_low_rating").alias("positives")
    )
    agg = per_order.groupBy("split").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("positives").cast("long").alias("positives"),
    )
    return agg.select("split", "rows", "orders", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"))


def _scored_training(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    model = common.stored_model(spark, data_dir)
    return model.score(common.training_rows(spark, data_dir, as_of))


def predict_proba_frozen(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Margin, probability and high-risk flag of the stored model for every training row."""
    scored = _scored_training(spark, data_dir, as_of)
    return scored.select(
        "order_id", "is_low_rating", "margin", "probability",
        (F.col("probability") >= F.lit(HIGH_RISK)).alias("is_high_risk"),
    )


def _validation_scored(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return hash_split(_scored_training(spark, data_dir, as_of)).where(F.col("split") == VALIDATION)


def roc_auc_frozen(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Exact ROC AUC of the stored model on the validation side."""
    return curves.roc_auc(_validation_scored(spark, data_dir, as_of))


def roc_curve_frozen(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """ROC points of the stored model on the validation side, one per distinct probability."""
    return curves.roc_curve(_validation_scored(spark, data_dir, as_of))


def confusion_at_threshold(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                           threshold: float = HIGH_RISK) -> DataFrame:
    """Confusion counts, precision and recall at the (inclusive) threshold, per split side."""
    scored = hash_split(_scored_training(spark, data_dir, as_of))
    return curves.confusion(scored, "split", threshold=threshold)


def calibration_by_decile(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Predicted risk against observed low-rating rate in ten fixed-width bins."""
    return curves.calibration_bins(_scored_training(spark, data_dir, as_of))


def _to_explain(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    validation = hash_split(common.training_rows(spark, data_dir, as_of)).where(F.col("split") == VALIDATION)
    return validation.withColumn("row_cohort", cohort_of("is_delayed"))


def _shap_rows(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return shap_long(_to_explain(spark, data_dir, as_of), common.stored_model(spark, data_dir), ["order_id", "row_cohort"], FEATURES)


def shap_values_frozen(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Tree SHAP attributions (log-odds) of the stored model on the validation rows."""
    return _shap_rows(spark, data_dir, as_of).select("order_id", "feature", "feature_value", "shap_value", "base_value")


def shap_summary_frozen(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Features ranked by mean |SHAP|, with mean SHAP and value-attribution correlation."""
    return shap_summary(_shap_rows(spark, data_dir, as_of), FEATURES)


def shap_top_feature_per_order(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The feature with the largest |SHAP| per validation row (ties: fixed feature order)."""
    rows = shap_arrays(_to_explain(spark, data_dir, as_of), common.stored_model(spark, data_dir), ["order_id"], FEATURES)
    size = F.transform("shap_values", F.abs)
    top = F.array_position(size, F.array_max(size)).cast("int")
    names = F.array(*[F.lit(f) for f in FEATURES])
    return rows.select(
        "order_id", F.element_at(names, top).alias("top_feature"), F.element_at("shap_values", top).alias("top_shap")
    )


def approx_shap_quantiles(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of |SHAP| per feature."""
    rows = _shap_rows(spark, data_dir, as_of)
    q = F.percentile_approx(F.abs("shap_value"), [0.5, 0.9], accuracy)
    agg = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("feature", "n", F.col("q")[0].alias("p50_abs_shap"), F.col("q")[1].alias("p90_abs_shap"))


def shap_by_cohort(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean SHAP per feature for on-time versus delayed validation rows."""
    rows = _shap_rows(spark, data_dir, as_of).withColumnRenamed("row_cohort", "cohort")
    return rows.groupBy("cohort", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("shap_value").alias("mean_shap"),
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
    )


def scored_orders(spark: SparkSession, data_dir: str, as_of: AsOf = None, model_path: str | None = None) -> DataFrame:
    """Nine inputs per delivered order built from the order tables, scored by the trained model saved at ``model_path`` or by
    the stored node table. A missing model fails before any order is read."""
    scored = with_probability(modeling.scoring_model(spark, data_dir, model_path), common.order_feature_rows(spark, data_dir, as_of))
    return scored.withColumn("is_high_risk", F.col("probability") >= F.lit(HIGH_RISK))


def score_orders_from_tables(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                             output_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score every delivered order from the order tables and write the scores as a table.

    The table goes to ``output_path`` (default: a fresh folder under the
    shared checkpoint folder) and the returned DataFrame reads it back.
    """
    out = scored_orders(spark, data_dir, as_of, model_path).select(
        "order_id", "customer_id", *FEATURES, "probability", "is_high_risk"
    )
    path = output_path or scratch_path(spark, "scored-orders")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_orders_trained(spark: SparkSession, data_dir: str, as_of: AsOf = None, output_dir: str | None = None,
                         trials: int = 10, seed: int = 42) -> DataFrame:
    """Train a model and score every delivered order with it.

    Under ``output_dir`` (default: a fresh folder under the shared checkpoint folder) lie what
    :func:`~parcelstat.plans.modeling.train_and_explain` writes, its ``model`` included, and the ``scored-orders``. The risk
    reports, the top list and the retention campaign take this model's path too.
    """
    out = (output_dir or scratch_path(spark, "trained-scores")).rstrip("/")
    modeling.train_and_explain(spark, data_dir, as_of, out, trials, seed)
    return score_orders_from_tables(spark, data_dir, as_of, f"{out}/scored-orders", f"{out}/model")


def high_risk_orders_top_k(spark: SparkSession, data_dir: str, as_of: AsOf = None, k: int = 100,
                           model_path: str | None = None) -> DataFrame:
    """The k orders most at risk (ties: order_id ascending), for a retention queue.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: every
    partition keeps its own top k and only those reach the final merge.
    """
    top = scored_orders(spark, data_dir, as_of, model_path).select("order_id", "customer_id", "probability").orderBy(
        F.desc("probability"), F.asc("order_id")
    ).limit(k)
    order = Window.orderBy(F.desc("probability"), F.asc("order_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "order_id", "customer_id", "probability")


def risk_by_state(spark: SparkSession, data_dir: str, as_of: AsOf = None, model_path: str | None = None) -> DataFrame:
    """Mean risk, high-risk and delayed orders per customer state."""
    shoppers = common.tables(spark, data_dir, "shoppers")["shoppers"].select("customer_id", "customer_state")
    rows = scored_orders(spark, data_dir, as_of, model_path).join(shoppers, "customer_id", "left")
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("is_high_risk"), 1)).alias("high_risk_orders"),
        F.avg("probability").alias("mean_probability"),
        F.count(F.when(F.col("is_delayed") == 1, 1)).alias("delayed_orders"),
    )


def risk_drift_by_month(spark: SparkSession, data_dir: str, as_of: AsOf = None, model_path: str | None = None) -> DataFrame:
    """Monthly mean predicted risk, high-risk share and delayed share."""
    rows = scored_orders(spark, data_dir, as_of, model_path).withColumn("purchase_month", month_start(F.col("purchase_time")))
    return rows.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("is_high_risk").cast("double")).alias("high_risk_share"),
        F.avg((F.col("is_delayed") == 1).cast("double")).alias("delayed_share"),
    )
