"""Training jobs: split, fit, random search, best trial, explanation, model hand-over.

The split is materialised once per input (a reliable checkpoint, so its
partitions and row order are fixed and lineage is cut before the many
training passes).  Each job reads the tables anew and hands its split and
search on explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators import gbt
from parcelstat.operators.orders import TRAINING_COLUMNS
from parcelstat.operators.shap import shap_long, shap_summary
from parcelstat.operators.split import TRAIN, VALIDATION, hash_split
from parcelstat.operators.trees import TreeEnsemble
from parcelstat.plans import common
from parcelstat.plans.analysis import delay_impact_report
from parcelstat.plans.common import AsOf
from parcelstat.schemas import FEATURES
from parcelstat.session import scratch_path


class ModelNotFoundError(FileNotFoundError):
    """No saved model at the given path."""


@dataclass
class SplitFrames:
    train: DataFrame
    validation: DataFrame
    n_train: int
    n_validation: int


def split_frames(spark: SparkSession, data_dir: str, as_of: AsOf = None, num_partitions: int | None = None) -> SplitFrames:
    """Train and validation rows of the hash split, checkpointed with fixed partitions."""
    rows = hash_split(common.training_rows(spark, data_dir, as_of)).checkpoint(eager=True)
    n = num_partitions or gbt.training_partitions(rows.count())
    fixed = gbt.fixed_partitions(rows, "order_id", n, [*TRAINING_COLUMNS, "split"]).checkpoint(eager=True)
    counts = {r["split"]: r["n"] for r in fixed.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return SplitFrames(
        train=fixed.where(F.col("split") == TRAIN).drop("split"),
        validation=fixed.where(F.col("split") == VALIDATION).drop("split"),
        n_train=int(counts.get(TRAIN, 0)),
        n_validation=int(counts.get(VALIDATION, 0)),
    )


def fitted_model(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                 params: gbt.GbtParams = gbt.GbtParams()) -> PipelineModel:
    """A model fitted on the train side with ``params``."""
    return gbt.fit(split_frames(spark, data_dir, as_of).train, params)


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline to ``path``, replacing what is there."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a missing path fails before any data is read."""
    try:
        spark.read.text(f"{path.rstrip('/')}/metadata").limit(1).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ModelNotFoundError(f"no saved model at {path}") from err
    return PipelineModel.load(path)


def scoring_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel | TreeEnsemble:
    """The trained model saved at ``model_path``, or without a path the stored node table."""
    return load_model(spark, model_path) if model_path else common.stored_model(spark, data_dir)


def gbt_train(spark: SparkSession, data_dir: str, as_of: AsOf = None,
              params: gbt.GbtParams = gbt.GbtParams(), model_path: str | None = None) -> DataFrame:
    """Fit on the train side and return the validation rows with the model's probability.

    The fitted model is kept (saved to ``model_path`` when given) for scoring
    and explanation.
    """
    split = split_frames(spark, data_dir, as_of)
    model = gbt.fit(split.train, params)
    if model_path:
        save_model(model, model_path)
    return gbt.positive_probability(model, split.validation).select("order_id", "is_low_rating", "probability")


def model_roundtrip(spark: SparkSession, data_dir: str, as_of: AsOf = None, model_path: str | None = None,
                    params: gbt.GbtParams = gbt.GbtParams()) -> DataFrame:
    """Save a fitted model, load it back, and score every training row with both."""
    model = fitted_model(spark, data_dir, as_of, params)
    path = save_model(model, model_path or scratch_path(spark, "model"))
    loaded = load_model(spark, path)
    rows = common.training_rows(spark, data_dir, as_of)
    before = gbt.positive_probability(model, rows, "probability_before")
    after = gbt.positive_probability(loaded, before, "probability_after")
    return after.select("order_id", "probability_before", "probability_after")


def search(split: SplitFrames, trials: int = 10, seed: int = 42, parallelism: int = 10) -> gbt.SearchResult:
    """The random search over the split."""
    return gbt.random_search(split.train, split.validation, gbt.draw_trials(trials, seed), parallelism)


@dataclass
class Tuned:
    """A search, its best trial, and the model that was fitted again with that trial's parameters."""

    result: gbt.SearchResult
    best: int
    params: gbt.GbtParams
    model: PipelineModel


def tuned(split: SplitFrames, trials: int = 10, seed: int = 42) -> Tuned:
    """Search over the split and refit the best trial (ties: lowest number) on the train side.

    The refit takes the trial's trees as its guess and confirms them on all rows.
    """
    result = search(split, trials, seed)
    params = result.trials[result.best_index]
    return Tuned(result, result.best_index, params, gbt.fit(split.train, params, guess=result.forests[result.best_index]))


def hyperparameter_search(spark: SparkSession, data_dir: str, as_of: AsOf = None, trials: int = 10,
                          seed: int = 42, output_path: str | None = None) -> DataFrame:
    """Ten-trial random search scored by exact validation AUC; the trials table is written."""
    result = search(split_frames(spark, data_dir, as_of), trials, seed)
    path = output_path or scratch_path(spark, "search-trials")
    result.frame(spark).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_trial(spark: SparkSession, data_dir: str, as_of: AsOf = None, model_path: str | None = None,
               trials: int = 10, seed: int = 42) -> DataFrame:
    """The best trial (ties: lowest number), refit on the train side and saved, with the refit's AUC and the split sizes."""
    split = split_frames(spark, data_dir, as_of)
    found = tuned(split, trials, seed)
    best, p, model = found.best, found.params, found.model
    save_model(model, model_path or scratch_path(spark, "best-model"))
    row = [(best, p.n_estimators, p.max_depth, p.learning_rate, p.subsample, p.colsample_bytree,
            gbt.validation_auc(model, split.validation), split.n_train, split.n_validation)]
    schema = ("trial int, n_estimators int, max_depth int, learning_rate double, subsample double, "
              "colsample_bytree double, roc_auc double, n_train bigint, n_validation bigint")
    return spark.createDataFrame(row, schema)


def train_and_explain(spark: SparkSession, data_dir: str, as_of: AsOf = None, output_dir: str | None = None,
                      trials: int = 10, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Raw tables to a tuned, explained and saved classifier.

    Writes under ``output_dir``: ``trials``, ``model`` (the refit best,
    overwritten; or at ``model_path``), ``shap_values`` (per validation row
    and feature), ``shap_summary`` and ``metrics`` (best parameters,
    validation AUC, rank-test p-value, split sizes).  Returns the trials
    with ``is_best``.
    """
    out = (output_dir or scratch_path(spark, "train-and-explain")).rstrip("/")
    split = split_frames(spark, data_dir, as_of)
    found = tuned(split, trials, seed)
    best, p, model = found.best, found.params, found.model
    save_model(model, model_path or f"{out}/model")

    trials_df = found.result.frame(spark).withColumn("is_best", F.col("trial") == F.lit(best))
    trials_df.coalesce(1).write.mode("overwrite").parquet(f"{out}/trials")

    ensemble = gbt.ensemble_of(spark, model)
    keyed = split.validation.withColumn("row_id", F.monotonically_increasing_id())
    shap_rows = shap_long(keyed, ensemble, ["row_id", "order_id"])
    shap_rows.write.mode("overwrite").parquet(f"{out}/shap_values")
    shap_summary(spark.read.parquet(f"{out}/shap_values"), FEATURES).write.mode("overwrite").parquet(
        f"{out}/shap_summary"
    )

    report = delay_impact_report(spark, data_dir, as_of).select("p_value_mann_whitney")
    metrics = report.select(
        F.lit(best).alias("best_trial"),
        F.lit(p.n_estimators).alias("n_estimators"),
        F.lit(p.max_depth).alias("max_depth"),
        F.lit(p.learning_rate).alias("learning_rate"),
        F.lit(p.subsample).alias("subsample"),
        F.lit(p.colsample_bytree).alias("colsample_bytree"),
        F.lit(gbt.validation_auc(model, split.validation)).cast("double").alias("roc_auc"),
        F.col("p_value_mann_whitney").alias("mann_whitney_p_value"),
        F.lit(split.n_train).cast("long").alias("n_train"),
        F.lit(split.n_validation).cast("long").alias("n_validation"),
    )
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/trials")


def explained(spark: SparkSession, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per row and feature of ``rows``: the feature's SHAP attribution in log-odds and the row's probability."""
    scored = gbt.positive_probability(model, rows)
    shap = shap_long(scored, gbt.ensemble_of(spark, model), ["order_id", "probability"])
    return shap.select("order_id", "feature", "feature_value", "shap_value", "base_value", "probability")


def shap_values_trained(spark: SparkSession, data_dir: str, as_of: AsOf = None, trials: int = 10, seed: int = 42) -> DataFrame:
    """Why a newly trained model rates each validation row as it does: nine SHAP attributions per row."""
    split = split_frames(spark, data_dir, as_of)
    return explained(spark, tuned(split, trials, seed).model, split.validation)
