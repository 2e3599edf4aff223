"""Boosted-tree models: fits, random search, and the node table of a fit.

:mod:`parcelstat.operators.boosting` grows the trees, for all trials of a
search in the same passes over one fixed-partitioned split.  A fitted model is
MLlib's ``GBTClassificationModel`` with logistic loss, which scores, saves and
loads it.  The search scores each trial by the exact ROC AUC of
:mod:`parcelstat.operators.curves`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.operators.boosting import GrownTree, boost, boost_each
from parcelstat.operators.curves import roc_auc
from parcelstat.operators.trees import TreeEnsemble
from parcelstat.schemas import FEATURES
from parcelstat.session import ensure_checkpoint_dir, scratch_path

LABEL = "is_low_rating"

# Rows per training partition: at least, until there are FULL_PARTITIONS, and at most.
MIN_PARTITION_ROWS, FULL_PARTITIONS, MAX_PARTITION_ROWS = 100_000, 12, 2_000_000
# Rows in training at a time, counted once for each model, at about 5 bytes each.
ROWS_IN_TRAINING = 2_000_000_000

# Search space: (low, high) of each parameter, drawn uniformly and independently.
SEARCH_SPACE = {
    "n_estimators": (50, 150),
    "max_depth": (3, 7),
    "learning_rate": (0.01, 0.2),
    "subsample": (0.6, 1.0),
    "colsample_bytree": (0.6, 1.0),
}


@dataclass(frozen=True)
class GbtParams:
    n_estimators: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    seed: int = 42

    def estimator(self, features_col: str = "features", label_col: str = LABEL) -> GBTClassifier:
        """The same parameters in MLlib's terms, as a fitted model states them."""
        return GBTClassifier(
            featuresCol=features_col,
            labelCol=label_col,
            lossType="logistic",
            maxIter=int(self.n_estimators),
            maxDepth=int(self.max_depth),
            stepSize=float(self.learning_rate),
            subsamplingRate=float(self.subsample),
            featureSubsetStrategy=f"{float(self.colsample_bytree):.6f}",
            seed=int(self.seed),
        )


def draw_trials(n_trials: int = 10, seed: int = 42) -> list[GbtParams]:
    """Independent uniform draws from :data:`SEARCH_SPACE`; the same seed gives the same trials."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_trials):
        lo, hi = SEARCH_SPACE["n_estimators"]
        n_estimators = int(rng.integers(lo, hi + 1))
        lo, hi = SEARCH_SPACE["max_depth"]
        max_depth = int(rng.integers(lo, hi + 1))
        out.append(
            GbtParams(
                n_estimators=n_estimators,
                max_depth=max_depth,
                learning_rate=float(rng.uniform(*SEARCH_SPACE["learning_rate"])),
                subsample=float(rng.uniform(*SEARCH_SPACE["subsample"])),
                colsample_bytree=float(rng.uniform(*SEARCH_SPACE["colsample_bytree"])),
            )
        )
    return out


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def fixed_partitions(df: DataFrame, key: str, num_partitions: int, sort_cols: Sequence[str]) -> DataFrame:
    """Hash-partition on ``key`` and sort inside partitions: the same data then
    always reaches the learner in the same partitions and order, which makes
    its row sampling, and so the model, reproducible."""
    return df.repartition(num_partitions, key).sortWithinPartitions(*sort_cols)


def training_partitions(n_rows: int) -> int:
    """Partitions for ``n_rows`` training rows.

    Sampling in the learner depends on the partitions, so their number follows from the rows alone and a model is the same
    on every cluster. A fit passes over the rows hundreds of times and each pass starts a task for every partition, so
    past ``FULL_PARTITIONS`` partitions these get larger, up to ``MAX_PARTITION_ROWS``, before there are more of them.
    """
    return max(1, min(-(-n_rows // MIN_PARTITION_ROWS), FULL_PARTITIONS), -(-n_rows // MAX_PARTITION_ROWS))


@contextmanager
def assembled(rows: DataFrame, features: Sequence[str] = FEATURES) -> Iterator[DataFrame]:
    """Label and feature vector of ``rows``, kept while in use: a fit reads them several times before it has its own copy."""
    points = assembler(features).transform(rows).select(LABEL, "features").persist()
    try:
        yield points
    finally:
        points.unpersist()


def fit_assembled(points: DataFrame, trials: Sequence[GbtParams], features: Sequence[str] = FEATURES,
                  guess: Sequence[GrownTree] = ()) -> tuple[list[PipelineModel], list[list[GrownTree]]]:
    """Fit boosted trees on ``points`` of :func:`assembled` for all ``trials`` at once; the models take rows with plain feature columns.

    Also returns the trees as they were grown, which can be the ``guess`` of another fit.
    """
    ensure_checkpoint_dir(points.sparkSession)
    forests, edges = boost(points, LABEL, len(features), trials, guess)
    return pipelines(points.sparkSession, trials, forests, [edges] * len(forests), features), forests


def pipelines(spark: SparkSession, trials: Sequence[GbtParams], forests: Sequence[Sequence[GrownTree]],
              edges: Sequence[Sequence[np.ndarray]], features: Sequence[str]) -> list[PipelineModel]:
    with ThreadPoolExecutor(max_workers=10) as pool:
        models = list(pool.map(lambda x: mllib_model(spark, *x), zip(trials, forests, edges)))
    return [PipelineModel([assembler(features), m]) for m in models]


def fit(train: DataFrame, params: GbtParams, features: Sequence[str] = FEATURES, guess: Sequence[GrownTree] = ()) -> PipelineModel:
    """Fit assembler + boosted trees on ``train`` (label ``is_low_rating``).

    The model does not depend on ``guess``, but a right one, such as the trees of an earlier fit, spares most passes over the rows.
    """
    with assembled(train, features) as points:
        return fit_assembled(points, [params], features, guess)[0][0]


def fit_each(tables: Sequence[DataFrame], n_rows: int, params: GbtParams, features: Sequence[str] = FEATURES) -> list[PipelineModel]:
    """What :func:`fit` finds for each of ``tables``, which have ``n_rows`` rows together, with passes over all of them at once."""
    if not tables:
        return []
    ensure_checkpoint_dir(tables[0].sparkSession)
    points = [assembler(features).transform(t).select(LABEL, "features") for t in tables]
    partitions = max(min(len(tables), FULL_PARTITIONS), training_partitions(n_rows))
    forests, edges = boost_each(points, LABEL, len(features), params, partitions)
    return pipelines(tables[0].sparkSession, [params] * len(tables), forests, edges, features)


def positive_probability(model: PipelineModel | GBTClassificationModel, df: DataFrame, out_col: str = "probability") -> DataFrame:
    """Append the model's probability of label 1 as a double column."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns if c != out_col]
    return scored.select(*keep, p.alias(out_col))


def with_probability(model: PipelineModel | TreeEnsemble, df: DataFrame, out_col: str = "probability") -> DataFrame:
    """Append the probability of label 1 by a fitted pipeline or a tree ensemble; a missing input counts as 0.

    A pipeline walks its trees in the JVM, so its size does not matter to the planner.
    """
    row, inputs = F.struct("*").alias("__row"), [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]
    packed = df.select(row, *inputs)
    if isinstance(model, TreeEnsemble):
        scored = model.score(packed, "__margin", "__probability")
    else:
        scored = positive_probability(model, packed, "__probability")
    return scored.select("__row.*", F.col("__probability").alias(out_col))


def validation_auc(model: PipelineModel | GBTClassificationModel, validation: DataFrame) -> float | None:
    row = roc_auc(positive_probability(model, validation)).first()
    return None if row is None else row["roc_auc"]


TRIAL_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType(), False),
    T.StructField("n_estimators", T.IntegerType(), False),
    T.StructField("max_depth", T.IntegerType(), False),
    T.StructField("learning_rate", T.DoubleType(), False),
    T.StructField("subsample", T.DoubleType(), False),
    T.StructField("colsample_bytree", T.DoubleType(), False),
    T.StructField("roc_auc", T.DoubleType(), True),
])


@dataclass
class SearchResult:
    trials: list[GbtParams]
    aucs: list[float | None]
    models: list[PipelineModel]
    forests: list[list[GrownTree]]

    @property
    def best_index(self) -> int:
        """Highest AUC, lowest trial number on ties."""
        scored = [(-(a if a is not None and not math.isnan(a) else -math.inf), i) for i, a in enumerate(self.aucs)]
        return min(scored)[1]

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, p.n_estimators, p.max_depth, p.learning_rate, p.subsample, p.colsample_bytree, a)
            for i, (p, a) in enumerate(zip(self.trials, self.aucs))
        ]
        return spark.createDataFrame(rows, TRIAL_SCHEMA)


def random_search(train: DataFrame, validation: DataFrame, trials: Sequence[GbtParams],
                  parallelism: int = 10) -> SearchResult:
    """Fit every trial on the same split and score it by exact validation AUC.

    Both sides are assembled once for all trials. Up to ``parallelism`` trials are fitted in the same passes over the rows.
    Each has its own margins, so at most ``ROWS_IN_TRAINING`` rows are in training at a time (one trial at least).
    """
    trials = list(trials)
    with assembled(train) as points, assembled(validation) as held_out:
        at_once = max(1, min(parallelism, len(trials), ROWS_IN_TRAINING // max(1, points.count())))
        fits = [fit_assembled(points, trials[i : i + at_once]) for i in range(0, len(trials), at_once)]
        models, forests = [m for found, _ in fits for m in found], [f for _, found in fits for f in found]
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            aucs = list(pool.map(lambda m: validation_auc(gbt_stage(m), held_out), models))
    return SearchResult(trials, aucs, models, forests)


def gbt_stage(model: PipelineModel) -> GBTClassificationModel:
    for stage in model.stages:
        if isinstance(stage, GBTClassificationModel):
            return stage
    raise ValueError("the pipeline holds no boosted-tree classifier")


def mllib_model(spark: SparkSession, params: GbtParams, forest: Sequence[GrownTree], edges: Sequence[np.ndarray]) -> GBTClassificationModel:
    """Grown trees as MLlib's model.

    MLlib makes models only by training or from their saved form, so that form is written to a fresh folder, in the layout
    that :func:`node_table` reads, and loaded. Impurities are not known and stay NaN; gains and covers are those of training.
    """
    rows = []
    for number, tree in enumerate(forest):
        place = {node: i for i, node in enumerate(sorted(tree.nodes))}
        for node, i in place.items():
            (count, mean), (feature, cut, gain) = tree.nodes[node], tree.splits.get(node, (-1, 0, -1.0))
            threshold = [float(edges[feature][cut])] if feature >= 0 else []
            rows.append((number, i, mean, int(count), gain, place.get(2 * node, -1), place.get(2 * node + 1, -1), feature, threshold))
    kinds = {"tree": pa.int32(), "node": pa.int32(), "mean": pa.float64(), "count": pa.int64(), "gain": pa.float64(), "left": pa.int32(),
             "right": pa.int32(), "feature": pa.int32(), "threshold": pa.list_(pa.float64())}
    nodes = spark.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds)))
    n, unknown = F.col("count").cast("double"), F.lit(math.nan)
    data = nodes.select(F.col("tree").alias("treeID"), F.struct(
        F.col("node").alias("id"), F.col("mean").alias("prediction"), unknown.alias("impurity"),
        F.array(n, n * F.col("mean"), unknown).alias("impurityStats"), F.col("count").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
        F.struct(F.col("feature").alias("featureIndex"), F.col("threshold").alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"),
    ).alias("nodeData"))

    estimator = params.estimator()
    common = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {"impurity": "variance"}}
    stated = {p.name: estimator.getOrDefault(p) for p in estimator.params if estimator.isSet(p)}
    whole = common | {"class": "org.apache.spark.ml.classification.GBTClassificationModel", "uid": estimator.uid, "paramMap": stated,
                      "numFeatures": len(edges), "numTrees": len(forest)}
    single = common | {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": {"maxDepth": params.max_depth}}
    trees = [(i, json.dumps(single | {"uid": f"{estimator.uid}_tree_{i}"}), float(t.weight)) for i, t in enumerate(forest)]

    path = scratch_path(spark, "gbt-model")
    spark.createDataFrame([(json.dumps(whole),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    data.coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def node_table(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """The fitted trees as a node table (tree, tree_weight, node, feature, threshold,
    left_child, right_child, leaf_value, cover).

    MLlib exposes tree structure only through its saved form, so the
    classifier is written to a fresh folder and its node records are read
    back as a DataFrame; this function is the one place that knows the layout.
    """
    gbt = gbt_stage(model)
    path = scratch_path(spark, "gbt-nodes")
    gbt.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    weights = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(gbt.treeWeights)], "tree int, tree_weight double"
    )
    n = F.col("nodeData")
    inner = n["leftChild"] >= 0
    names = F.array(*[F.lit(f) for f in features])
    nodes = data.select(
        F.col("treeID").cast("int").alias("tree"),
        n["id"].cast("int").alias("node"),
        F.when(inner, F.element_at(names, n["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(inner, n["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(inner, n["leftChild"]).cast("int").alias("left_child"),
        F.when(inner, n["rightChild"]).cast("int").alias("right_child"),
        F.when(~inner, n["prediction"]).alias("leaf_value"),
        n["rawCount"].cast("double").alias("cover"),
    )
    return nodes.join(F.broadcast(weights), "tree", "inner").select(
        "tree", "tree_weight", "node", "feature", "threshold", "left_child", "right_child", "leaf_value", "cover"
    )


def ensemble_of(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> TreeEnsemble:
    return TreeEnsemble.from_node_table(node_table(spark, model, features), features=features)
