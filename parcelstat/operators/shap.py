"""Path-dependent tree SHAP values, computed per Arrow batch on the executors.

For a tree, the expected output when only the features in S are known is
E(S) = sum over leaves L of v_L * prod over features j on L's path of
(o_j if j in S else z_j), where o_j is 1 when the row satisfies every split
on j along the path and z_j is the product of the cover fractions of those
splits.  Each leaf term is a product of one factor per feature, so its
Shapley value for feature i is

    v_L (o_i - z_i) * integral_0^1 prod_{j != i} (t o_j + (1 - t) z_j) dt,

a polynomial integral that Gauss-Legendre quadrature with ceil(d / 2)
points evaluates exactly (d = features on the path).  Features off the path
get nothing from the leaf.  Values are in log-odds: twice the margin, to
match the probability 1 / (1 + exp(-2 margin)).

The leaf paths are derived once from the (bounded) model; rows stay
distributed and are processed batch by batch with NumPy in ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.operators.trees import TreeEnsemble

LOG_ODDS_SCALE = 2.0


@dataclass(frozen=True)
class LeafPath:
    value: float                                  # scaled leaf value: 2 * weight * leaf value
    features: tuple[int, ...]                     # distinct feature indexes on the path
    cover_fraction: tuple[float, ...]             # z_j per feature
    splits: tuple[tuple[tuple[float, bool], ...], ...]  # per feature: (threshold, went_left)


def leaf_paths(model: TreeEnsemble) -> list[LeafPath]:
    """Every root-to-leaf path of the model, grouped by feature."""
    index = {f: i for i, f in enumerate(model.features)}
    out: list[LeafPath] = []
    for tree in model.trees:
        scale = LOG_ODDS_SCALE * tree.weight
        stack = [(0, ())]
        while stack:
            nid, path = stack.pop()
            node = tree.nodes[nid]
            if node.is_leaf:
                grouped: dict[int, list] = {}
                for feat, thr, left, frac in path:
                    grouped.setdefault(feat, []).append((thr, left, frac))
                feats = tuple(sorted(grouped))
                out.append(
                    LeafPath(
                        value=scale * node.leaf_value,
                        features=feats,
                        cover_fraction=tuple(float(np.prod([g[2] for g in grouped[f]])) for f in feats),
                        splits=tuple(tuple((g[0], g[1]) for g in grouped[f]) for f in feats),
                    )
                )
                continue
            lc, rc = tree.nodes[node.left].cover, tree.nodes[node.right].cover
            total = lc + rc
            lf = lc / total if total > 0 else 0.5
            feat = index[node.feature]
            stack.append((node.left, path + ((feat, node.threshold, True, lf),)))
            stack.append((node.right, path + ((feat, node.threshold, False, 1.0 - lf),)))
    return out


def base_value(paths: Sequence[LeafPath]) -> float:
    """Model output in log-odds with no feature known."""
    return float(sum(p.value * np.prod(p.cover_fraction) for p in paths))


_GAUSS = {m: np.polynomial.legendre.leggauss(m) for m in range(1, 33)}


def _leaf_table(p: LeafPath) -> np.ndarray:
    """A leaf's attributions for every pattern of satisfied path features: (d, 2^d).

    The leaf term depends on a row only through which of its d path features
    the row satisfies (o_j in {0, 1}), so all 2^d cases are worked out once.
    """
    d = len(p.features)
    patterns = ((np.arange(2 ** d)[:, None] >> np.arange(d)[None, :]) & 1).astype(float)
    z = np.asarray(p.cover_fraction)
    nodes, weights = _GAUSS[(d + 1) // 2]
    t = (nodes + 1.0) / 2.0
    w = weights / 2.0
    # factors[q, pattern, k] = t_q o_k + (1 - t_q) z_k
    factors = t[:, None, None] * patterns[None, :, :] + (1.0 - t)[:, None, None] * z[None, None, :]
    table = np.empty((d, 2 ** d))
    for k in range(d):
        others = np.prod(np.delete(factors, k, axis=2), axis=2) if d > 1 else np.ones((len(t), 2 ** d))
        table[k] = p.value * (patterns[:, k] - z[k]) * (w @ others)
    return table


# Leaves with more distinct path features than this are evaluated row by row
# instead of tabulated (a table holds d * 2^d values).
_MAX_TABLE_FEATURES = 12


def _direct_leaf(p: LeafPath, o: np.ndarray) -> np.ndarray:
    """A leaf's attributions (d, rows) for rows with satisfied-feature matrix ``o`` (d, rows)."""
    d = len(p.features)
    z = np.asarray(p.cover_fraction)[:, None]
    nodes, weights = _GAUSS[(d + 1) // 2]
    t = (nodes + 1.0) / 2.0
    w = weights / 2.0
    factors = t[:, None, None] * o[None, :, :] + (1.0 - t)[:, None, None] * z[None, :, :]
    out = np.empty_like(o)
    for k in range(d):
        others = np.prod(np.delete(factors, k, axis=1), axis=1) if d > 1 else np.ones((len(t), o.shape[1]))
        out[k] = p.value * (o[k] - z[k]) * (w @ others)
    return out


# Tables of the most recent model, so a reused Python worker builds them once.
_TABLES: dict[tuple[LeafPath, ...], list[np.ndarray | None]] = {}


def _leaf_tables(paths: Sequence[LeafPath]) -> list[np.ndarray | None]:
    key = tuple(paths)
    tables = _TABLES.get(key)
    if tables is None:
        tables = [
            _leaf_table(p) if 0 < len(p.features) <= _MAX_TABLE_FEATURES else None for p in paths
        ]
        _TABLES.clear()
        _TABLES[key] = tables
    return tables


def shap_matrix(x: np.ndarray, paths: Sequence[LeafPath], n_features: int) -> np.ndarray:
    """SHAP values (rows x features) for a feature matrix ``x``.

    Each row only needs, per leaf, the pattern of path features it satisfies;
    the leaf's attributions for that pattern come from a table built once per
    model.  Split tests are evaluated once per distinct (feature, threshold)
    and shared by every leaf below them.
    """
    rows = x.shape[0]
    phi_t = np.zeros((n_features, rows))
    tests: dict[tuple[int, float], np.ndarray] = {}

    def at_most(feat: int, thr: float) -> np.ndarray:
        key = (feat, thr)
        hit = tests.get(key)
        if hit is None:
            hit = tests[key] = x[:, feat] <= thr
        return hit

    for p, table in zip(paths, _leaf_tables(paths)):
        if not p.features:
            continue
        satisfied = []
        for feat, splits in zip(p.features, p.splits):
            passed = None
            for thr, left in splits:
                cond = at_most(feat, thr) if left else ~at_most(feat, thr)
                passed = cond if passed is None else passed & cond
            satisfied.append(passed)
        if table is None:
            contrib = _direct_leaf(p, np.array(satisfied, dtype=float))
            for k, feat in enumerate(p.features):
                phi_t[feat] += contrib[k]
            continue
        pattern = np.zeros(rows, dtype=np.int64)
        for k, passed in enumerate(satisfied):
            pattern |= passed.astype(np.int64) << k
        for k, feat in enumerate(p.features):
            phi_t[feat] += table[k][pattern]
    return phi_t.T


def shap_arrays(df: DataFrame, model: TreeEnsemble, keep_cols: Sequence[str],
                features: Sequence[str] | None = None) -> DataFrame:
    """One row per input row: kept columns, ``feature_values`` and ``shap_values`` (arrays in the order of the features)
    and base_value.  Runs as ``mapInPandas`` over Arrow batches.
    """
    features = list(features or model.features)
    paths = leaf_paths(model)
    base = base_value(paths)
    keep_cols = list(keep_cols)
    numbers = T.ArrayType(T.DoubleType())
    out_schema = T.StructType(
        [df.schema[c] for c in keep_cols]
        + [
            T.StructField("feature_values", numbers),
            T.StructField("shap_values", numbers),
            T.StructField("base_value", T.DoubleType()),
        ]
    )

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float, na_value=np.nan)
            out = pdf[keep_cols].copy()
            out["feature_values"] = list(x)
            out["shap_values"] = list(shap_matrix(x, paths, len(features)))
            out["base_value"] = base
            yield out

    cols = list(dict.fromkeys(keep_cols + features))
    return df.select(*cols).mapInPandas(explain, out_schema)


def shap_long(df: DataFrame, model: TreeEnsemble, keep_cols: Sequence[str],
              features: Sequence[str] | None = None) -> DataFrame:
    """One row per (input row, feature): kept columns, feature, feature_value,
    shap_value and base_value, expanded in the JVM from :func:`shap_arrays`.
    """
    features = list(features or model.features)
    rows = shap_arrays(df, model, keep_cols, features)
    names = F.array(*[F.lit(f) for f in features])
    zipped = F.arrays_zip(names.alias("feature"), F.col("feature_values"), F.col("shap_values"))
    value = F.col("feature_value")
    return rows.select(*keep_cols, "base_value", F.inline(zipped).alias("feature", "feature_value", "shap_value")).select(
        *keep_cols, "feature", F.when(~F.isnan(value), value).alias("feature_value"), "shap_value", "base_value"
    )


def feature_position(features: Sequence[str], col: str = "feature"):
    """1-based position of a feature name in the fixed feature order."""
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col(col)).cast("int")


def shap_summary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: mean |SHAP|, mean SHAP, value-attribution correlation and rank.

    Rank 1 is the largest mean |SHAP|; ties go to the earlier feature.  The
    ranking window sees one row per feature only.
    """
    agg = rows.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
        F.avg("shap_value").alias("mean_shap"),
        # Pearson correlation, NULL (not a division error) when either side is constant.
        F.try_divide(
            F.covar_samp("feature_value", "shap_value"),
            F.stddev_samp("feature_value") * F.stddev_samp("shap_value"),
        ).alias("corr_value_shap"),
    )
    ranked = agg.withColumn("position", feature_position(features))
    order = Window.orderBy(F.desc("mean_abs_shap"), F.asc("position"))
    corr = F.when(~F.isnan("corr_value_shap"), F.col("corr_value_shap"))
    return ranked.select(
        "feature", "mean_abs_shap", "mean_shap", corr.alias("corr_value_shap"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
