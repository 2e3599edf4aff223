"""Tree-ensemble scoring and tree SHAP against hand-worked values and brute force."""

import itertools
import math
import random
import time

import numpy as np
import pytest

from parcelstat.operators.shap import base_value, leaf_paths, shap_long, shap_matrix
from parcelstat.operators.trees import ModelError, TreeEnsemble
from parcelstat.schemas import FEATURES

# A two-tree model small enough to work out by hand.
SMALL_MODEL = [
    # tree, weight, node, feature, threshold, left, right, leaf, cover
    (0, 1.0, 0, "is_delayed", 0.5, 1, 2, None, 100.0),
    (0, 1.0, 1, None, None, None, None, -0.6, 80.0),
    (0, 1.0, 2, "delivery_diff_days", 2.5, 3, 4, None, 20.0),
    (0, 1.0, 3, None, None, None, None, -0.1, 10.0),
    (0, 1.0, 4, None, None, None, None, 0.5, 10.0),
    (1, 0.1, 0, "items_count", 3.5, 1, 2, None, 100.0),
    (1, 0.1, 1, None, None, None, None, -1.0, 50.0),
    (1, 0.1, 2, None, None, None, None, 1.0, 50.0),
]
COLS = ["tree", "tree_weight", "node", "feature", "threshold", "left_child", "right_child", "leaf_value", "cover"]


def _model(rows=SMALL_MODEL):
    return TreeEnsemble.from_rows([dict(zip(COLS, r)) for r in rows])


def _row(delayed, deviation, items):
    values = dict.fromkeys(FEATURES, 0.0)
    values.update(is_delayed=float(delayed), delivery_diff_days=float(deviation), items_count=float(items))
    return [values[f] for f in FEATURES]


CASES = [
    # delayed, deviation, items -> probability, SHAP of delayed, deviation, items
    ((0, -2.5, 1), 0.1978, (-0.26, -0.06, -0.2)),
    ((1, 0, 4), 0.5, (1.04, -0.36, 0.2)),
    ((1, 5, 4), 0.7685, (1.52, 0.36, 0.2)),
]


def test_probabilities_of_hand_worked_rows(spark):
    model = _model()
    df = spark.createDataFrame([tuple(_row(*c[0])) for c in CASES], ", ".join(f"{f} double" for f in FEATURES))
    got = [r["probability"] for r in model.score(df).collect()]
    assert [round(p, 4) for p in got] == [c[1] for c in CASES]


def test_shap_of_hand_worked_rows():
    model = _model()
    paths = leaf_paths(model)
    assert base_value(paths) == pytest.approx(-0.88)
    x = np.array([_row(*c[0]) for c in CASES])
    phi = shap_matrix(x, paths, len(FEATURES))
    idx = [FEATURES.index(f) for f in ["is_delayed", "delivery_diff_days", "items_count"]]
    for k, case in enumerate(CASES):
        assert phi[k, idx] == pytest.approx(case[2], abs=1e-12)
        others = [i for i in range(len(FEATURES)) if i not in idx]
        assert np.all(phi[k, others] == 0)


def _random_model(seed, trees=6, depth=4):
    rng = random.Random(seed)
    rows = []
    for t in range(trees):
        nid = [0]

        def grow(node, level):
            cover = rng.uniform(10, 100)
            if level == depth or rng.random() < 0.2:
                rows.append((t, 1.0 if t == 0 else 0.1, node, None, None, None, None, rng.uniform(-1, 1), cover))
                return
            left, right = nid[0] + 1, nid[0] + 2
            nid[0] += 2
            feat = rng.choice(FEATURES[:4])
            rows.append((t, 1.0 if t == 0 else 0.1, node, feat, float(rng.randint(0, 4)) + 0.5, left, right, None, cover))
            grow(left, level + 1)
            grow(right, level + 1)

        grow(0, 0)
    return _model(rows)


def _expected(tree, node_id, x, known, index):
    n = tree.nodes[node_id]
    if n.is_leaf:
        return n.leaf_value
    f = index[n.feature]
    if f in known:
        return _expected(tree, n.left if x[f] <= n.threshold else n.right, x, known, index)
    lc, rc = tree.nodes[n.left].cover, tree.nodes[n.right].cover
    return (lc * _expected(tree, n.left, x, known, index) + rc * _expected(tree, n.right, x, known, index)) / (lc + rc)


def _brute_shap(model, x):
    index = {f: i for i, f in enumerate(model.features)}
    m = len(model.features)

    def f(known):
        return 2 * sum(t.weight * _expected(t, 0, x, known, index) for t in model.trees)

    phi = np.zeros(m)
    for i in range(m):
        rest = [j for j in range(m) if j != i]
        for size in range(m):
            weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for subset in itertools.combinations(rest, size):
                phi[i] += weight * (f(set(subset) | {i}) - f(set(subset)))
    return phi, f(set())


def test_shap_equals_subset_enumeration():
    model = _random_model(11)
    rng = np.random.default_rng(5)
    x = rng.integers(0, 5, size=(3, len(FEATURES))).astype(float)
    phi = shap_matrix(x, leaf_paths(model), len(FEATURES))
    for k in range(len(x)):
        brute, base = _brute_shap(model, x[k])
        assert phi[k] == pytest.approx(brute, abs=1e-10)
        assert base_value(leaf_paths(model)) == pytest.approx(base, abs=1e-12)


def test_shap_long_is_additive(spark):
    model = _random_model(3, trees=10, depth=5)
    rng = np.random.default_rng(9)
    x = rng.integers(0, 5, size=(40, len(FEATURES))).astype(float)
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "rid int, " + ", ".join(f"{f} double" for f in FEATURES))
    margins = {r["rid"]: r["margin"] for r in model.score(df).collect()}
    shap = shap_long(df, model, ["rid"]).collect()
    assert len(shap) == 40 * len(FEATURES)
    sums = {}
    for r in shap:
        sums[r["rid"]] = sums.get(r["rid"], r["base_value"]) + r["shap_value"]
    for rid, total in sums.items():
        assert total == pytest.approx(2 * margins[rid], abs=1e-10)


def test_invalid_model_is_refused():
    broken = [r for r in SMALL_MODEL if not (r[0] == 0 and r[2] == 4)]
    with pytest.raises(ModelError):
        _model(broken)
    with pytest.raises(ModelError):
        _model([(0, 1.0, 0, "no_such_feature", 1.0, 1, 2, None, 1.0)] + SMALL_MODEL[1:5])


def test_summary_ranks_and_null_correlation(spark):
    from parcelstat.operators.shap import shap_summary

    model = _model()
    rows = [(i, *_row(d, dev, it)) for i, ((d, dev, it), _, _) in enumerate(CASES * 3)]
    df = spark.createDataFrame(rows, "rid int, " + ", ".join(f"{f} double" for f in FEATURES))
    summary = {r["feature"]: r for r in shap_summary(shap_long(df, model, ["rid"]), FEATURES).collect()}
    assert summary["is_delayed"]["rank"] == 1
    # Features off every path have constant zero attributions: no correlation, ranked by position.
    assert summary["avg_photos_qty"]["corr_value_shap"] is None
    off_path = [f for f in FEATURES if f not in ("is_delayed", "delivery_diff_days", "items_count")]
    assert [summary[f]["rank"] for f in off_path] == list(range(4, 10))


def test_direct_evaluation_equals_tables(monkeypatch):
    from parcelstat.operators import shap as shap_module

    model = _random_model(21, trees=5, depth=5)
    paths = leaf_paths(model)
    x = np.random.default_rng(4).integers(0, 5, size=(60, len(FEATURES))).astype(float)
    tabulated = shap_matrix(x, paths, len(FEATURES))
    monkeypatch.setattr(shap_module, "_MAX_TABLE_FEATURES", 0)
    shap_module._TABLES.clear()
    direct = shap_matrix(x, paths, len(FEATURES))
    shap_module._TABLES.clear()
    assert direct == pytest.approx(tabulated, abs=1e-12)


def test_large_ensembles_score_like_small_ones(spark, monkeypatch):
    from parcelstat.operators import trees

    def grown(n_trees, depth, seed):
        rng, rows = random.Random(seed), []
        for t in range(n_trees):
            for node in range(2 ** (depth + 1) - 1):
                inner = node < 2**depth - 1
                rows.append({
                    "tree": t, "tree_weight": 0.1, "node": node, "feature": rng.choice(FEATURES) if inner else None,
                    "threshold": rng.uniform(-1, 1) if inner else None, "left_child": 2 * node + 1 if inner else None,
                    "right_child": 2 * node + 2 if inner else None, "leaf_value": None if inner else rng.gauss(0, 1), "cover": 1.0,
                })
        return TreeEnsemble.from_rows(rows)

    rng = random.Random(1)
    values = [[rng.choice([None, float("nan"), rng.uniform(-1, 1)]) for _ in FEATURES] for _ in range(500)]
    rows = spark.createDataFrame(values, ", ".join(f"{f} double" for f in FEATURES)).coalesce(1)
    small = grown(6, 3, 2)
    compiled = small.score(rows).select("margin").collect()
    monkeypatch.setattr(trees, "COMPILED_NODES", 0)
    assert small.score(rows).select("margin").collect() == compiled
    start = time.monotonic()
    assert len(grown(150, 7, 3).score(rows).where("probability > 0.1").collect()) > 0
    assert time.monotonic() - start < 20
