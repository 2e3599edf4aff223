"""Boosted-tree ensembles stored as node tables, compiled into column expressions.

A node table has one row per node: ``tree``, ``tree_weight``, ``node`` (0 is
the root), ``feature``, ``threshold``, ``left_child``, ``right_child``,
``leaf_value`` and ``cover``.  A row goes left when its feature value is at
most the threshold.  The margin is the weighted sum of the reached leaves and
the probability is 1 / (1 + exp(-2 margin)), the convention of logistic-loss
gradient boosting in MLlib.

The model is a parameter, not data: its node table is read once on the
driver (refusing tables larger than ``max_nodes``) and compiled into one
nested CASE expression per tree.  Scoring then runs inside whole-stage
codegen on every executor, with no shuffle, join or Python worker.  Very large
ensembles are walked with NumPy over Arrow batches instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstat.schemas import FEATURES

DEFAULT_MAX_NODES = 500_000
# Larger ensembles would make an expression that takes longer to compile than to run.
COMPILED_NODES = 4_000


class ModelError(ValueError):
    """The node table does not describe a valid ensemble."""


@dataclass(frozen=True)
class Node:
    node: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.right is None


@dataclass(frozen=True)
class Tree:
    tree: int
    weight: float
    nodes: dict[int, Node] = field(hash=False)


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of binary regression trees with a logistic link."""

    trees: tuple[Tree, ...]
    features: tuple[str, ...] = tuple(FEATURES)

    # -- construction ------------------------------------------------------
    @classmethod
    def from_rows(cls, rows, features=FEATURES) -> "TreeEnsemble":
        by_tree: dict[int, dict[int, Node]] = {}
        weights: dict[int, float] = {}
        for r in rows:
            get = r.get if isinstance(r, dict) else r.__getitem__
            t = int(get("tree"))
            weights.setdefault(t, float(get("tree_weight")))
            node = Node(
                node=int(get("node")),
                feature=get("feature"),
                threshold=None if get("threshold") is None else float(get("threshold")),
                left=None if get("left_child") is None else int(get("left_child")),
                right=None if get("right_child") is None else int(get("right_child")),
                leaf_value=None if get("leaf_value") is None else float(get("leaf_value")),
                cover=0.0 if get("cover") is None else float(get("cover")),
            )
            # Copies of a (tree, node) row are the same node.
            by_tree.setdefault(t, {})[node.node] = node
        ensemble = cls(
            trees=tuple(Tree(t, weights[t], by_tree[t]) for t in sorted(by_tree)),
            features=tuple(features),
        )
        ensemble.validate()
        return ensemble

    @classmethod
    def from_node_table(cls, nodes: DataFrame, max_nodes: int = DEFAULT_MAX_NODES,
                        features=FEATURES) -> "TreeEnsemble":
        """Read a node table (bounded by ``max_nodes``) and validate it."""
        cols = ["tree", "tree_weight", "node", "feature", "threshold", "left_child",
                "right_child", "leaf_value", "cover"]
        rows = nodes.select(*cols).limit(max_nodes + 1).collect()
        if len(rows) > max_nodes:
            raise ModelError(f"node table exceeds {max_nodes} rows; raise max_nodes to accept it")
        return cls.from_rows(rows, features)

    def validate(self) -> None:
        if not self.trees:
            raise ModelError("the node table holds no tree")
        for tree in self.trees:
            if 0 not in tree.nodes:
                raise ModelError(f"tree {tree.tree} has no root node 0")
            seen: set[int] = set()
            stack = [0]
            while stack:
                nid = stack.pop()
                if nid in seen:
                    raise ModelError(f"tree {tree.tree} reaches node {nid} twice")
                seen.add(nid)
                n = tree.nodes.get(nid)
                if n is None:
                    raise ModelError(f"tree {tree.tree} points to missing node {nid}")
                if n.is_leaf:
                    if n.leaf_value is None or not math.isfinite(n.leaf_value):
                        raise ModelError(f"tree {tree.tree} leaf {nid} has no value")
                else:
                    if n.feature not in self.features:
                        raise ModelError(f"tree {tree.tree} node {nid} splits on unknown {n.feature!r}")
                    if n.threshold is None:
                        raise ModelError(f"tree {tree.tree} node {nid} has no threshold")
                    stack.extend([n.left, n.right])

    # -- scoring -----------------------------------------------------------
    def _tree_expr(self, tree: Tree, node_id: int, cols: dict[str, Column]) -> Column:
        n = tree.nodes[node_id]
        if n.is_leaf:
            return F.lit(float(n.leaf_value))
        return F.when(
            cols[n.feature] <= F.lit(float(n.threshold)),
            self._tree_expr(tree, n.left, cols),
        ).otherwise(self._tree_expr(tree, n.right, cols))

    def margin(self, cols: dict[str, Column] | None = None) -> Column:
        """Column with the weighted sum of reached leaves."""
        cols = cols or {f: F.col(f).cast("double") for f in self.features}
        terms = [F.lit(float(t.weight)) * self._tree_expr(t, 0, cols) for t in self.trees]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total

    def batch_margin(self, cols: dict[str, Column]) -> Column:
        """The same column as :meth:`margin`, worked out for Arrow batches by stepping all rows down a tree at once."""
        order = [(t, nid) for t in self.trees for nid in t.nodes]
        place = {(t.tree, nid): i for i, (t, nid) in enumerate(order)}
        nodes = [t.nodes[nid] for t, nid in order]
        leaf = np.array([n.is_leaf for n in nodes])
        feature = np.array([0 if n.is_leaf else self.features.index(n.feature) for n in nodes])
        threshold = np.array([math.inf if n.is_leaf else n.threshold for n in nodes])
        # A leaf leads to itself.
        left, right = (np.array([i if n.is_leaf else place[t.tree, getattr(n, side)] for i, ((t, _), n) in enumerate(zip(order, nodes))]) for side in ("left", "right"))
        value = np.array([n.leaf_value if n.is_leaf else 0.0 for n in nodes])
        roots = [(t.weight, place[t.tree, 0]) for t in self.trees]

        def margins(*inputs: pd.Series) -> pd.Series:
            rows = np.column_stack([x.to_numpy(np.float64, na_value=np.nan) for x in inputs])
            total = np.zeros(len(rows))
            for weight, root in roots:
                at = np.full(len(rows), root)
                while not leaf[at].all():
                    at = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], np.where(leaf[at], at, right[at]))
                total += weight * value[at]
            return pd.Series(total)

        return F.pandas_udf(margins, "double")(*(cols[f] for f in self.features))

    @staticmethod
    def probability_of(margin: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))

    def score(self, df: DataFrame, margin_col: str = "margin", probability_col: str = "probability",
              cols: dict[str, Column] | None = None) -> DataFrame:
        """Append margin and probability columns to ``df``.

        The margin is produced by a one-row ``inline`` generator rather than a
        projection.  A filter on the score (``probability > 0.9``) then stays
        above it: it is neither pushed below and evaluated a second time, nor
        rewritten in terms of the expressions that produced the inputs (which
        would make the optimizer's constraint inference grow exponentially
        with the tree expression).  Filters on other columns still pass.
        """
        cols = cols or {f: F.col(f) for f in self.features}
        inputs = {f: cols[f].cast("double") for f in self.features}
        if sum(len(t.nodes) for t in self.trees) > COMPILED_NODES:
            scored = df.select("*", self.batch_margin(inputs).alias(margin_col))
        else:
            scored = df.select("*", F.inline(F.array(F.struct(self.margin(inputs).alias(margin_col)))))
        return scored.withColumn(probability_col, self.probability_of(F.col(margin_col)))
