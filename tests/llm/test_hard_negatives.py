import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstat.llm import hard_negatives as hn


def brute_force(rows, anchors, scale=256.0, low=80, high=100):
    kept = {(i, tuple(v), c): None for i, v, c, _ in rows if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    kept = [(i, [math.floor(scale * x) for x in v], c) for i, v, c in kept]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for n, (i, v, c) in enumerate(kept):
        if not anchors(i):
            continue
        scored = [(-score(v, w), j, d) for m, (j, w, d) in enumerate(kept) if m != n]
        for p, j, _ in sorted(x for x in scored if x[2] == c)[:5]:
            near = sorted(x for x in scored if x[2] != c and low * -p <= 100 * -x[0] <= high * -p)[:5]
            out += [(i, j, k + 1, m, -p, -q) for k, (q, m, _) in enumerate(near)]
    return sorted(out)


def vectors(seed, n, dims, spread):
    """Made-up vectors in clusters, some of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    x = np.round(centres[rng.integers(0, 6, n)] + spread * rng.normal(size=(n, dims)), 2)
    return [(i, row.tolist(), int(rng.integers(0, 4)), "clash") for i, row in enumerate(x)]


ODD = [(9001, None, 1, None), (9002, [1.0, 2.0], None, None), (9003, [float("nan"), 1.0], 1, None), (9004, [None, 1.0], 1, None), (9005, [float("inf")], 1, None), (None, [1.0], 1, None), (9010, [], 2, None), (9020, [0.0, 0.0], 2, None)]
SCHEMA = "vec_id long, embedding array<float>, label int, row string"


@pytest.mark.parametrize(("spread", "dims", "blocks"), [(0.0, 3, (100, 10)), (0.05, 4, (8192, 32768)), (1.0, 24, (150, 7))])
def test_negatives_equal_brute_force(spark, spread, dims, blocks):
    rows = vectors(dims, 500, dims, spread) + ODD
    rows += rows[10:40] + [(5, [0.5] * dims, 1, None)]  # repeated rows, and an id that stands for two vectors
    table = spark.createDataFrame(rows, SCHEMA)
    held = [tuple(r) for r in table.collect()]  # as floats of single precision
    out = hn.hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=blocks[0], group_rows=blocks[1]).collect()
    assert sorted(map(tuple, out)) == brute_force(held, lambda i: i % 5 == 0)
    assert len(out) > 100


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame(vectors(1, 20, 3, 1.0), SCHEMA)
    assert hn.hard_negatives(table, F.lit(False)).collect() == hn.hard_negatives(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("size", [1.0, 3e4, 3e6])
def test_tree_covers_all_and_skips_what_is_too_far(size):
    rng = np.random.default_rng(2)
    x = np.floor(size * (np.repeat(rng.normal(size=(40, 8)), 50, axis=0) * 100 + rng.normal(size=(2000, 8))))
    tree = hn.CoverTree(x)

    def members(node):
        return [*node.alone.tolist(), *(m for b in node.below for m in members(b))]

    def check(node):
        for c, r, b in zip(node.centres, node.reach, node.below, strict=True):
            own = members(b)
            assert c in own and np.linalg.norm(tree.points[own] - tree.points[c], axis=1).max() <= r + 1e-3 * tree.radius
            check(b)

    check(tree.root)
    assert sorted(members(tree.root)) == list(range(2000))

    class Seen:
        n = 0

        def wanted(self, live):
            return np.full(len(live), 0.99 * (x[0] @ x[0])), np.full(len(live), np.inf)

        def add(self, live, vectors, scores):
            self.n += scores.size

    seen = Seen()
    tree.search(x[:1], seen)
    assert 50 <= seen.n < 1000
