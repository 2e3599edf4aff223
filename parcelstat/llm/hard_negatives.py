"""Hard negatives for training embeddings: vectors of other labels that an anchor finds almost as near as its own kind.

Scores are inner products. A coordinate is added to every candidate so that all lie on a sphere; the higher the score, the
nearer they then are to the anchor, and a cover tree over them can be searched. Each level of the tree halves the distance within which a node
covers what is below it. This distance bounds the scores there from above and below, so nodes outside the scores
that are looked for are skipped, the most promising ones come first, and what remains is compared exactly.

Candidates are dealt into blocks, each with a tree of its own; groups of anchors visit all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.session import ensure_checkpoint_dir

#: Anchors and candidates that are multiplied at once, and finds that are held before they are sifted.
_ANCHORS, _CANDIDATES, _FINDS = 1024, 2048, 1 << 20


def matrix(embeddings: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    """A row for each vector, with components rounded down to whole steps of 1 / ``scale``; shorter vectors end in zeros."""
    column = embeddings.combine_chunks() if isinstance(embeddings, pa.ChunkedArray) else embeddings
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


@dataclass(frozen=True)
class Node:
    """Part of a cover tree: vectors that stand alone, and centres with what they cover and how far that is from them at most."""

    alone: np.ndarray
    centres: np.ndarray
    reach: np.ndarray
    below: list[Node]


class CoverTree:
    """Vectors of whole numbers, laid on a sphere by a further coordinate, to be searched by inner products."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        self.radius = float(np.sqrt(squares.max(initial=0)))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - squares, 0))])
        self.root = self._node(np.arange(len(vectors)), 2 * self.radius)

    def _node(self, members: np.ndarray, reach: float) -> Node:
        """Covers ``members``, which lie within ``reach`` of one of them, by centres that are more than half of that apart."""
        if len(members) <= 32 or reach <= 0.01 * self.radius:
            return Node(members, members[:0], np.zeros(0), [])
        centres, owner, far = 0, np.empty(len(members), np.int64), np.empty(len(members))
        left, chosen = np.arange(len(members)), []
        while left.size:
            first = self.points[members[left[:256]]]
            close = 2 * self.radius**2 - 2 * (first @ first.T) <= (reach / 2) ** 2
            new, free = [], np.ones(len(first), bool)
            for i in range(len(first)):
                if free[i]:
                    new.append(i)
                    free &= ~close[i]
            apart = 2 * self.radius**2 - 2 * (self.points[members[left]] @ first[new].T)
            apart[new, np.arange(len(new))] = -np.inf  # a centre covers itself
            nearest = apart.argmin(axis=1)
            apart = np.sqrt(np.maximum(apart[np.arange(len(left)), nearest], 0))
            covered = apart <= reach / 2
            covered[: len(first)] = True
            owner[left[covered]], far[left[covered]] = nearest[covered] + centres, apart[covered]
            chosen += left[new].tolist()
            centres += len(new)
            left = left[~covered]
        parts = np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])
        inner = [(c, float(far[x].max()), members[x]) for c, x in zip(chosen, parts, strict=True) if len(x) > 1]
        alone = members[[c for c, x in zip(chosen, parts, strict=True) if len(x) == 1]]
        return Node(alone, members[[c for c, *_ in inner]], np.array([r for _, r, _ in inner]), [self._node(x, r) for _, r, x in inner])

    def _range(self, scores: np.ndarray, lengths: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score of anchors with what lies within ``reach`` of vectors with these ``scores``."""
        # With the anchor scaled to the sphere, scores follow from distances there, and nothing is nearer than the
        # distance of the centre less its reach. A little more reach makes up for rounding.
        r, reach = self.radius, reach + 0.001 * self.radius + 1e-6
        scale = np.maximum(lengths, 1e-9)[:, None] / max(r, 1e-9)
        apart = np.sqrt(np.maximum(2 * r**2 - 2 * scores / scale, 0))
        most = np.minimum(scores / scale + r * reach, r**2 - np.maximum(apart - reach, 0) ** 2 / 2)
        least = np.maximum(scores / scale - r * reach, r**2 - (apart + reach) ** 2 / 2)
        return least * scale, most * scale

    def search(self, anchors: np.ndarray, finds: Finds) -> None:
        """Gives ``finds`` all vectors whose scores it wants, and perhaps more, the most promising parts of the tree first."""
        lengths = np.sqrt((anchors**2).sum(axis=1))
        # Sums of whole numbers are exact in any order while the product of the lengths is.
        exact = float(lengths.max(initial=0)) * self.radius
        kind = np.float32 if exact < 2**24 else np.float64 if exact < 2**53 else np.int64
        q, x = anchors.astype(kind), self.vectors.astype(kind)
        queue, turn = [(0.0, 0, np.arange(len(anchors)), self.root)], 0
        while queue:
            _, _, live, node = heapq.heappop(queue)
            at, step = 0, 256  # few at first, as these show what is worth finding
            while at < len(node.alone):
                part = node.alone[at : at + step]
                finds.add(live, part, q[live] @ x[part].T)
                at, step = at + step, min(2 * step, _CANDIDATES)
            for at in range(0, len(node.centres), _CANDIDATES):
                part = slice(at, at + _CANDIDATES)
                least, most = self._range((q[live] @ x[node.centres[part]].T).astype(np.float64), lengths[live], node.reach[part])
                low, high = finds.wanted(live)
                open_ = (most >= low[:, None]) & (least <= high[:, None])
                for k in np.flatnonzero(open_.any(axis=0)).tolist():
                    turn += 1
                    heapq.heappush(queue, (-float(most[open_[:, k], k].max()), turn, live[open_[:, k]], node.below[at + k]))


class Finds:
    """For each anchor the best few vectors in each of its ranges of scores, among those of its own label or of others.

    A range is (lowest, highest); the scores are whole numbers, and of equal ones the smaller ``ids`` come first.
    """

    def __init__(self, anchors: pa.Table, vectors: pa.Table, ranges: np.ndarray, most: int, same_label: bool) -> None:
        self.kinds, self.rows = ([x[c].to_numpy() for x in (anchors, vectors)] for c in ("kind", "row"))
        self.ids = vectors["id"].to_numpy()
        self.ranges, self.most, self.same_label = ranges, most, same_label
        self.low, self.high = ranges[:, :, 0].min(axis=1), ranges[:, :, 1].max(axis=1)
        self.held = [np.zeros((3, 0), np.int64)]
        self.size = 0

    def wanted(self, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.low[live], self.high[live]

    def add(self, live: np.ndarray, vectors: np.ndarray, scores: np.ndarray) -> None:
        low, high = self.wanted(live)
        fits = scores >= low[:, None].astype(scores.dtype)
        if high.max() < np.inf:
            fits &= scores <= high[:, None].astype(scores.dtype)
        i, j = np.nonzero(fits)
        anchor, vector = live[i], vectors[j]
        own = ((self.kinds[0][anchor] == self.kinds[1][vector]) == self.same_label) & (self.rows[0][anchor] != self.rows[1][vector])
        self.held.append(np.stack([anchor[own], vector[own], scores[i[own], j[own]].astype(np.int64)]))
        self.size += int(own.sum())
        if self.size > _FINDS or self.same_label:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, range, vector, score) of the best finds; the others are forgotten."""
        anchor, vector, score = np.concatenate(self.held, axis=1)
        order = np.lexsort((self.rows[1][vector], self.ids[vector], -score, anchor))
        anchor, vector, score = anchor[order], vector[order], score[order]
        out = []
        for k in range(self.ranges.shape[1]):
            inside = np.flatnonzero((score >= self.ranges[anchor, k, 0]) & (score <= self.ranges[anchor, k, 1]))
            rank = np.arange(len(inside)) - np.searchsorted(anchor[inside], anchor[inside])
            kept = inside[rank < self.most]
            out.append(np.stack([anchor[kept], np.full(len(kept), k), vector[kept], score[kept]]))
            if self.ranges.shape[1] == 1:  # only what is no worse than the last of enough finds is still wanted
                last = inside[rank == self.most - 1]
                self.low[anchor[last]] = np.maximum(self.low[anchor[last]], score[last])
        found = np.concatenate(out, axis=1)
        self.held = [np.unique(found[[0, 2, 3]], axis=1)]
        self.size = self.held[0].shape[1]
        return tuple(found)


def _searched(most: int, scale: float, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of one block of candidates and one group of anchors: the best finds of each anchor in each of its ranges."""

    def compared(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        if len(vectors) and len(anchors):
            both = matrix(pa.chunked_array([*vectors["embedding"].chunks, *anchors["embedding"].chunks]), scale)
            tree = CoverTree(both[: len(vectors)])
            for i in range(0, len(anchors), _ANCHORS):
                group = anchors.slice(i, _ANCHORS)
                ranges = np.array(group["ranges"].to_pylist(), np.float64)
                finds = Finds(group, vectors, ranges, most, same_label)
                tree.search(both[len(vectors) + i :][: len(group)], finds)
                anchor, *rest = finds.best()
                out.append(np.stack([anchor + i, *rest]))
        anchor, k, vector, score = np.concatenate(out, axis=1)
        return pa.table({"anchor": anchors["row"].take(pa.array(anchor)), "k": pa.array(k, pa.int32()), "id": vectors["id"].take(pa.array(vector)), "row": vectors["row"].take(pa.array(vector)), "score": score})

    return compared


def _best(vectors: DataFrame, anchors: DataFrame, blocks: int, groups: int, most: int, scale: float, same_label: bool) -> DataFrame:
    """The best finds over all blocks, with their rank from 1."""
    block, group = F.pmod("row", F.lit(blocks)).alias("block"), F.pmod("row", F.lit(groups)).alias("group")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = vectors.select("*", block).select("*", each(groups).alias("group")).groupBy("block", "group")
    # As columns of their own, since both sides may come from the same table.
    right = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), group).select("*", each(blocks).alias("block")).groupBy("block", "group")
    found = left.cogroup(right).applyInArrow(_searched(most, scale, same_label), "anchor long, k int, id long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "k").orderBy(F.desc("score"), "id", "row"))
    return found.select("*", rank.alias("rank")).where(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, nearness: tuple[int, int] = (80, 100), scale: float = 256.0, block_rows: int = 8192, group_rows: int = 32768
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows of ``embeddings`` (vec_id, embedding, label)
    where ``is_anchor`` holds.

    An anchor's positives are the rows of its label with the highest scores; the negatives of a positive are the best rows of
    other labels whose score lies between ``nearness`` percent of the positive's. The score is the inner product of the
    vectors after their components are rounded down to whole steps of 1 / ``scale``, in steps; it must fit a long. Equal scores
    are ordered by vec_id. A positive without such negatives gives no row.

    Rows without vec_id, label or vector, and those with a missing or infinite component, take no part. Of rows that are equal in these columns one
    counts; others that share a vec_id are different rows. Shorter vectors end in zeros. Further columns are ignored.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    gap = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select("vec_id", "embedding", "label", is_anchor.alias("is_anchor")).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    rows = rows.where(~gap).select(F.col("vec_id").cast("long").alias("id"), "embedding", F.xxhash64("label").alias("kind"), F.xxhash64("vec_id", "embedding", "label").alias("row"), "is_anchor")
    rows = rows.dropDuplicates(["row"]).checkpoint()
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, groups = max(1, -(-n // block_rows)), max(1, -(-n_anchors // group_rows))
    vectors, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    near = _best(vectors, anchors.withColumn("ranges", everything), blocks, groups, positives, scale, True)
    # At most `positives` rows for each anchor.
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")).checkpoint()
    low, high = nearness
    ranges = F.transform("near", lambda p: F.array(F.ceil(p["score"] * F.lit(low) / 100), F.floor(p["score"] * F.lit(high) / 100)).cast("array<double>"))
    nothing = F.array_repeat(F.array(F.lit(float("inf")), F.lit(float("-inf"))), positives)
    asking = anchors.join(near.select(F.col("anchor").alias("row"), F.slice(F.concat(ranges, nothing), 1, positives).alias("ranges")), "row")
    far = _best(vectors, asking, blocks, groups, negatives, scale, False)
    named = near.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    out = far.join(named, "anchor").withColumn("positive", F.get("near", F.col("k")))
    return out.select(
        "anchor_id", F.col("positive.id").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")
    )
