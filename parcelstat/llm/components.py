"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) except the roots; root is the smallest node of the component.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its smaller ones, to the
    smallest node it sees. The rounds grow with the logarithm of the component's size; every round is checkpointed,
    and no step gathers a component in one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo").distinct().checkpoint()
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.selectExpr("hi as u", "lo as v").union(now.selectExpr("lo as u", "hi as v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) as m")
        large = both.where("v > u").join(least, "u").selectExpr("v as hi", "m as lo")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").selectExpr("lo as hi", "m as lo").where("hi <> lo")
        now = small.union(least.selectExpr("hi", "m as lo")).distinct().checkpoint()
    return now.selectExpr("hi as node", "lo as root")
