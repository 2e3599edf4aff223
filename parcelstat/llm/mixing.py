"""A training mix in which every source gets its share of words, by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators.prefix import totals_before
from parcelstat.session import ensure_checkpoint_dir, table_path

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Per source of ``sizes`` (source, size): rows, source_size, and target, its words in the mix.

    Sources in the order of their code points, null last, take ``weights`` in turn. The targets share ``share`` times all
    words by weight; none exceeds ``passes`` times its source, and what is above goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    sources = sources.select("*", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one"))
    sources = totals_before(sources, ["unnamed", "source"], ["one"], suffix="_before")
    turn = F.pmod(F.col("one_before"), F.lit(len(weights))).cast("int")
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    most = F.col("source_size") * float(passes)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:  # words per unit of weight; rises until no target is above its limit
        before = level
        full = most <= F.col("weight") * level
        spent, rest = sources.agg(F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if rest:
            level = max(level, (share * total - spent) / rest)
    return sources.select("source", "rows", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def fair_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2, seed: int = 0, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, source) as doc_id, source, size, source_size, target, taken and finish,
    with their columns ``keys``.

    Every source queues its documents in shuffled order, ``passes`` times. The virtual finish time of a document is the number
    of its source's words up to its end, divided by the source's target. All queues are sorted by it into one, which is cut where
    its words reach the total budget, the sum of the targets; there the last document counts in part. So each source gets its
    target up to the size of a document. ``taken`` counts the words of a document before the cut, repeats included. Sorted by ``finish``, its first
    finish time, the documents with taken > 0 interleave the sources in proportion at any point.

    Null texts have size 0 and are never taken; rows without a source form a source. Of equal rows each has a place of its
    own in the queue. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = documents.select("doc_id", "source", *keys, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = sizes.withColumn("number", F.monotonically_increasing_id()).checkpoint()  # the texts are read once
    targets = source_targets(sizes, weights, share, passes)
    budget = targets.agg(F.round(F.sum("target")).cast("long")).first()[0] or 0
    starts = totals_before(targets, ["source"], ["source_size"], suffix="_earlier").withColumnRenamed("source", "of")
    # Sorted by source and shuffled within, so that a large source is dealt to many tasks like all others.
    queue = sizes.select("number", "source", "size", F.xxhash64(F.lit(seed), "doc_id", "size").alias("place"))
    queue = totals_before(queue, ["source", "place", "number"], ["size"], suffix="_ahead").join(starts, F.col("source").eqNullSafe(F.col("of")))
    end = F.col("size_ahead") - F.col("source_size_earlier") + F.col("size")
    turns = F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))
    queue = queue.where("size > 0").select("number", "size", end.alias("end"), "source_size", "target", turns.alias("turn"))
    queue = queue.select("number", "size", ((F.col("end") + F.col("turn") * F.col("source_size")) / F.col("target")).alias("finish"))
    merged = totals_before(queue, ["finish", "number"], ["size"], suffix="_ahead")
    taken = merged.groupBy("number").agg(F.sum(F.greatest(F.lit(0), F.least(F.col("size"), F.lit(budget) - F.col("size_ahead")))).alias("taken"), F.min("finish").alias("finish"))
    out = sizes.join(taken, "number", "left").join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
    return out.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "finish", *keys)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 150 % of the corpus in which sources weigh 5, 2, 1 in turn."""
    return fair_mix(spark.read.parquet(table_path(sf_dir, "documents"))).select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
