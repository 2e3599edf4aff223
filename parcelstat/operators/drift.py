"""Distance between two samples of many features at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.operators.prefix import totals_before


def _long(df: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(F.inline(values)).where("value IS NOT NULL").select(
        "feature", "value", *[F.lit(int(side == x)).cast("long").alias(x) for x in ("a", "b")]
    )


def sample_distances(first: DataFrame, second: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: sizes ``n1`` and ``n2``, means ``mean1`` and ``mean2`` and the two-sample Kolmogorov-Smirnov statistic.

    Exact, without bins: values are counted, and running counts over (feature, value) give both distribution functions, so
    no task holds all values of a feature. Means and statistic are NULL where a sample is empty.
    """
    counts = _long(first, features, "a").unionAll(_long(second, features, "b")).groupBy("feature", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")
    )
    running = totals_before(counts, ["feature", "value"], ["a", "b"])
    # One row per feature; what earlier features add to the running counts is taken off.
    sizes = running.groupBy("feature").agg(
        F.sum("a").alias("n1"), F.sum("b").alias("n2"),
        F.min("a_before").alias("a_start"), F.min("b_before").alias("b_start"),
        F.sum(F.col("value") * F.col("a")).alias("sum1"), F.sum(F.col("value") * F.col("b")).alias("sum2"),
    )
    share1 = F.try_divide(F.col("a_before") + F.col("a") - F.col("a_start"), F.col("n1"))
    share2 = F.try_divide(F.col("b_before") + F.col("b") - F.col("b_start"), F.col("n2"))
    found = running.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        *[F.first(c).alias(c) for c in ("n1", "n2", "sum1", "sum2")], F.max(F.abs(share1 - share2)).alias("ks_statistic")
    )
    names = first.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    size1, size2 = (F.coalesce(F.col(n), F.lit(0)) for n in ("n1", "n2"))
    return names.join(found, "feature", "left").select(
        "feature", size1.alias("n1"), size2.alias("n2"),
        F.try_divide("sum1", size1).alias("mean1"), F.try_divide("sum2", size2).alias("mean2"), "ks_statistic",
    )
