"""Joins that stay balanced when one key holds a large share of the rows.

With adaptive execution's skew handling on (the default, and what
``build_session`` sets), Spark splits oversized join partitions at run time
and a plain join is used.  Without it, :func:`skew_safe_join` finds the hot
keys from a seeded sample of the large side (only keys above a row share are
kept, so at most ``1 / hot_share`` of them reach the driver), spreads each
hot key's rows over ``salt_buckets`` sub-keys by a hash of the row, and
copies the matching small-side rows once per sub-key.  Cold keys join as
usual.  The result equals the plain inner join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def adaptive_skew_handling(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.02, sample_fraction: float = 0.01,
             seed: int = 42) -> list:
    """Keys holding more than ``hot_share`` of the rows, estimated from a seeded sample."""
    sample = df.select(key).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sample.agg(F.count(F.lit(1)).alias("t"))
    hot = counts.crossJoin(F.broadcast(total)).where(F.col("n") > F.col("t") * F.lit(hot_share))
    # At most 1 / hot_share keys can pass the share test.
    return [r[key] for r in hot.select(key).limit(int(1 / hot_share) + 1).collect()]


def skew_safe_join(large: DataFrame, small: DataFrame, key: str, salt_from: Sequence[str],
                   salt_buckets: int = 32, hot_share: float = 0.02, force_salting: bool = False) -> DataFrame:
    """Inner join of ``large`` and ``small`` on ``key``, salting hot keys when Spark will not split them.

    ``salt_from`` names columns of ``large`` whose hash spreads a hot key's
    rows deterministically (retries give the same sub-keys).
    """
    if adaptive_skew_handling(large) and not force_salting:
        return large.join(small, on=key, how="inner")
    hot = hot_keys(large, key, hot_share)
    if not hot:
        return large.join(small, on=key, how="inner")
    is_hot = F.col(key).isin(hot)
    salted_large = large.withColumn(
        _SALT, F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salt_buckets))).otherwise(0)
    )
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn(_SALT, F.explode(copies))
    return salted_large.join(salted_small, on=[key, _SALT], how="inner").drop(_SALT)
