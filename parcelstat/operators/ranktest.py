"""Distributed one-sided Mann-Whitney U test and Student-t intervals.

The rank test never sorts rows.  Rows are counted per (group, value) with a
partial aggregation, so a hot group costs no more than its distinct values.
For each value v with a_v rows in the first sample and b_v in the second,
U = sum_v a_v * (B_v + b_v / 2), B_v the second-sample rows below v, which is
exactly the pair count (greater pairs plus half the ties).  The tie-corrected
normal approximation with continuity correction then gives z and the upper
tail p-value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.functions.stats import normal_upper_tail, with_t_quantile
from parcelstat.operators.prefix import totals_before


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str, sample_col: str,
                 first, second) -> DataFrame:
    """Per (group, value): a = rows of the first sample, b = rows of the second."""
    s = F.col(sample_col)
    return df.groupBy(*group_cols, value_col).agg(
        F.count(F.when(s == F.lit(first), F.lit(1))).alias("a"),
        F.count(F.when(s == F.lit(second), F.lit(1))).alias("b"),
    )


def u_from_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                  distributed_prefix: bool = False) -> DataFrame:
    """Aggregate (group, value, a, b) rows into n1, n2, U, tie term, sum1, sum2.

    With ``distributed_prefix`` the running totals come from
    :func:`totals_before` (for one big group with many distinct values);
    otherwise from a window per group over that group's distinct values.
    """
    if distributed_prefix:
        if group_cols:
            raise ValueError("distributed prefix sums take no group columns")
        with_below = totals_before(counts, [value_col], ["b"]).withColumnRenamed("b_before", "b_below")
    else:
        below = Window.partitionBy(*group_cols).orderBy(F.col(value_col).asc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_below = counts.withColumn("b_below", F.coalesce(F.sum("b").over(below), F.lit(0)))
    a = F.col("a").cast("double")
    b = F.col("b").cast("double")
    t = a + b
    v = F.col(value_col).cast("double")
    return with_below.groupBy(*group_cols).agg(
        F.sum("a").cast("long").alias("n1"),
        F.sum("b").cast("long").alias("n2"),
        F.sum(a * (F.col("b_below").cast("double") + b / 2.0)).alias("u_statistic"),
        # Cast before cubing: a tie group of millions overflows BIGINT.
        F.sum(t * t * t - t).alias("tie_term"),
        F.sum(a * v).alias("sum1"),
        F.sum(b * v).alias("sum2"),
    )


def z_and_p(n1: F.Column, n2: F.Column, u: F.Column, tie_term: F.Column) -> tuple[F.Column, F.Column]:
    """Tie-corrected z with continuity correction, and its upper-tail p-value.

    NULL when a sample is empty or the variance is 0.
    """
    n1d, n2d = n1.cast("double"), n2.cast("double")
    n = n1d + n2d
    variance = n1d * n2d / 12.0 * (n + 1.0 - F.try_divide(tie_term, n * (n - 1.0)))
    sigma = F.sqrt(variance)
    ok = (n1 > 0) & (n2 > 0) & (variance > 0)
    z = F.when(ok, (u - n1d * n2d / 2.0 - 0.5) / sigma)
    return z, normal_upper_tail(z)


def mann_whitney(df: DataFrame, group_cols: Sequence[str], value_col: str, sample_col: str,
                 first, second, distributed_prefix: bool = False) -> DataFrame:
    """One-sided test that ``first`` values exceed ``second`` values, per group.

    Output per group: n1, n2, mean1, mean2 (NULL when a sample is empty),
    u_statistic, tie_term, z_score, p_value.
    """
    counts = value_counts(df, group_cols, value_col, sample_col, first, second)
    agg = u_from_counts(counts, group_cols, value_col, distributed_prefix)
    z, p = z_and_p(F.col("n1"), F.col("n2"), F.col("u_statistic"), F.col("tie_term"))
    return agg.select(
        *group_cols,
        "n1",
        "n2",
        F.try_divide(F.col("sum1"), F.col("n1").cast("double")).alias("mean1"),
        F.try_divide(F.col("sum2"), F.col("n2").cast("double")).alias("mean2"),
        "u_statistic",
        "tie_term",
        z.alias("z_score"),
        p.alias("p_value"),
    )


def mean_t_interval(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    confidence: float = 0.95) -> DataFrame:
    """Mean, standard error and two-sided Student-t interval of non-NULL values.

    One row per group with at least one value (one row overall without
    groups).  SEM, t and the interval are NULL when n < 2.
    """
    x = F.col(value_col).cast("double")
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")
    )
    sem = F.when(F.col("n") >= 2, F.col("sd") / F.sqrt(F.col("n").cast("double")))
    staged = agg.select(
        *group_cols, "n", "mean", sem.alias("sem"),
        F.lit(0.5 + confidence / 2.0).alias("__p"), (F.col("n") - 1).alias("__dof"),
    )
    with_t = with_t_quantile(staged, "__p", "__dof", "t_critical")
    return with_t.select(
        *group_cols,
        "n",
        "mean",
        "sem",
        "t_critical",
        (F.col("mean") - F.col("t_critical") * F.col("sem")).alias("ci_lower"),
        (F.col("mean") + F.col("t_critical") * F.col("sem")).alias("ci_upper"),
    )
