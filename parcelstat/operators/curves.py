"""Classifier evaluation: exact ROC AUC, ROC points, confusion counts, calibration.

All of them aggregate by predicted value first, so their cost after the
first partial aggregation depends on distinct scores, not rows; running
totals over scores use range-partitioned prefix sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.operators.prefix import totals_before
from parcelstat.operators.ranktest import u_from_counts


def _class_counts(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    y = F.col(label_col)
    return df.groupBy(score_col).agg(
        F.count(F.when(y == 1, F.lit(1))).alias("a"),
        F.count(F.when(y == 0, F.lit(1))).alias("b"),
    )


def roc_auc(df: DataFrame, label_col: str = "is_low_rating", score_col: str = "probability") -> DataFrame:
    """Exact area under the ROC curve (ties count one half), no binning.

    It is the Mann-Whitney U of positives over negatives divided by
    n_pos * n_neg.  One row: n_positive, n_negative, roc_auc (NULL when a
    class is empty).
    """
    counts = _class_counts(df, label_col, score_col)
    agg = u_from_counts(counts, [], score_col, distributed_prefix=True)
    pos = F.coalesce(F.col("n1"), F.lit(0)).cast("long")
    neg = F.coalesce(F.col("n2"), F.lit(0)).cast("long")
    auc = F.when((pos > 0) & (neg > 0), F.col("u_statistic") / (pos.cast("double") * neg.cast("double")))
    return agg.select(pos.alias("n_positive"), neg.alias("n_negative"), auc.alias("roc_auc"))


def roc_curve(df: DataFrame, label_col: str = "is_low_rating", score_col: str = "probability") -> DataFrame:
    """One point per distinct score v: tp and fp among rows scoring at least v."""
    counts = _class_counts(df, label_col, score_col)
    below = totals_before(counts, [score_col], ["a", "b"], with_totals=True).withColumnsRenamed(
        {"a_total": "P", "b_total": "N"}
    )
    tp = (F.col("P") - F.col("a_before")).cast("long")
    fp = (F.col("N") - F.col("b_before")).cast("long")
    return below.select(
        F.col(score_col).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp.cast("double"), F.col("P").cast("double")).alias("tpr"),
        F.try_divide(fp.cast("double"), F.col("N").cast("double")).alias("fpr"),
    )


def confusion(df: DataFrame, group_col: str, label_col: str = "is_low_rating",
              score_col: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision and recall at an inclusive threshold, per group."""
    pred = F.col(score_col) >= F.lit(threshold)
    y = F.col(label_col) == 1
    agg = df.groupBy(group_col).agg(
        F.count(F.when(pred & y, 1)).alias("tp"),
        F.count(F.when(pred & ~y, 1)).alias("fp"),
        F.count(F.when(~pred & ~y, 1)).alias("tn"),
        F.count(F.when(~pred & y, 1)).alias("fn"),
    )
    return agg.select(
        group_col, "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def calibration_bins(df: DataFrame, label_col: str = "is_low_rating", score_col: str = "probability",
                     bins: int = 10) -> DataFrame:
    """Fixed-width probability bins: rows, mean prediction, observed positive rate."""
    b = F.least(F.floor(F.col(score_col) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (
        df.withColumn("bin", b)
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(score_col).alias("mean_probability"),
            F.avg(F.col(label_col).cast("double")).alias("low_rating_rate"),
        )
    )
