"""Train/validation splits of the training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstat.operators.prefix import totals_before

TRAIN, VALIDATION = "train", "validation"


def hash_bucket(key: Column, buckets: int = 100) -> Column:
    """First 8 hex digits of MD5(key) as an unsigned integer, modulo ``buckets``.

    Depends only on the key, never on partitioning or row order, and can be
    recomputed by any engine with MD5.
    """
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("long") % F.lit(buckets)


def hash_split(df: DataFrame, key: str = "order_id", validation_percent: int = 20) -> DataFrame:
    """Add ``split``: 'validation' for the top ``validation_percent`` hash buckets.

    All rows of a key land on the same side.
    """
    cut = 100 - validation_percent
    return df.withColumn(
        "split", F.when(hash_bucket(F.col(key)) >= F.lit(cut), F.lit(VALIDATION)).otherwise(F.lit(TRAIN))
    )


def ordered_split(df: DataFrame, order_cols: Sequence[str], output_cols: Sequence[str],
                  train_fraction: float = 0.8) -> DataFrame:
    """Exact positional cut: the first floor(fraction * n) rows in the given order train.

    Rows equal in every ordering column are interchangeable, so they are
    counted once per distinct key, numbered through distributed running
    totals (no single-task global sort), and expanded back.  Output:
    ``row_number`` (1..n) and ``output_cols``, plus ``split``.
    """
    order_cols = list(order_cols)
    counted = df.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("copies"))
    numbered = totals_before(counted, order_cols, ["copies"], with_totals=True)
    expanded = numbered.select(
        *order_cols,
        F.col("copies_total").alias("n_rows"),
        F.explode(F.sequence(F.col("copies_before") + 1, F.col("copies_before") + F.col("copies"))).alias(
            "row_number"
        ),
    )
    cut = F.floor(F.col("n_rows").cast("double") * F.lit(train_fraction))
    return expanded.select(
        F.col("row_number").cast("long").alias("row_number"),
        *output_cols,
        F.when(F.col("row_number") <= cut, F.lit(TRAIN)).otherwise(F.lit(VALIDATION)).alias("split"),
    )
