"""Order-level joins and roll-ups: review pairs, baskets and the training table.

The training table groups the join of orders x reviews x lines x products by
(order, review score, delivery measures).  Rather than joining reviews to
lines row by row, lines are first rolled up to one basket row per order
(partial aggregation before the shuffle) and the reviews then multiply the
basket: k equal review rows give k times the count and sums, exactly as the
flat join would, while the review x line product is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.operators.skew import skew_safe_join
from parcelstat.schemas import FEATURES

ON_TIME, DELAYED = "on_time", "delayed"


def cohort_of(is_delayed) -> F.Column:
    """'delayed' for flag 1, else 'on_time'."""
    flag = F.col(is_delayed) if isinstance(is_delayed, str) else is_delayed
    return F.when(flag == 1, F.lit(DELAYED)).otherwise(F.lit(ON_TIME))


def review_delay_pairs(orders_clean: DataFrame, reviews: DataFrame, keep_null_scores: bool = False) -> DataFrame:
    """Each review row of a delivered order with its cohort and delivery days.

    Repeated review rows stay repeated.  By default rows without a score are
    dropped, as the delay tests need a score.
    """
    r = reviews.select("order_id", "review_score")
    if not keep_null_scores:
        r = r.where(F.col("review_score").isNotNull())
    o = orders_clean.select("order_id", "customer_id", "purchase_time", "is_delayed", "actual_delivery_days")
    return r.join(o, on="order_id", how="inner").withColumn("cohort", cohort_of("is_delayed"))


def order_baskets(lines: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Per order: lines with a known product, exact money sums and attribute sums.

    Lines whose product is unknown drop (inner join).  Money stays DECIMAL
    until the caller casts it, so sums are exact.  One product can carry a
    tenth of all lines, so the join is skew-safe (see :mod:`skew`).
    """
    p = products_clean.select(
        "product_id", "product_weight_g", "product_photos_qty", "product_description_length"
    )
    lines = lines.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    return (
        skew_safe_join(lines, p, "product_id", ["order_id", "order_item_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("price").alias("price_sum"),
            F.sum("freight_value").alias("freight_sum"),
            F.sum(F.col("product_weight_g").cast("long")).alias("weight_sum"),
            F.sum(F.col("product_photos_qty").cast("long")).alias("photos_sum"),
            F.sum(F.col("product_description_length").cast("long")).alias("description_sum"),
        )
    )


def basket_features(n_lines: F.Column, price: F.Column, freight: F.Column, weight: F.Column,
                    photos: F.Column, description: F.Column) -> list[F.Column]:
    """The six basket features from line counts and sums."""
    return [
        n_lines.cast("long").alias("items_count"),
        price.cast("double").alias("total_order_value"),
        freight.cast("double").alias("total_freight_value"),
        (weight.cast("double") / n_lines.cast("double")).alias("avg_product_weight"),
        (photos.cast("double") / n_lines.cast("double")).alias("avg_photos_qty"),
        (description.cast("double") / n_lines.cast("double")).alias("avg_description_length"),
    ]


def order_rollup(orders_clean: DataFrame, reviews: DataFrame, lines: DataFrame,
                 products_clean: DataFrame) -> DataFrame:
    """The roll-up of :func:`basket_rollup`, with the baskets made from lines and products."""
    return basket_rollup(orders_clean, reviews, order_baskets(lines, products_clean))


def basket_rollup(orders_clean: DataFrame, reviews: DataFrame, baskets: DataFrame) -> DataFrame:
    """One row per (order, review score, delivery days, deviation, delay flag).

    Reviews are kept with NULL scores and repeats; NULL keys group together.
    Orders without a review or without a line of a known product give no row.
    """
    o = orders_clean.select("order_id", "actual_delivery_days", "delivery_diff_days", "is_delayed")
    r = reviews.select("order_id", "review_score")
    keys = ["order_id", "review_score", "actual_delivery_days", "delivery_diff_days", "is_delayed"]
    grouped = (
        o.join(r, on="order_id", how="inner")
        .join(baskets, on="order_id", how="inner")
        .groupBy(*keys)
        .agg(
            F.sum("n_lines").alias("n"),
            F.sum("price_sum").alias("p"),
            F.sum("freight_sum").alias("f"),
            F.sum("weight_sum").alias("w"),
            F.sum("photos_sum").alias("ph"),
            F.sum("description_sum").alias("d"),
        )
    )
    return grouped.select(
        *keys,
        *basket_features(F.col("n"), F.col("p"), F.col("f"), F.col("w"), F.col("ph"), F.col("d")),
    )


def low_rating_label(score: F.Column) -> F.Column:
    """1 when the score is at most 2, else 0 (also for a NULL score)."""
    return F.when(score <= 2, F.lit(1)).otherwise(F.lit(0)).cast("int")


TRAINING_COLUMNS: list[str] = ["order_id", "is_low_rating", *FEATURES]


def training_table(orders_clean: DataFrame, reviews: DataFrame, lines: DataFrame,
                   products_clean: DataFrame) -> DataFrame:
    """The model's training rows: label and nine features, rows with a NULL dropped."""
    return training_rows(order_rollup(orders_clean, reviews, lines, products_clean))


def training_rows(rolled: DataFrame) -> DataFrame:
    """Label and features of rolled-up rows, without those that lack one."""
    return rolled.select(
        "order_id",
        low_rating_label(F.col("review_score")).alias("is_low_rating"),
        *FEATURES,
    ).na.drop(how="any")


def order_features(orders_clean: DataFrame, lines: DataFrame, products_clean: DataFrame) -> DataFrame:
    """The nine model inputs for every delivered order, reviewed or not.

    One row per order with at least one line of a known product and
    non-NULL delivery days; no review is read.
    """
    b = order_baskets(lines, products_clean)
    o = orders_clean.select(
        "order_id", "customer_id", "purchase_time", "actual_delivery_days", "delivery_diff_days", "is_delayed"
    )
    return (
        o.join(b, on="order_id", how="inner")
        .where(F.col("actual_delivery_days").isNotNull() & F.col("delivery_diff_days").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "purchase_time",
            "actual_delivery_days",
            "delivery_diff_days",
            "is_delayed",
            *basket_features(
                F.col("n_lines"), F.col("price_sum"), F.col("freight_sum"),
                F.col("weight_sum"), F.col("photos_sum"), F.col("description_sum"),
            ),
        )
    )
