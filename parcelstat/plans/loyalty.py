"""What deliveries do to buyers over time: later reviews, later purchases, and how many buyers there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstat.functions.dates import delay_flag, month_start, whole_days
from parcelstat.operators.cleaning import DELIVERED
from parcelstat.operators.orders import cohort_of
from parcelstat.plans import common
from parcelstat.plans.common import AsOf
from parcelstat.session import scratch_path


def _buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.tables(spark, data_dir, "shoppers")["shoppers"].select("customer_id", "customer_unique_id")


def with_previous_delivery(orders: DataFrame) -> DataFrame:
    """Adds ``previous`` to ``orders`` (customer_unique_id, order_id, purchase_time, delivered_to_customer_time, is_delayed): the
    buyer's latest other delivery (time, order_id, is_delayed) before the purchase, or NULL.

    Purchases and deliveries of a buyer are read as one sequence, so no order is paired with all others.
    """
    buyer = ["customer_unique_id"]
    own = F.struct(F.col("delivered_to_customer_time").alias("time"), "order_id", "is_delayed")
    arrived = orders.where("delivered_to_customer_time IS NOT NULL")
    earlier = F.lag(own).over(Window.partitionBy(*buyer).orderBy("delivered_to_customer_time", "order_id"))
    # A delivery carries the one before it, for orders that were delivered before their own purchase.
    deliveries = arrived.select(*buyer, own["time"].alias("at"), F.lit(1).alias("kind"), "order_id", own.alias("last"), earlier.alias("before_last"))
    nothing = F.lit(None).cast(deliveries.schema["last"].dataType)
    purchases = orders.select(*buyer, F.col("purchase_time").alias("at"), F.lit(0).alias("kind"), "order_id", nothing.alias("last"), nothing.alias("before_last"), F.struct(*orders.columns).alias("row"))
    # At the same moment purchases come first: a delivery counts only strictly before one.
    until = Window.partitionBy(*buyer).orderBy("at", "kind", "order_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("kind") == 1, F.struct("last", "before_last")), ignorenulls=True).over(until)
    found = purchases.unionByName(deliveries, allowMissingColumns=True).withColumn("latest", latest).where("kind = 0")
    previous = F.when(F.col("latest.last.order_id") == F.col("order_id"), F.col("latest.before_last")).otherwise(F.col("latest.last"))
    return found.select("row.*", previous.alias("previous"))


def previous_delivery_effect(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Review scores by how the buyer's previous delivery went: delayed, on time, or none before."""
    orders = common.clean_orders(spark, data_dir, as_of).join(_buyers(spark, data_dir), "customer_id")
    orders = orders.select("customer_unique_id", "order_id", "purchase_time", "delivered_to_customer_time", "is_delayed")
    # Each order has one row here, however many reviews it got.
    known = with_previous_delivery(orders).select(
        "order_id", F.when(F.col("previous").isNull(), "none").otherwise(cohort_of(F.col("previous.is_delayed"))).alias("previous"), cohort_of("is_delayed").alias("cohort")
    )
    reviews = common.tables(spark, data_dir, "order_reviews")["order_reviews"].select("order_id", "review_score").where("review_score IS NOT NULL")
    return reviews.join(known, "order_id").groupBy("previous", "cohort").agg(
        F.count("*").alias("n"), F.avg("review_score").alias("avg_score"), F.avg((F.col("review_score") <= 2).cast("double")).alias("low_rating_share")
    )


def time_to_next_purchase(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of buyers who have not ordered again, by days since their first delivery and by its delay (Kaplan-Meier estimate).

    Buyers who have not returned by the end of the data count for as long as they were followed.
    """
    orders = common.tables(spark, data_dir, "shop_orders")["shop_orders"]
    end = orders.agg(F.max("order_purchase_timestamp").alias("end"))
    flag = delay_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"), as_of)
    delivery = F.struct("order_purchase_timestamp", "order_id", F.col("order_delivered_customer_date").alias("delivered_at"), flag.alias("is_delayed"))
    rows = orders.select("customer_id", "order_id", "order_purchase_timestamp", F.when(F.col("order_status") == DELIVERED, delivery).alias("delivered")).join(_buyers(spark, data_dir), "customer_id")
    first = rows.groupBy("customer_unique_id").agg(F.min("delivered").alias("first")).where("first IS NOT NULL")
    # The second pass reads each order once more, so a buyer's history is never gathered.
    other = (F.col("order_purchase_timestamp") > F.col("first.delivered_at")) & (F.col("order_id") != F.col("first.order_id"))
    returns = rows.select("customer_unique_id", "order_id", "order_purchase_timestamp").join(first, "customer_unique_id")
    buyers = returns.groupBy("customer_unique_id").agg(F.first("first").alias("first"), F.min(F.when(other, F.col("order_purchase_timestamp"))).alias("return"))
    followed = buyers.crossJoin(F.broadcast(end)).where(F.col("first.delivered_at") <= F.col("end"))  # one row
    day = whole_days(F.col("first.delivered_at"), F.coalesce("return", "end"))
    days = followed.select(cohort_of("first.is_delayed").alias("cohort"), day.alias("day"), F.col("return").isNotNull().alias("returned"))
    # From here on one row for each cohort and day.
    counts = days.groupBy("cohort", "day").agg(F.count("*").alias("n"), F.count_if("returned").alias("returned"))
    later = Window.partitionBy("cohort").orderBy(F.desc("day"))
    counts = counts.select("cohort", "day", F.sum("n").over(later).alias("at_risk"), "returned").where("returned > 0")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("cohort").orderBy("day"))
    return counts.select("cohort", "day", "at_risk", "returned", staying.alias("share_not_returned"))


def monthly_buyers(orders: DataFrame, buyers: DataFrame, log_size: int = 14) -> DataFrame:
    """Per month of purchase: orders, and a sketch of their buyers of 2 ** ``log_size`` registers that can be merged with others."""
    rows = orders.select("customer_id", month_start(F.col("order_purchase_timestamp")).alias("month")).join(buyers, "customer_id")
    return rows.groupBy("month").agg(F.count("*").alias("orders"), F.hll_sketch_agg("customer_unique_id", log_size).alias("buyers"))


def buyers_by_span(months: DataFrame) -> DataFrame:
    """Orders and approximate distinct buyers of every run of months, from the summaries of :func:`monthly_buyers` alone."""
    # One row for each month of the history, so all pairs of them are few.
    first, last = (months.select(F.col("month").alias(c)) for c in ("first_month", "last_month"))
    spans = first.join(last, F.col("first_month") <= F.col("last_month"))
    inside = spans.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")))
    return inside.groupBy("first_month", "last_month").agg(F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))


def distinct_buyers_by_span(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """How many buyers ordered in any run of months. The monthly summaries are written to ``summary_path`` (default: a fresh folder
    under the shared checkpoint folder), from which any later question can be answered without the orders."""
    path = summary_path or scratch_path(spark, "monthly-buyers")
    monthly_buyers(common.tables(spark, data_dir, "shop_orders")["shop_orders"], _buyers(spark, data_dir)).write.parquet(path)
    return buyers_by_span(spark.read.parquet(path))
