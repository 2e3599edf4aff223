"""Delivery-delay analysis: cleaned dimensions, cohort statistics, breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstat.functions.dates import delay_flag, month_start
from parcelstat.operators import orders as orders_op
from parcelstat.operators.orders import DELAYED, ON_TIME
from parcelstat.functions.stats import with_t_quantile
from parcelstat.operators.ranktest import mann_whitney, mean_t_interval, z_and_p
from parcelstat.plans import common
from parcelstat.plans.common import AsOf
from parcelstat.schemas import FEATURES, SOURCE_TABLES
from parcelstat.sources.tables import load_tables


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the six source tables by name, register them as views, count their rows.

    Fails with one error naming every absent table before reading a row.
    The six counts run as one job (a union of six scans).
    """
    bound = load_tables(spark, data_dir, SOURCE_TABLES, register=True)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in bound.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def cleaned_orders(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Delivered orders with delivery days, deviation from the estimate and delay flag."""
    return common.clean_orders(spark, data_dir, as_of)


def cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with an English category and missing attributes set to zero."""
    return common.clean_products(spark, data_dir)


def review_delay_pairs(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every scored review of a delivered order with its cohort and delivery days."""
    return common.pairs(spark, data_dir, as_of).select(
        "order_id", "review_score", "is_delayed", "actual_delivery_days", "cohort"
    )


def cohort_score_means(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rows and mean review score of on-time and delayed orders."""
    return common.pairs(spark, data_dir, as_of).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("review_score").cast("double")).alias("avg_score")
    )


def delivery_days_interval(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                           confidence: float = 0.95) -> DataFrame:
    """Mean delivery days over reviewed delivered orders, SEM and Student-t interval."""
    ci = mean_t_interval(common.pairs(spark, data_dir, as_of), [], "actual_delivery_days", confidence)
    return ci.select(
        "n",
        F.col("mean").alias("mean_delivery_days"),
        "sem",
        "t_critical",
        F.col("ci_lower").alias("ci_95_lower"),
        F.col("ci_upper").alias("ci_95_upper"),
    )


def _delay_test(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return mann_whitney(df, group_cols, "review_score", "cohort", ON_TIME, DELAYED)


def mann_whitney_delay_scores(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """One-sided rank test that on-time orders get higher scores than delayed ones."""
    mw = _delay_test(common.pairs(spark, data_dir, as_of), [])
    return mw.select(
        F.coalesce(F.col("n1"), F.lit(0)).cast("long").alias("n_on_time"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("long").alias("n_delayed"),
        F.coalesce(F.col("u_statistic"), F.lit(0.0)).alias("u_statistic"),
        F.coalesce(F.col("tie_term"), F.lit(0.0)).alias("tie_term"),
        "z_score",
        "p_value",
    )


def delay_effect_size(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """How large the delay effect is, beside whether it exists.

    From the rank test's U: ``prob_on_time_higher`` = U / (n1 n2), the
    chance that a random on-time review scores above a random delayed one
    (ties counting half), and ``rank_biserial`` = 2 U / (n1 n2) - 1, in
    [-1, 1].  Also the difference of cohort means.  NULL when a cohort is
    empty.
    """
    mw = _delay_test(common.pairs(spark, data_dir, as_of), [])
    pairs_total = F.col("n1").cast("double") * F.col("n2").cast("double")
    share = F.when(pairs_total > 0, F.col("u_statistic") / pairs_total)
    return mw.select(
        F.coalesce(F.col("n1"), F.lit(0)).cast("long").alias("n_on_time"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("long").alias("n_delayed"),
        share.alias("prob_on_time_higher"),
        (share * 2.0 - 1.0).alias("rank_biserial"),
        (F.col("mean1") - F.col("mean2")).alias("mean_score_difference"),
    )


def delay_impact_report(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                        confidence: float = 0.95) -> DataFrame:
    """One row: rank-test p-value, delivery-days interval and cohort means.

    The review sample is joined once and reduced in one aggregation per
    review score: cohort counts for the rank test, and exact integer sums of
    delivery days and of their squares for the interval (days are whole, so
    n * sum(d^2) - sum(d)^2 is exact in DECIMAL).  Everything after that works
    on at most a handful of rows.
    """
    sample = common.pairs(spark, data_dir, as_of)
    days = F.col("actual_delivery_days").cast("decimal(38,0)")
    cohort = F.col("cohort")
    per_score = sample.groupBy("review_score").agg(
        F.count(F.when(cohort == F.lit(ON_TIME), F.lit(1))).alias("a"),
        F.count(F.when(cohort == F.lit(DELAYED), F.lit(1))).alias("b"),
        F.count(days).alias("n_days"),
        F.sum(days).alias("sum_days"),
        F.sum(days * days).alias("sum_sq_days"),
    )
    below = Window.orderBy("review_score").rowsBetween(Window.unboundedPreceding, -1)
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    t = a + b
    score = F.col("review_score").cast("double")
    # One row per distinct score (five at most), so this window is bounded.
    totals = per_score.withColumn("b_below", F.coalesce(F.sum("b").over(below), F.lit(0))).agg(
        F.sum("a").alias("n1"),
        F.sum("b").alias("n2"),
        F.sum(a * (F.col("b_below").cast("double") + b / 2.0)).alias("u"),
        F.sum(t * t * t - t).alias("tie_term"),
        F.sum(a * score).alias("sum1"),
        F.sum(b * score).alias("sum2"),
        F.sum("n_days").alias("m"),
        F.sum("sum_days").alias("s"),
        F.sum("sum_sq_days").alias("ss"),
    )
    n1 = F.coalesce(F.col("n1"), F.lit(0))
    n2 = F.coalesce(F.col("n2"), F.lit(0))
    u = F.coalesce(F.col("u"), F.lit(0.0))
    z, p = z_and_p(n1, n2, u, F.col("tie_term"))
    m = F.coalesce(F.col("m"), F.lit(0))
    md = m.cast("double")
    spread = (m.cast("decimal(38,0)") * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    variance = F.when(m >= 2, spread / (md * (md - 1.0)))
    sem = F.sqrt(variance) / F.sqrt(md)
    stats = totals.select(
        p.alias("p_value_mann_whitney"),
        F.try_divide(F.col("s").cast("double"), md).alias("mean_delivery_days"),
        sem.alias("sem"),
        F.lit(0.5 + confidence / 2.0).alias("__p"),
        (m - 1).alias("__dof"),
        F.try_divide(F.col("sum1"), n1.cast("double")).alias("avg_score_on_time"),
        F.try_divide(F.col("sum2"), n2.cast("double")).alias("avg_score_delayed"),
        u.alias("u_statistic"),
        z.alias("z_score"),
    )
    stats = with_t_quantile(stats, "__p", "__dof", "t_critical")
    return stats.select(
        "p_value_mann_whitney",
        "mean_delivery_days",
        (F.col("mean_delivery_days") - F.col("t_critical") * F.col("sem")).alias("ci_95_lower"),
        (F.col("mean_delivery_days") + F.col("t_critical") * F.col("sem")).alias("ci_95_upper"),
        "avg_score_on_time",
        "avg_score_delayed",
        "u_statistic",
        "z_score",
    )


def order_rollup(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per order and review score: basket size, value, freight and product means."""
    return common.rollup_rows(spark, data_dir, as_of)


def training_table(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Label and nine features per (order, review score) group, complete rows only."""
    return common.training_rows(spark, data_dir, as_of)


def dataset_shape(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Row and column count of the training table."""
    table = common.training_rows(spark, data_dir, as_of)
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(table.columns)).cast("int").alias("column_count")
    )


def score_distribution_by_cohort(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Counts and shares of each review score (NULL included) per delay cohort."""
    rows = common.pairs(spark, data_dir, as_of, keep_null_scores=True)
    counts = rows.groupBy("cohort", "review_score").agg(F.count(F.lit(1)).alias("n"))
    cohort = Window.partitionBy("cohort")
    return counts.select(
        "cohort", "review_score", "n", (F.col("n") / F.sum("n").over(cohort)).alias("share")
    )


def low_rating_rate_by_deviation(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of low ratings per whole-day deviation from the estimate."""
    return common.training_rows(spark, data_dir, as_of).groupBy("delivery_diff_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_low_rating").cast("long").alias("low_rating_rows"),
        F.avg(F.col("is_low_rating").cast("double")).alias("low_rating_rate"),
        F.sum("is_delayed").cast("long").alias("delayed_rows"),
    )


def _breakdown(df: DataFrame, key: str) -> DataFrame:
    mw = _delay_test(df, [key])
    return mw.select(
        key,
        F.col("n1").alias("n_on_time"),
        F.col("n2").alias("n_delayed"),
        F.col("mean1").alias("avg_score_on_time"),
        F.col("mean2").alias("avg_score_delayed"),
        "u_statistic",
        "z_score",
        "p_value",
    )


def _with_state(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    shoppers = common.tables(spark, data_dir, "shoppers")["shoppers"].select("customer_id", "customer_state")
    return df.join(shoppers, on="customer_id", how="left")


def delay_impact_by_category(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per English category: cohort means and the rank test within the category."""
    rows = common.pairs(spark, data_dir, as_of).join(common.order_categories(spark, data_dir), "order_id", "inner")
    return _breakdown(rows, "product_category")


def delay_impact_by_seller(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per seller: cohort means and the rank test over reviews of orders carrying its items.

    A review row counts once for each distinct seller of its order.  Sellers
    are many and skewed; the test aggregates (seller, score) counts
    partially, so a dominant seller costs no more than its five scores.
    """
    rows = common.pairs(spark, data_dir, as_of).join(common.order_sellers(spark, data_dir), "order_id", "inner")
    return _breakdown(rows, "seller_id")


def low_rating_rate_by_freight_share(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                                     bands: int = 10) -> DataFrame:
    """Low-rating share by freight as a fraction of goods value, in fixed-width bands.

    band = floor(freight / order value * bands), capped at ``bands`` (freight
    at least the goods value); rows with zero order value fall in the top band.
    """
    table = common.training_rows(spark, data_dir, as_of)
    ratio = F.try_divide(F.col("total_freight_value"), F.col("total_order_value"))
    band = F.least(F.coalesce(F.floor(ratio * F.lit(bands)), F.lit(bands)), F.lit(bands)).cast("int")
    return table.withColumn("freight_band", band).groupBy("freight_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_low_rating").cast("long").alias("low_rating_rows"),
        F.avg(F.col("is_low_rating").cast("double")).alias("low_rating_rate"),
        F.avg((F.col("is_delayed") == 1).cast("double")).alias("delayed_share"),
    )


def delay_impact_by_state(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per customer state (NULL when unknown): cohort means and the rank test."""
    return _breakdown(_with_state(spark, data_dir, common.pairs(spark, data_dir, as_of)), "customer_state")


def delay_impact_by_month(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per purchase month: reviews, delay share, cohort means and the rank statistic."""
    rows = common.pairs(spark, data_dir, as_of).withColumn("purchase_month", month_start(F.col("purchase_time")))
    mw = _delay_test(rows, ["purchase_month"])
    reviews = F.col("n1") + F.col("n2")
    return mw.select(
        "purchase_month",
        reviews.cast("long").alias("reviews"),
        (F.col("n2") / reviews).alias("delayed_share"),
        F.col("mean1").alias("avg_score_on_time"),
        F.col("mean2").alias("avg_score_delayed"),
        "u_statistic",
        "z_score",
    )


def delivery_days_interval_by_state(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean delivery days per customer state with a 95% Student-t interval."""
    rows = _with_state(spark, data_dir, common.pairs(spark, data_dir, as_of))
    ci = mean_t_interval(rows, ["customer_state"], "actual_delivery_days")
    return ci.select(
        "customer_state",
        "n",
        F.col("mean").alias("mean_delivery_days"),
        F.col("ci_lower").alias("ci_95_lower"),
        F.col("ci_upper").alias("ci_95_upper"),
    )


def late_rate_by_seller(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per seller: delivered orders carrying its items, late ones and the share.

    After the join on order_id the rows are already partitioned by order, so
    the (order, seller) de-duplication needs no further shuffle; the seller
    totals then aggregate partially before their shuffle.
    """
    lines = common.tables(spark, data_dir, "order_lines")["order_lines"].select("order_id", "seller_id")
    o = common.clean_orders(spark, data_dir, as_of).select("order_id", "is_delayed", "actual_delivery_days")
    per_order = o.join(lines, "order_id", "inner").groupBy("order_id", "seller_id").agg(
        F.first("is_delayed").alias("is_delayed"), F.first("actual_delivery_days").alias("days")
    )
    agg = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_delayed").cast("long").alias("late_orders"),
        F.avg(F.col("days").cast("double")).alias("mean_delivery_days"),
    )
    return agg.select(
        "seller_id", "orders", "late_orders", (F.col("late_orders") / F.col("orders")).alias("late_rate"),
        "mean_delivery_days",
    )


def late_rate_by_category(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per English category: delivered orders, late orders and share of low ratings."""
    reviews = common.tables(spark, data_dir, "order_reviews")["order_reviews"]
    per_order_reviews = reviews.where(F.col("review_score").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("low"),
    )
    o = common.clean_orders(spark, data_dir, as_of).select("order_id", "is_delayed")
    rows = (
        o.join(common.order_categories(spark, data_dir), "order_id", "inner")
        .join(per_order_reviews, "order_id", "left")
    )
    agg = rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_delayed").cast("long").alias("late_orders"),
        F.sum("scored").alias("scored"),
        F.sum("low").alias("low"),
    )
    return agg.select(
        "product_category",
        "orders",
        "late_orders",
        (F.col("late_orders") / F.col("orders")).alias("late_rate"),
        F.try_divide(F.col("low").cast("double"), F.col("scored").cast("double")).alias("low_rating_share"),
    )


def _repeat_rates(spark: SparkSession, data_dir: str, as_of: AsOf, by: list[str]) -> DataFrame:
    """Repeat-purchase rate of buyers by columns of their first delivered order's customer row and its delay.

    One aggregation per buyer finds the first delivered order (minimum of
    (purchase time, order id)) and the latest purchase of any status; both
    are partial aggregates, so a buyer with a huge history is combined
    map-side instead of being collected into one task.
    """
    t = common.tables(spark, data_dir, "shop_orders", "shoppers")
    buyers = t["shoppers"].select("customer_id", "customer_unique_id", *by)
    flag = delay_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"), as_of)
    rows = t["shop_orders"].join(buyers, "customer_id", "inner").select(
        "customer_unique_id",
        F.col("order_purchase_timestamp").alias("purchase_time"),
        F.when(
            F.col("order_status") == F.lit("delivered"),
            F.struct(
                F.col("order_purchase_timestamp").alias("t"), F.col("order_id").alias("id"),
                flag.cast("int").alias("is_delayed"), *by,
            ),
        ).alias("delivered"),
    )
    per_buyer = rows.groupBy("customer_unique_id").agg(
        F.min("delivered").alias("first"), F.max("purchase_time").alias("last_purchase")
    ).where(F.col("first").isNotNull())
    cohorts = per_buyer.select(
        *[F.col("first")[c].alias(c) for c in by],
        orders_op.cohort_of(F.col("first.is_delayed")).alias("cohort"),
        (F.col("last_purchase") > F.col("first.t")).alias("repeats"),
    )
    agg = cohorts.groupBy(*by, "cohort").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("repeats"), 1)).alias("repeat_buyers")
    )
    return agg.select(*by, "cohort", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"))


def repeat_purchase_after_delay(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Repeat-purchase rate of buyers by the delay of their first delivered order."""
    return _repeat_rates(spark, data_dir, as_of, [])


def repeat_rate_by_state(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Repeat-purchase rate by the delay of the first delivered order and the state it went to."""
    return _repeat_rates(spark, data_dir, as_of, ["customer_state"])


def approx_delivery_quantiles(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of delivery days per cohort.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error
    about 1 / accuracy), so no group is sorted or gathered.
    """
    rows = common.pairs(spark, data_dir, as_of).where(F.col("actual_delivery_days").isNotNull())
    q = F.percentile_approx("actual_delivery_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "cohort", "n",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact customer rows and HyperLogLog++ distinct buyers per state."""
    shoppers = common.tables(spark, data_dir, "shoppers")["shoppers"]
    return shoppers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("approx_buyers"),
    )


def feature_profile(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of the nine inputs, in one pass."""
    table = common.training_rows(spark, data_dir, as_of)
    aggs = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__n"), F.avg(x).alias(f"{f}__mean"), F.stddev_samp(x).alias(f"{f}__sd"),
                 F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    wide = table.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"{f}__n").alias("n"),
            F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__sd").alias("stddev"),
            F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"),
        )
        for i, f in enumerate(FEATURES)
    ])
    return wide.select(F.inline(entries))
