"""Would the model have worked in the past? One training per quarter, on what was known by then."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators import gbt, orders
from parcelstat.plans import common
from parcelstat.plans.common import AsOf
from parcelstat.session import ensure_checkpoint_dir

BACKTEST_SCHEMA = "quarter_start date, n_train bigint, n_test bigint, roc_auc double"


def rolling_backtest(spark: SparkSession, data_dir: str, as_of: AsOf = None, params: gbt.GbtParams = gbt.GbtParams(), parallelism: int = 4) -> DataFrame:
    """Per quarter: how well a model ranks its orders that knows only orders delivered and reviews written before it.

    The test side holds the training rows of orders purchased in the quarter. Both sides must have rows; the area under the
    ROC curve is NULL if one of them has a single class. Baskets are summed once for all quarters, ``parallelism`` quarters
    are prepared and scored at a time, and the models of all quarters grow in the same passes over their rows.
    """
    ensure_checkpoint_dir(spark)
    t = common.tables(spark, data_dir, "order_reviews", "order_lines")
    reviews = t["order_reviews"].select("order_id", "review_score", "review_creation_date")
    clean = common.clean_orders(spark, data_dir, as_of).checkpoint()
    baskets = orders.order_baskets(t["order_lines"], common.clean_products(spark, data_dir)).checkpoint()
    quarter = F.trunc(F.col("purchase_time").cast("date"), "quarter")
    # One row for each quarter of the history.
    starts = sorted(r.start for r in clean.select(quarter.alias("start")).distinct().collect())

    def sides(start: dt.date) -> tuple[dt.date, int, int, DataFrame | None, DataFrame] | None:
        """The rows of both sides; without training rows if no model can be judged."""
        before = F.lit(start).cast("timestamp_ntz")
        known = clean.where((F.col("purchase_time") < before) & (F.col("delivered_to_customer_time") < before))
        past = orders.basket_rollup(known, reviews.where(F.col("review_creation_date") < before), baskets)
        rows = orders.training_rows(past).checkpoint()
        test = orders.training_rows(orders.basket_rollup(clean.where(quarter == F.lit(start)), reviews, baskets)).checkpoint()
        (n_train, train_kinds), (n_test, test_kinds) = (x.agg(F.count("*"), F.count_distinct("is_low_rating")).first() for x in (rows, test))
        if not n_train or not n_test:
            return None
        if train_kinds < 2 or test_kinds < 2:
            return start, n_train, n_test, None, test
        train = gbt.fixed_partitions(rows, "order_id", gbt.training_partitions(n_train), orders.TRAINING_COLUMNS).checkpoint()
        return start, n_train, n_test, train, test

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        quarters = [x for x in pool.map(sides, starts) if x]
        judged = [x for x in quarters if x[3] is not None]
        models = gbt.fit_each([train for _, _, _, train, _ in judged], sum(n for _, n, _, _, _ in judged), params)
        aucs = dict(zip([x[0] for x in judged], pool.map(gbt.validation_auc, models, [x[4] for x in judged])))
    return spark.createDataFrame([(start, n_train, n_test, aucs.get(start)) for start, n_train, n_test, _, _ in quarters], BACKTEST_SCHEMA)
