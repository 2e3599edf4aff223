"""How sure the delay effect is: a bootstrap over orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators.orders import DELAYED, ON_TIME
from parcelstat.plans import common
from parcelstat.plans.common import AsOf


def replicate_sums(kinds: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Per replicate and cohort the redrawn rows and their score sum, for ``kinds`` (cohort, rows, score, orders): how many orders
    have so many rows with this score sum.

    An order that is drawn with replacement comes up about as often as a Poisson variable of mean 1, and orders of one kind
    together as often as one whose mean is their number. So the work depends on the kinds, not on the orders. A kind's draws
    follow from the seed and the kind alone.
    """

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in batch.to_pylist():
                rng = np.random.default_rng([seed, kind["cohort"] == DELAYED, kind["rows"], kind["score"]])
                times = rng.poisson(kind["orders"], replicates)
                columns = np.arange(replicates), np.full(replicates, kind["cohort"]), times * kind["rows"], times * kind["score"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["replicate", "cohort", "rows", "score"])

    out = kinds.mapInArrow(drawn, "replicate long, cohort string, rows long, score long")
    return out.groupBy("replicate", "cohort").agg(F.sum("rows").alias("rows"), F.sum("score").alias("score"))


def delay_effect_bootstrap(spark: SparkSession, data_dir: str, as_of: AsOf = None, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Loss of review stars after late deliveries, with standard error and 95 % interval.

    Whole orders are redrawn with all their reviews, as reviews of one order are not independent. All but the counts are NULL if no
    order was late or none on time.
    """
    pairs = common.pairs(spark, data_dir, as_of)
    per_order = pairs.groupBy("cohort", "order_id").agg(F.count("*").alias("rows"), F.sum("review_score").alias("score"))
    kinds = per_order.groupBy("cohort", "rows", "score").agg(F.count("*").alias("orders"))
    total = lambda cohort, c: F.sum(F.when(F.col("cohort") == cohort, F.col(c)))
    mean = lambda cohort: F.try_divide(total(cohort, "score"), total(cohort, "rows"))
    weighted = kinds.select("cohort", (F.col("rows") * F.col("orders")).alias("rows"), (F.col("score") * F.col("orders")).alias("score"))
    count = lambda cohort: F.coalesce(total(cohort, "rows"), F.lit(0))
    observed = weighted.agg(count(ON_TIME).alias("n_on_time"), count(DELAYED).alias("n_delayed"), (mean(ON_TIME) - mean(DELAYED)).alias("difference"))
    redrawn = replicate_sums(kinds, replicates, seed).groupBy("replicate").agg((mean(ON_TIME) - mean(DELAYED)).alias("d"))
    bounds = F.percentile("d", F.array(F.lit(0.025), F.lit(0.975)))
    spread = redrawn.agg(F.stddev_samp("d").alias("standard_error"), bounds.alias("bounds"))
    given = lambda c: F.when(F.col("difference").isNotNull(), c)
    # One row on either side.
    return observed.crossJoin(spread).select(
        "n_on_time", "n_delayed", "difference", given(F.col("standard_error")).alias("standard_error"), given(F.get("bounds", F.lit(0))).alias("ci_95_lower"), given(F.get("bounds", F.lit(1))).alias("ci_95_upper")
    )
