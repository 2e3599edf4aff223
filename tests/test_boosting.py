"""Boosting of several models in the same passes: the trees, the bins and the number of passes."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelstat.operators import gbt
from parcelstat.schemas import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    values = [F.round(F.rand(i) * 9).alias(f) for i, f in enumerate(FEATURES)]
    low = F.rand(99) < F.col(FEATURES[0]) * F.col(FEATURES[1]) / 81
    return spark.range(0, 1500, 1, 3).select(*values).withColumn(gbt.LABEL, low.cast("int")).localCheckpoint()


def test_without_sampling_the_model_is_that_of_mllib(rows):
    params = gbt.GbtParams(n_estimators=5, max_depth=3, learning_rate=0.3, subsample=1.0, colsample_bytree=1.0)
    with gbt.assembled(rows) as points:
        theirs = PipelineModel([gbt.assembler(), params.estimator().fit(points)])
    both = gbt.positive_probability(gbt.fit(rows, params), gbt.positive_probability(theirs, rows, "theirs"), "ours")
    assert both.select(F.max(F.abs(F.col("ours") - F.col("theirs")))).first()[0] < 1e-5


def _jobs(spark, name, task):
    spark.sparkContext.setJobGroup(name, "")
    out = task()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return out, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
