"""Shapes of the physical plans: pushdown, pruning, shuffles and Python-free hot paths."""

import re

import pytest

from parcelstat.plans import analysis, frozen, requests

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for tables too large to broadcast (the case at scale)."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_status_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(analysis.cleaned_orders(spark, sf001))
    assert "EqualTo(order_status,delivered)" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "order_approved_at" not in scan and "order_delivered_carrier_date" not in scan


def test_training_table_shuffles(spark, sf001, no_broadcast):
    plan = _plan(analysis.training_table(spark, sf001))
    # lines and products on product_id (2), baskets on order_id (1), products and
    # category names (2), orders and reviews on order_id (2); the final grouping
    # reuses the order_id partitioning.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 7


def test_delay_report_is_one_pass_without_python(spark, sf001, no_broadcast):
    plan = _plan(analysis.delay_impact_report(spark, sf001))
    assert not PYTHON_NODES.search(plan)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 3


@pytest.mark.parametrize("job", [frozen.predict_proba_frozen, frozen.score_orders_from_tables, requests.score_batch])
def test_scoring_stays_in_the_jvm(spark, sf001, job):
    assert not PYTHON_NODES.search(_plan(job(spark, sf001)))


def test_filter_on_score_stays_above_the_generator(spark, sf001):
    df = frozen.predict_proba_frozen(spark, sf001).where("probability > 0.5")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    filter_line = next(i for i, line in enumerate(optimized.splitlines()) if "Filter" in line and "margin" in line)
    generate_line = next(i for i, line in enumerate(optimized.splitlines()) if "Generate" in line)
    assert filter_line < generate_line
