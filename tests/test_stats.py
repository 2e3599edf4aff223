"""Rank test, Student-t interval and distribution helpers on small hand-made samples."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelstat.functions.stats import with_t_quantile
from parcelstat.operators.ranktest import mann_whitney, mean_t_interval
from tests.helpers import t_distribution


def _samples(spark, first, second):
    rows = [("on_time", v) for v in first] + [("delayed", v) for v in second]
    return spark.createDataFrame(rows or [("on_time", None)], "cohort string, review_score int").where(
        "review_score IS NOT NULL"
    )


def _brute_u(first, second):
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in first for b in second)


def test_rank_test_with_ties(spark):
    df = _samples(spark, [5, 5, 4, 4, 3], [1, 2, 3, 4])
    r = mann_whitney(df, [], "review_score", "cohort", "on_time", "delayed").first()
    assert r["u_statistic"] == 17.5
    assert r["tie_term"] == 36.0
    assert r["z_score"] == pytest.approx(1.759186, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.039273, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.5 * math.erfc(r["z_score"] / math.sqrt(2)), rel=1e-12)
    assert r["mean1"] == pytest.approx(4.2) and r["mean2"] == pytest.approx(2.5)


@pytest.mark.parametrize("first,second", [([5, 4], []), ([], [1, 2]), ([3, 3], [3, 3, 3])])
def test_rank_test_undefined_cases_are_null(spark, first, second):
    df = _samples(spark, first, second)
    r = mann_whitney(df, [], "review_score", "cohort", "on_time", "delayed").first()
    assert r["z_score"] is None and r["p_value"] is None


def test_rank_test_per_group_matches_pair_counting(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g in ["a", "b", "c"]:
        first = [rng.randint(1, 5) for _ in range(rng.randint(1, 30))]
        second = [rng.randint(1, 5) for _ in range(rng.randint(1, 30))]
        rows += [(g, "on_time", v) for v in first] + [(g, "delayed", v) for v in second]
        expected[g] = _brute_u(first, second)
    df = spark.createDataFrame(rows, "g string, cohort string, review_score int")
    got = {r["g"]: r["u_statistic"] for r in mann_whitney(df, ["g"], "review_score", "cohort", "on_time", "delayed").collect()}
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=25),
    st.lists(st.integers(1, 5), min_size=1, max_size=25),
)
def test_u_is_pair_count_and_complements(spark, first, second):
    df = _samples(spark, first, second)
    r = mann_whitney(df, [], "review_score", "cohort", "on_time", "delayed").first()
    swapped = mann_whitney(df, [], "review_score", "cohort", "delayed", "on_time").first()
    assert r["u_statistic"] == _brute_u(first, second)
    assert r["u_statistic"] + swapped["u_statistic"] == len(first) * len(second)


def test_distributed_prefix_gives_the_same_u(spark):
    rng = random.Random(3)
    first = [rng.random() for _ in range(200)] + [0.5] * 10
    second = [rng.random() for _ in range(150)] + [0.5] * 5
    rows = [("on_time", v) for v in first] + [("delayed", v) for v in second]
    df = spark.createDataFrame(rows, "cohort string, v double")
    r = mann_whitney(df, [], "v", "cohort", "on_time", "delayed", distributed_prefix=True).first()
    assert r["u_statistic"] == _brute_u(first, second)


def test_t_interval_of_small_sample(spark):
    df = spark.createDataFrame([(float(v),) for v in [2, 4, 6, 8, 10]], "x double")
    r = mean_t_interval(df, [], "x").first()
    assert r["n"] == 5 and r["mean"] == 6.0
    assert r["sem"] == pytest.approx(1.414214, abs=1e-6)
    assert r["t_critical"] == pytest.approx(2.776445, abs=1e-6)
    assert (r["ci_lower"], r["ci_upper"]) == (pytest.approx(2.073514, abs=1e-6), pytest.approx(9.926486, abs=1e-6))


def test_t_interval_edge_cases(spark):
    one = mean_t_interval(spark.createDataFrame([(3.0,)], "x double"), [], "x").first()
    assert one["n"] == 1 and one["mean"] == 3.0 and one["sem"] is None and one["ci_lower"] is None
    empty = mean_t_interval(spark.createDataFrame([(None,)], "x double"), [], "x").first()
    assert empty["n"] == 0 and empty["mean"] is None
    same = mean_t_interval(spark.createDataFrame([(4.0,), (4.0,), (4.0,)], "x double"), [], "x").first()
    assert same["sem"] == 0.0 and same["ci_lower"] == same["ci_upper"] == 4.0


@pytest.mark.parametrize(
    "df,expected",
    # Published two-sided 95% critical values of Student's t.
    [(1, 12.706205), (2, 4.302653), (5, 2.570582), (10, 2.228139), (30, 2.042272), (100, 1.983972),
     (1000, 1.962339), (14429, 1.960128)],
)
def test_t_quantile_of_tables(spark, df, expected):
    row = with_t_quantile(spark.createDataFrame([(0.975, float(df))], "p double, v double"), "p", "v", "t").first()
    assert row["t"] == pytest.approx(expected, abs=2e-6)


def test_t_quantile_inverts_the_distribution(spark):
    rows = [(p, float(v)) for p in [0.5, 0.75, 0.975, 0.995] for v in [1, 2, 3, 7, 30, 150, 250, 10_000]]
    df = spark.createDataFrame(rows + [(0.975, 0.0), (0.2, 4.0)], "p double, v double")
    for r in with_t_quantile(df, "p", "v", "t").collect():
        if r["v"] < 1 or r["p"] < 0.5:
            assert r["t"] is None
        else:
            assert t_distribution(r["t"], r["v"]) == pytest.approx(r["p"], abs=1e-11)
