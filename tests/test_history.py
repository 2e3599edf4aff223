"""Jobs over the history of buyers, sellers and models, compared with plain loops over the same tables."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelstat.operators.gbt import GbtParams
from parcelstat.plans import analysis, backtest, loyalty, uncertainty
from parcelstat.streaming import sellers
from tests.helpers import rows_of

AS_OF = "2024-07-01"
DAY = dt.timedelta(days=1)


def read(spark, folder, name, *columns):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*columns).collect()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture
def orders(spark, folder):
    """(order_id, buyer, status, purchase, delivered, late) of all orders with a known buyer."""
    buyer = {r[0]: r[1] for r in read(spark, folder, "shoppers", "customer_id", "customer_unique_id")}
    rows = read(spark, folder, "shop_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    today = dt.datetime.fromisoformat(AS_OF)
    return [(i, buyer[c], s, p, d, e is not None and (d or today) > e) for i, c, s, p, d, e in rows if c in buyer]


def test_previous_delivery(spark, folder, orders):
    clean = [o for o in orders if o[2] == "delivered"]
    by_buyer = defaultdict(list)
    for o in clean:
        by_buyer[o[1]].append(o)
    way = {}
    for i, buyer, _, purchase, _, late in clean:
        before = [(d, j, was_late) for j, _, _, _, d, was_late in by_buyer[buyer] if j != i and d is not None and d < purchase]
        way[i] = "none" if not before else "delayed" if max(before)[2] else "on_time", "delayed" if late else "on_time"
    scores = defaultdict(list)
    for i, score in read(spark, folder, "order_reviews", "order_id", "review_score"):
        if i in way and score is not None:
            scores[way[i]].append(score)
    want = [(*k, len(v), sum(v) / len(v), sum(x <= 2 for x in v) / len(v)) for k, v in scores.items()]
    assert rows_of(loyalty.previous_delivery_effect(spark, folder, AS_OF).collect()) == rows_of(want)


def test_previous_delivery_of_made_up_orders(spark):
    t = lambda day: dt.datetime(2023, 1, 1) + day * DAY
    # (order, purchase, delivery): 3 was bought as 2 arrived; 4 arrived before it was bought; 5 follows two deliveries at once.
    rows = [("1", t(0), t(5)), ("2", t(1), t(9)), ("3", t(9), t(20)), ("4", t(22), t(21)), ("5", t(30), None), ("6", t(23), t(25)), ("7", t(24), t(25))]
    table = spark.createDataFrame([("b", i, p, d, 0) for i, p, d in rows], "customer_unique_id string, order_id string, purchase_time timestamp_ntz, delivered_to_customer_time timestamp_ntz, is_delayed int")
    out = {r.order_id: r.previous and r.previous.order_id for r in loyalty.with_previous_delivery(table).collect()}
    assert out == {"1": None, "2": None, "3": "1", "4": "3", "5": "7", "6": "4", "7": "4"}


def test_time_to_next_purchase(spark, folder, orders):
    end = max(r[0] for r in read(spark, folder, "shop_orders", "order_purchase_timestamp"))
    by_buyer = defaultdict(list)
    for o in orders:
        by_buyer[o[1]].append(o)
    days = defaultdict(list)
    for own in by_buyer.values():
        first = min(((o[3], o[0], o[4], o[5]) for o in own if o[2] == "delivered"), default=None)
        if first and first[2] and first[2] <= end:
            back = min((o[3] for o in own if o[0] != first[1] and o[3] > first[2]), default=None)
            days["delayed" if first[3] else "on_time"].append(((back or end) - first[2], back is not None))
    want = []
    for cohort, rows in days.items():
        share = 1.0
        for day in sorted({d.days for d, back in rows if back}):
            at_risk, back = sum(d.days >= day for d, _ in rows), sum(b and d.days == day for d, b in rows)
            share *= 1 - back / at_risk
            want.append((cohort, day, at_risk, back, share))
    assert rows_of(loyalty.time_to_next_purchase(spark, folder, AS_OF).collect()) == rows_of(want)


def test_buyers_by_span(spark, folder, orders, scratch):
    months = defaultdict(list)
    for _, buyer, _, purchase, _, _ in orders:
        months[purchase.date().replace(day=1)].append(buyer)
    out = {(r.first_month, r.last_month): (r.orders, r.approx_buyers) for r in loyalty.distinct_buyers_by_span(spark, folder, f"{scratch}/months").collect()}
    assert set(out) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), (n, buyers) in out.items():
        inside = [x for m, own in months.items() if a <= m <= b for x in own]
        assert n == len(inside) and abs(buyers - len(set(inside))) <= 0.1 * len(set(inside))
    assert spark.read.parquet(f"{scratch}/months").count() == len(months)


def test_bootstrap_error_matches_theory(spark, sf01):
    sums = defaultdict(lambda: defaultdict(list))
    for r in analysis.review_delay_pairs(spark, sf01, AS_OF).select("order_id", "cohort", "review_score").collect():
        sums[r.cohort][r.order_id].append(r.review_score)
    n = {c: sum(map(len, own.values())) for c, own in sums.items()}
    mean = {c: sum(sum(x) for x in own.values()) / n[c] for c, own in sums.items()}
    s = math.sqrt(sum(sum(x - mean[c] for x in rows) ** 2 / n[c] ** 2 for c, own in sums.items() for rows in own.values()))
    row = uncertainty.delay_effect_bootstrap(spark, sf01, AS_OF).first()
    assert (row.n_on_time, row.n_delayed) == (n["on_time"], n["delayed"])
    assert row.difference == pytest.approx(mean["on_time"] - mean["delayed"])
    assert abs(row.standard_error - s) < 0.15 * s
    assert abs(row.ci_95_lower - row.difference + 1.96 * s) < 0.5 * s and abs(row.ci_95_upper - row.difference - 1.96 * s) < 0.5 * s
    assert uncertainty.delay_effect_bootstrap(spark, sf01, AS_OF).first() == row


def test_backtest_sides_equal_training_tables_of_the_time(spark, sf001, scratch):
    out = {r.quarter_start: r for r in backtest.rolling_backtest(spark, sf001, AS_OF, GbtParams(n_estimators=2, max_depth=2)).collect()}
    assert len(out) >= 8 and all(r.roc_auc is None or 0 <= r.roc_auc <= 1 for r in out.values())
    start = sorted(out)[5]
    after = dt.date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)
    tables = {x: spark.read.parquet(os.path.join(sf001, f"{x}.parquet")) for x in ("shop_orders", "order_reviews", "order_lines", "products", "category_names")}
    sides = {
        "train": (F.greatest("order_purchase_timestamp", "order_delivered_customer_date") < F.lit(start), F.col("review_creation_date") < F.lit(start)),
        "test": ((F.col("order_purchase_timestamp") >= F.lit(start)) & (F.col("order_purchase_timestamp") < F.lit(after)), F.lit(True)),
    }
    for side, (bought, reviewed) in sides.items():
        cut = tables | {"shop_orders": tables["shop_orders"].where(bought), "order_reviews": tables["order_reviews"].where(reviewed)}
        for name, table in cut.items():
            table.write.parquet(f"{scratch}/{side}/{name}.parquet")
        assert analysis.training_table(spark, f"{scratch}/{side}", AS_OF).count() == out[start][f"n_{side}"]


def plain_alerts(times, gap, least):
    out, run = [], []
    for t in sorted(times):
        if run and t - run[-1] > gap:
            out, run = [*out, run], []
        run.append(t)
    return [(r[0], r[-1], len(r), r[least - 1]) for r in [*out, run] if len(r) >= least]


def test_pile_ups_do_not_depend_on_the_order_of_arrival():
    rng = random.Random(5)
    for _ in range(300):
        times = [rng.randrange(60) for _ in range(rng.randrange(1, 25))]
        piles, at = [], 0
        while at < len(times):
            step = rng.randrange(1, 6)
            piles, at = sellers.added(piles, times[at : at + step], 4, 3), at + step
        assert [(p.earliest[0], p.last, p.orders, p.earliest[-1]) for p in piles if p.orders >= 3] == plain_alerts(times, 4, 3)
        assert all(len(p.earliest) <= 3 for p in piles)


def test_seller_alerts(spark, folder, scratch):
    of = defaultdict(set)
    for i, seller in read(spark, folder, "order_lines", "order_id", "seller_id"):
        of[i].add(seller)
    late = defaultdict(list)
    for i, status, delivered, estimated in read(spark, folder, "shop_orders", "order_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"):
        if status == "delivered" and delivered and estimated and delivered > estimated:
            for seller in of[i]:
                late[seller].append(delivered)
    want = [(s, *x) for s, times in late.items() for x in plain_alerts(times, 60 * DAY, 2)]
    run = lambda: sellers.seller_delay_alerts_stream(spark, folder, 60, 2, f"{scratch}/out", f"{scratch}/state")
    assert Counter(map(tuple, run().collect())) == Counter(want) and want
    assert Counter(map(tuple, run().collect())) == Counter(want)
