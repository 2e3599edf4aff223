"""Alerts when late deliveries of a seller pile up, while orders arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parcelstat.functions.dates import epoch_micros, from_epoch_micros
from parcelstat.operators.cleaning import DELIVERED
from parcelstat.plans import common
from parcelstat.schemas import SHOP_ORDERS
from parcelstat.session import table_path
from parcelstat.sources.tables import stream_table
from parcelstat.streaming.common import StreamTarget, batch_folder_writer, latest_rows, run_available

_MICROSECOND = dt.timedelta(microseconds=1)


class PileUp(NamedTuple):
    """Late deliveries with no long gap between them: the first few times, the last one, and how many there are."""

    earliest: list[int]
    last: int
    orders: int


def added(piles: list[PileUp], times: list[int], gap: int, least: int) -> list[PileUp]:
    """The pile-ups after further deliveries at ``times``, in any order. What is kept of a pile-up doesn't grow with it, and says
    all that later rows can change."""
    out: list[PileUp] = []
    for pile in sorted([*piles, *(PileUp([t], t, 1) for t in times)]):
        if out and pile.earliest[0] - out[-1].last <= gap:
            before = out.pop()
            pile = PileUp(sorted(before.earliest + pile.earliest)[:least], max(before.last, pile.last), before.orders + pile.orders)
        out.append(pile)
    return out


def _updated(gap: int, least: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        earliest, last, orders = state.get if state.exists else ([], [], [])
        times = [int(t) for frame in rows for t in frame["delivered_us"]]
        piles = added([PileUp(list(a), b, n) for a, b, n in zip(earliest, last, orders, strict=True)], times, gap, least)
        state.update(tuple(map(list, zip(*piles, strict=True))))
        alerts = [(p.earliest[0], p.last, p.orders, p.earliest[-1]) for p in piles if p.orders >= least]
        yield pd.DataFrame({"seller_id": [key[0]], "alerts": [alerts]})

    return run


def delay_alerts(orders: DataFrame, sellers: DataFrame, gap: dt.timedelta = dt.timedelta(days=14), least: int = 3) -> DataFrame:
    """For each seller with news in a stream of ``orders``, all its pile-ups of at least ``least`` late deliveries.

    ``sellers`` (order_id, seller_id) has one row for each seller of an order. An order is late if it was delivered after its
    estimate; a pile-up goes on as long as the next late delivery follows within ``gap``.
    """
    late = orders.where((F.col("order_status") == DELIVERED) & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")))
    rows = late.select("order_id", epoch_micros(F.col("order_delivered_customer_date")).alias("delivered_us")).join(sellers, "order_id")
    alerts = "array<struct<first_us:long,last_us:long,late_orders:long,alert_us:long>>"
    return rows.groupBy("seller_id").applyInPandasWithState(
        _updated(gap // _MICROSECOND, least), f"seller_id string, alerts {alerts}", "earliest array<array<long>>, last array<long>, orders array<long>", "update", GroupStateTimeout.NoTimeout
    )


def seller_delay_alerts_stream(spark: SparkSession, data_dir: str, gap_days: int = 14, least: int = 3, output_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Pile-ups of late deliveries by seller, kept right however late an order arrives.

    Every micro-batch writes the alerts of the sellers that it touched; the result is the latest state of each seller.
    """
    target = StreamTarget.resolve(spark, "seller-alerts", output_path, checkpoint_path)
    orders = stream_table(spark, table_path(data_dir, "shop_orders"), SHOP_ORDERS)
    found = delay_alerts(orders, common.order_sellers(spark, data_dir), dt.timedelta(days=gap_days), least)
    run_available(found.writeStream.outputMode("update").option("checkpointLocation", target.checkpoint).foreachBatch(batch_folder_writer(target.output)))
    latest = latest_rows(spark, target.output, ["seller_id"], ["alerts"]).select("seller_id", F.inline("alerts"))
    time = lambda us, name: from_epoch_micros(F.col(us)).alias(name)
    return latest.select("seller_id", time("first_us", "first_delivery"), time("last_us", "last_delivery"), "late_orders", time("alert_us", "alert_at"))
