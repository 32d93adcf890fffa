"""Report orders that stay unpaid, while orders and payments stream in.

An order waits in state until its payment is due. A payment in time ends the
wait; else a timer reports the order. Timers follow the slower of the two
streams, so an order is not reported before the payments of its time have
arrived. Nothing is kept of orders that are paid or reported.

Orders wait in groups, each with one state and a timer for its next order, since
a call of Python for every single order would take most of the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordermart.session import ship_package

HOUR = 3_600_000
#: The time of an order or payment that has not come; later than all others.
UNKNOWN = 2**62
#: Rows of a stream may be this late behind its newest one.
LATENESS = "1 hour"


def _events(rows: DataFrame, time: str, is_payment: bool) -> DataFrame:
    return rows.select("order_id", F.col(time).alias("time"), F.lit(is_payment).alias("is_payment")).withWatermark("time", LATENESS)


def overdue_orders(orders: DataFrame, payments: DataFrame, due_hours: int = 48, early_hours: int = 168, groups: int = 128) -> DataFrame:
    """``order_id``, ``order_purchase_timestamp`` and ``payment_due`` of every order without a payment by that time, once.

    ``orders`` streams ``order_id`` and ``order_purchase_timestamp``,
    ``payments`` ``order_id`` and ``paid_at``, each in the order of its times.
    A payment may come up to ``early_hours`` before its order; one that finds no
    order is forgotten after that time. A row without ``order_id`` only tells that its
    stream has got so far, which a quiet stream needs for its timers to go on. Use
    a sink in append mode; a restart from its checkpoint repeats and loses no order.
    Waiting orders are dealt over ``groups`` states; a checkpoint needs the same number at every restart.
    """
    ship_package(orders.sparkSession)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting = [pd.DataFrame(dict(zip(("order_id", "due", "paid"), state.get)))] if state.exists else []
        arrived = [] if state.hasTimedOut else [rows[["order_id", "due", "paid"]] for rows in batches]
        known = pd.concat(waiting + arrived).groupby("order_id", sort=False).min()
        known = known[(known["due"] == UNKNOWN) | (known["paid"] > known["due"])]
        is_order = known["due"] != UNKNOWN
        wait_until = known["due"].where(is_order, known["paid"] + early_hours * HOUR)
        is_over = wait_until <= state.getCurrentWatermarkMs()
        if is_over.all():
            if state.exists:
                state.remove()
        else:
            left = known[~is_over]
            state.update((left.index.tolist(), left["due"].tolist(), left["paid"].tolist()))
            state.setTimeoutTimestamp(int(wait_until[~is_over].min()))
        yield known.loc[is_over & is_order, ["due"]].reset_index()

    both = _events(orders, "order_purchase_timestamp", False).union(_events(payments, "paid_at", True))
    ms = F.unix_millis("time")
    timed = both.select("order_id", "time", F.pmod(F.xxhash64("order_id"), F.lit(groups)).alias("group"),
                        F.when(F.col("is_payment"), UNKNOWN).otherwise(ms + due_hours * HOUR).alias("due"),
                        F.when(F.col("is_payment"), ms).otherwise(UNKNOWN).alias("paid"))
    overdue = timed.groupBy("group").applyInPandasWithState(
        follow, "order_id string, due long", "order_id array<string>, due array<long>, paid array<long>", "append",
        GroupStateTimeout.EventTimeTimeout)
    return overdue.select("order_id", F.timestamp_millis(F.col("due") - due_hours * HOUR).alias("order_purchase_timestamp"),
                          F.timestamp_millis("due").alias("payment_due"))
