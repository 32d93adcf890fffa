import contextlib
import datetime as dt
import io

import pytest

from compare import assert_matches_sql
from ordermart import schemas
from ordermart.jobs import orders as jobs
from ordermart.operators import orders as ops

CASES = [
    ("orders_dedup", jobs.ORDERS_DEDUP_SQL),
    ("timestamp_parsing", jobs.TIMESTAMP_PARSING_SQL),
    ("orders_clean", jobs.ORDERS_CLEAN_SQL),
    ("delivery_measures", jobs.DELIVERY_MEASURES_SQL),
    ("payment_totals", jobs.PAYMENT_TOTALS_SQL),
    ("item_totals", jobs.ITEM_TOTALS_SQL),
    ("order_rollup", jobs.ORDER_ROLLUP_SQL),
    ("order_customer_join", jobs.ORDER_CUSTOMER_JOIN_SQL),
    ("orders_fact_build", jobs.ORDERS_FACT_BUILD_SQL),
    ("partition_layout_readback", jobs.PARTITION_LAYOUT_READBACK_SQL),
    ("item_fact_build", jobs.ITEM_FACT_BUILD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_dedup_prefers_known_status(spark):
    rows = [("o1", "c1", None, "2018-01-01 10:00:00", None, None, None, None),
            ("o1", "c1", "shipped", "2018-01-01 10:00:00", None, None, None, None),
            ("o2", "c2", "delivered", None, None, None, None, None),
            ("o2", "c2", "delivered", None, None, None, None, None)]
    out = {r.order_id: r.order_status for r in ops.dedup_orders(_orders(spark, rows)).collect()}
    assert out == {"o1": "shipped", "o2": "delivered"}


def test_delivery_calendar_days_and_flag(spark):
    rows = [("a", "c", "delivered", "2018-01-01 23:59:00", None, None, "2018-01-02 00:01:00",
             "2018-01-02 00:00:00"),
            ("b", "c", "delivered", "2018-02-01 08:00:00", None, None, "2018-02-12 09:00:00",
             "2018-02-10"),
            ("c", "c", "shipped", "not a date", None, None, None, "2018-02-10 00:00:00")]
    got = {r.order_id: (r.days_to_deliver, r.delivery_delay_days, r.is_delayed)
           for r in ops.clean_orders(_orders(spark, rows)).collect()}
    assert got == {"a": (1, 0, False), "b": (11, 2, True), "c": (None, None, False)}


def test_bad_time_text_is_null(spark):
    texts = ["2017-02-30 08:00:00", "0000-00-00 00:00:00", "31/12/2017 10:00", "", "n/a",
             "2017-03-01", "2017-03-01 10:11:12.5"]
    rows = [(f"o{i}", "c", "x", t, None, None, None, None) for i, t in enumerate(texts)]
    got = {r.order_id: r.order_purchase_timestamp
           for r in ops.parse_order_times(_orders(spark, rows)).collect()}
    assert [got[f"o{i}"] for i in range(len(texts))] == [
        None, None, None, None, None, dt.datetime(2017, 3, 1), dt.datetime(2017, 3, 1, 10, 11, 12, 500000)]


def test_rollup_does_not_multiply(spark):
    orders = _orders(spark, [("o", "c", "delivered", "2018-01-01 00:00:00", None, None, None, None),
                             ("e", "c", "delivered", "2018-01-01 00:00:00", None, None, None, None)])
    items = spark.createDataFrame([("o", 1, "p", "s", "x", 10.0, 1.0), ("o", 2, "p", "s", "x", 20.0, 2.0),
                                   ("zz", 1, "p", "s", "x", 5.0, None)], schemas.ORDER_ITEMS)
    pays = spark.createDataFrame([("o", 1, "card", 1, 11.0), ("o", 2, "card", 3, 11.0),
                                  ("o", 3, "card", 2, 11.0)], schemas.ORDER_PAYMENTS)
    got = {r.order_id: tuple(r)[1:] for r in ops.order_rollup(ops.clean_orders(orders), items, pays).collect()}
    assert got["o"] == (2, 30.0, 3.0, 33.0, 33.0, 3, 3)
    assert got["e"] == (0, 0.0, 0.0, 0.0, 0.0, None, None)
    assert "zz" not in got


def test_fact_keeps_every_buyer_row_and_drops_null_purchase(spark):
    orders = _orders(spark, [("o", "c", "delivered", "2018-01-05 00:00:00", None, None, None, None),
                             ("n", "c", "delivered", "not a date", None, None, None, None),
                             ("x", "unknown", "created", "2018-03-05 00:00:00", None, None, None, None)])
    customers = spark.createDataFrame([("c", "u", "01037", "sao paulo", "SP"),
                                       ("c", "u", "01037", "Sao Paulo ", "SP")], schemas.CUSTOMERS)
    items = spark.createDataFrame([], schemas.ORDER_ITEMS)
    pays = spark.createDataFrame([], schemas.ORDER_PAYMENTS)
    rows = ops.order_fact_rows(orders, customers, items, pays)
    assert rows.count() == 5
    fact = ops.stored_order_fact(rows)
    got = sorted((r.order_id, r.customer_city, r.year, r.month) for r in fact.collect())
    assert got == [("o", "Sao Paulo ", 2018, 1), ("o", "sao paulo", 2018, 1), ("x", None, 2018, 3)]


def test_fact_plan_has_no_python_and_no_cartesian(spark, sf01):
    fact = ops.build_order_fact(*jobs.order_fact_inputs(spark, sf01))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fact.explain(mode="formatted")
    plan = out.getvalue()
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
