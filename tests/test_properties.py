"""Property tests: Spark results equal a plain-Python brute force on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart import schemas
from ordermart.operators import orders as ops
from ordermart.operators import reviews as review_ops

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

times = st.sampled_from([None, "", "not a date", "2017-02-30 08:00:00", "2018-01-01 10:00:00",
                         "2018-01-03 23:59:59", "2018-02-01", "31/12/2017 10:00"])
order_rows = st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3", "o4"]), st.sampled_from(["c1", "c2", None]),
                                st.sampled_from([None, "delivered", "shipped", "DELIVERED"]),
                                times, times, times, times, times), min_size=1, max_size=12)
money = st.one_of(st.none(), st.integers(0, 5000).map(lambda c: c / 100))
item_rows = st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3", "o9"]), money, money), max_size=10)
pay_rows = st.lists(st.tuples(st.sampled_from(["o1", "o2", "o4", "o9"]), money,
                              st.one_of(st.none(), st.integers(0, 12))), max_size=10)


def _key(v):
    return (v is None, "" if v is None else v)


def brute_dedup(rows):
    best = {}
    for r in rows:
        k = (r[2] is None,) + tuple(_key(v) for v in r[1:])
        if r[0] not in best or k < best[r[0]][0]:
            best[r[0]] = (k, r)
    return {oid: r for oid, (_k, r) in best.items()}


def _parse(t):
    if t is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(t, fmt)
        except ValueError:
            pass
    return None


@SETTINGS
@given(order_rows)
def test_dedup_and_clean_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.ORDERS)
    got = {tuple(r) for r in ops.dedup_orders(df).collect()}
    assert got == set(brute_dedup(rows).values())
    again = {tuple(r) for r in ops.dedup_orders(df.repartition(3)).collect()}
    assert again == got
    clean = {r.order_id: r for r in ops.clean_orders(df).collect()}
    expected = {oid: r for oid, r in brute_dedup(rows).items() if r[2] is not None}
    assert set(clean) == set(expected)
    for oid, r in expected.items():
        bought, delivered, due = _parse(r[3]), _parse(r[6]), _parse(r[7])
        days = (delivered.date() - bought.date()).days if bought and delivered else None
        delay = (delivered.date() - due.date()).days if due and delivered else None
        c = clean[oid]
        assert (c.order_purchase_timestamp, c.days_to_deliver, c.delivery_delay_days, c.is_delayed) == (
            bought, days, delay, bool(delay is not None and delay > 0))


@SETTINGS
@given(order_rows, item_rows, pay_rows)
def test_rollup_conserves_totals(spark, rows, items, pays):
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    item_df = spark.createDataFrame([(o, i, "p", "s", "x", p, f) for i, (o, p, f) in enumerate(items)],
                                    schemas.ORDER_ITEMS)
    pay_df = spark.createDataFrame([(o, i, "card", n, v) for i, (o, v, n) in enumerate(pays)],
                                   schemas.ORDER_PAYMENTS)
    got = {r.order_id: r for r in ops.order_rollup(ops.clean_orders(orders), item_df, pay_df).collect()}
    kept = {oid for oid, r in brute_dedup(rows).items() if r[2] is not None}
    assert set(got) == kept

    def total(values):
        values = [v for v in values if v is not None]
        return sum(values) if values else None

    for oid in kept:
        lines = [(p, f) for o, p, f in items if o == oid]
        paid = [(v, n) for o, v, n in pays if o == oid]
        price, freight = total(p for p, _ in lines), total(f for _, f in lines)
        value = price + freight if price is not None and freight is not None else None
        r = got[oid]
        assert r.total_items == len(lines)
        assert abs(r.total_price - (price or 0)) < 1e-9 and abs(r.total_freight - (freight or 0)) < 1e-9
        assert abs(r.total_order_value - (value or 0)) < 1e-9
        assert abs(r.total_payment - (total(v for v, _ in paid) or 0)) < 1e-9
        assert r.payment_count == (len(paid) or None)
        assert r.max_installments == (max((n for _, n in paid if n is not None), default=None))


comments = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\nçé")), max_size=40))


@SETTINGS
@given(st.lists(comments, min_size=1, max_size=15))
def test_usable_and_unusable_split_the_input(spark, texts):
    rows = [(f"r{i}", f"o{i}", 3, None, t, "2018-01-01", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.ORDER_REVIEWS)
    usable = {r.review_id for r in review_ops.usable_reviews(df).collect()}
    unusable = {r.review_id for r in review_ops.unusable_reviews(df).collect()}
    assert usable | unusable == {r[0] for r in rows} and not usable & unusable
    assert usable == {r[0] for r in rows if r[4] is not None and len(r[4].strip(" ")) > 20}
