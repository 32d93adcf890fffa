"""Repeat purchases, buyers of any period, late-delivery risk and revenue levels."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck
from ordermart.jobs import buyers as jobs
from ordermart.jobs.orders import CLEAN_ORDERS_CTE
from ordermart.operators import buyers, geo, learning, levels, nearest
from ordermart.session import work_dir


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repeat_purchases_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(jobs.repeat_purchase_survival(spark, root), root, jobs.REPEAT_PURCHASE_SURVIVAL_SQL)


@pytest.mark.parametrize("which", ["sf1", "odd"])
def test_buyers_of_any_period_are_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = duck(root).execute("WITH" + CLEAN_ORDERS_CTE + """,
        bought AS (SELECT DISTINCT strftime(order_purchase_timestamp, '%Y-%m') AS month, customer_unique_id AS person
                   FROM clean JOIN shop_customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL)
        SELECT month, list(person) FROM bought GROUP BY month ORDER BY month""").fetchall()
    got = {(r["first_month"], r["last_month"]): r["buyers_approx"] for r in jobs.distinct_buyers_any_period(spark, root).collect()}
    assert len(got) == len(exact) * (len(exact) + 1) // 2
    for i in range(len(exact)):
        persons = set()
        for month, more in exact[i:]:
            persons |= set(more)
            assert got[exact[i][0], month] == pytest.approx(len(persons), rel=0.05)


def test_a_new_month_leaves_the_other_summaries_alone(spark):
    path = work_dir(spark, "test-monthly-buyers")

    def bought(month, persons):
        return spark.createDataFrame([(p, dt.datetime(2018, month, 2)) for p in persons], "customer_unique_id string, order_purchase_timestamp timestamp")

    def stored():
        rows = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()
        return {r["file_path"]: r["file_modification_time"] for r in rows}

    buyers.store_monthly_buyers(bought(1, "abc"), path)
    before = stored()
    buyers.store_monthly_buyers(bought(3, "cd"), path)
    assert before.items() < stored().items()
    got = {(r["first_month"], r["last_month"]): round(r["buyers_approx"]) for r in buyers.distinct_buyers(spark, path).collect()}
    assert got == {("2018-01", "2018-01"): 3, ("2018-01", "2018-03"): 4, ("2018-03", "2018-03"): 2}


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
def test_late_orders_have_the_higher_risk(spark, request, which):
    rows = jobs.late_delivery_risk(spark, request.getfixturevalue(which)).collect()
    assert len({r["order_id"] for r in rows}) == len(rows) and all(0 <= r["late_risk"] <= 1 for r in rows)
    late, on_time = (np.array([r["late_risk"] for r in rows if r["was_late"] is flag]) for flag in (True, False))
    right = (late[:, None] > on_time).mean() + (late[:, None] == on_time).mean() / 2
    assert len(late) >= 40 and right >= 0.75


def test_risk_without_late_orders_to_learn_from(spark, odd):
    clean = spark.createDataFrame([("a", "c", dt.datetime(2018, 5, 1), dt.datetime(2018, 6, 1), None, False)],
                                  "order_id string, customer_id string, order_purchase_timestamp timestamp, "
                                  "order_estimated_delivery_date timestamp, delivery_delay_days int, is_delayed boolean")
    tables = [spark.read.parquet(f"{odd}/{n}.parquet").limit(0) for n in ("shop_customers", "order_items", "sellers")]
    assert [tuple(r) for r in learning.late_delivery_risk(clean, *tables).collect()] == [("a", 0.0, None)]


def plain_best_division(values, shortest, weight):
    """The cheapest division of all, by trying every one."""
    n, price = len(values), weight * np.log(len(values)) * (np.diff(values)**2).mean() / 2
    options = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean())**2).sum() + price for a, b in zip(edges, edges[1:]))
                options.append((round(cost, 9), len(cuts), edges[:-1]))
    return min(options)[2]


def test_levels_are_the_best_division_of_all():
    draw = np.random.default_rng(3)
    for shift in (0, 1, 2, 4):
        for _ in range(10):
            values = draw.normal(0, 1, 20) + shift * (np.arange(20) >= draw.integers(5, 15))
            assert levels.level_periods(values, 4, 1.0) == plain_best_division(values, 4, 1.0)
    assert levels.level_periods(np.array([0, 0, 0, 0, 1, 1, 1, 1.0] * 2), 4, 0.0) == [0, 4, 8, 12]


def test_planted_level_shifts_are_found_and_steady_series_stay_whole(spark):
    days = [dt.datetime(2018, 1, 1, 12) + dt.timedelta(i) for i in range(200)]
    noise = np.random.default_rng(0).normal(0, 5, 200)
    rows = [("SP", d, float(100 + e + 60 * (i >= 90))) for i, (d, e) in enumerate(zip(days, noise))]
    rows += [("RJ", d, 42.1) for d in days] + [("AC", days[3], 7.0), (None, days[-1] + dt.timedelta(1), 1.0)]
    fact = spark.createDataFrame(rows, "customer_state string, order_purchase_timestamp timestamp, total_order_value double")
    got = sorted(tuple(r) for r in levels.revenue_levels(fact.where("customer_state <> 'AC' OR customer_state IS NULL")).collect())
    assert [(s, (a - days[0].date()).days, (b - days[0].date()).days) for s, a, b, _ in got if s == "SP"] == [("SP", 0, 89), ("SP", 90, 200)]
    assert levels.level_periods(np.full(200, 42.1)) == [0]


def test_remote_zips_find_the_only_sellers(spark):
    places = [("01000", -23.0, -46.0), ("02000", -23.0, -46.001), ("03000", 60.0, 179.9), ("04000", 60.0, -179.9), ("05000", 95.0, 0.0)]
    points = spark.createDataFrame(places, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    customers = spark.createDataFrame([("1000",), ("3000",), ("5000",), (None,)], "customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("s2", "02000"), ("s1", "02000"), ("s1", "2000"), ("s4", "4000"), ("s5", "5000")],
                                    "seller_id string, seller_zip_code_prefix string")
    got = nearest.nearest_sellers(customers, sellers, geo.zip_centroids(points)).orderBy("customer_zip5", "seller_rank").collect()
    assert [(r["customer_zip5"], r["seller_rank"], r["seller_id"]) for r in got] == [
        ("01000", 1, "s1"), ("01000", 2, "s2"), ("01000", 3, "s4"), ("03000", 1, "s4"), ("03000", 2, "s1"), ("03000", 3, "s2")]
    assert got[3]["distance_km"] == pytest.approx(11.12, abs=0.01)


def test_no_purchases(spark):
    none = spark.createDataFrame([], "customer_unique_id string, customer_state string, order_id string, order_purchase_timestamp timestamp")
    assert buyers.repeat_purchase_survival(none).collect() == []
    fact = none.select("customer_state", "order_purchase_timestamp", F.lit(1.0).alias("total_order_value"))
    assert levels.revenue_levels(fact).collect() == []


def test_promises_are_kept_by_most_orders_without_much_slack(spark, sf1):
    rows = jobs.delivery_promise(spark, sf1).collect()
    took = np.array([r["days_to_deliver"] for r in rows if r["days_to_deliver"] is not None])
    promised = np.array([r["promised_days"] for r in rows if r["days_to_deliver"] is not None])
    assert len({r["order_id"] for r in rows}) == len(rows) and min(r["promised_days"] for r in rows) >= 0
    assert len(took) >= 2000 and 0.93 <= (took <= promised).mean() <= 0.97
    assert promised.mean() <= 1.1 * np.quantile(took, 0.95, method="inverted_cdf")
