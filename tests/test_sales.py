import datetime

import pytest

from compare import assert_matches_sql, duck
from ordermart.jobs import sales as jobs
from ordermart.operators import approx

CASES = sorted(n[:-4].lower() for n in dir(jobs)
               if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
def test_approx_distinct_buyers_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(duck(root).execute(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM shop_customers GROUP BY 1").fetchall())
    got = {r.customer_state: r.buyers_approx for r in jobs.approx_distinct_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
def test_approx_delivery_quantile_ranks(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    from ordermart.jobs.orders import FACT_CTE
    values = {}
    for state, days in con.execute("WITH" + FACT_CTE + " SELECT customer_state, days_to_deliver FROM fact "
                                   "WHERE days_to_deliver IS NOT NULL").fetchall():
        values.setdefault(state, []).append(days)
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].rows == n
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (state, q, v)


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck(root).execute("SELECT seller_id, count(*) FROM order_items GROUP BY 1").fetchall()
    total = sum(c for _, c in rows)
    exact = {k: c / total for k, c in rows}
    got = {r.seller_id: r.share_approx for r in jobs.heavy_hitter_sellers(spark, root).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    for k, s in got.items():
        assert exact[k] >= 0.009 and abs(s - exact[k]) <= 0.001


def test_heavy_hitters_bound_with_few_tracked_keys(spark):
    keys = ["hot"] * 500 + ["warm"] * 200 + [f"k{i}" for i in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "seller_id string").repartition(3)
    got = {r.seller_id: r.share_approx for r in approx.heavy_hitters(df, "seller_id", 0.1, error=0.02).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 0.5) <= 0.02 and abs(got["warm"] - 0.2) <= 0.02


def test_forecast_beats_repeating_the_last_week(spark, sf1):
    rows = jobs.category_demand_forecast(spark, sf1).collect()
    sold = dict(((c, w), n) for c, w, n in duck(sf1).execute("WITH" + jobs._C + ", " + jobs._CATEGORIES + """
        SELECT cat.product_category_name, CAST(date_trunc('week', order_purchase_timestamp) AS DATE), count(*)
        FROM order_items JOIN clean USING (order_id) LEFT JOIN cat USING (product_id) GROUP BY ALL""").fetchall())
    starts = {r.week_start for r in rows}
    before = min(starts)
    assert len(starts) == 8 and {r.product_category_name for r in rows} == {c for c, w in sold if w and w < before}
    assert len(rows) == 8 * len({r.product_category_name for r in rows})
    assert all(r.lines_actual == sold.get((r.product_category_name, r.week_start), 0) for r in rows)
    last = before - datetime.timedelta(weeks=1)
    assert (sum(abs(r.lines_forecast - r.lines_actual) for r in rows)
            < sum(abs(sold.get((r.product_category_name, last), 0) - r.lines_actual) for r in rows))
