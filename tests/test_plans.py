"""Physical-plan checks: native execution, pruning and the absence of cartesian products."""

import contextlib
import io
import tempfile

from ordermart.jobs import orders as order_jobs
from ordermart.operators import geo, orders, reviews
from ordermart.plans import incremental
from ordermart.sources.tables import read_raw


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_core_builders_run_without_python_or_cartesian_products(spark, sf01):
    centroids = geo.zip_centroids(read_raw(spark, sf01, "geolocation"))
    built = [
        orders.build_order_fact(*order_jobs.order_fact_inputs(spark, sf01)),
        reviews.review_fact(read_raw(spark, sf01, "reviews")),
        geo.customer_dimension(read_raw(spark, sf01, "customers"), centroids),
        geo.seller_dimension(read_raw(spark, sf01, "sellers"), centroids),
        geo.product_dimension(read_raw(spark, sf01, "products")),
    ]
    for df in built:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(orders.item_totals(read_raw(spark, sf01, "order_items")))
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in plan


def test_partition_filters_reach_the_stored_fact(spark, sf01):
    path = f"{tempfile.mkdtemp(prefix='ordermart-plan-')}/fact"
    order_jobs.write_order_fact(orders.order_fact_rows(*order_jobs.order_fact_inputs(spark, sf01)), path)
    df = incremental.read_fact(spark, path).where("year = 2017 AND month = 3")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "(month#" in plan
    assert df.count() == incremental.read_fact(spark, path).where("year = 2017 AND month = 3").count()
