"""Results stay whole and exact when one key holds a large share of all rows.

The inputs are made up for the test: a third of the rows share one order id,
seller, postal prefix or exact copy.
"""

from ordermart import schemas
from ordermart.operators import approx, audit, geo, orders, reviews


def test_hot_order_id_dedup_and_audit(spark):
    hot = [("hot", f"c{i % 5}", None if i % 3 else "delivered", f"2018-01-{1 + i % 28:02d} 10:00:00",
            None, None, None, None) for i in range(600)]
    cold = [(f"o{i}", "c", "shipped", "2018-02-01 10:00:00", None, None, None, None) for i in range(1200)]
    df = spark.createDataFrame(hot + cold, schemas.ORDERS).repartition(8)
    deduped = {r.order_id: r for r in orders.dedup_orders(df).collect()}
    assert len(deduped) == 1201
    assert deduped["hot"].order_status == "delivered" and deduped["hot"].customer_id == "c0"
    assert deduped["hot"].order_purchase_timestamp == "2018-01-01 10:00:00"
    row = [r for r in audit.duplicate_order_audit(df).collect() if r.order_id == "hot"][0]
    assert (row.row_count, row.null_status_rows, row.status_values) == (600, 400, 1)


def test_hot_seller_is_found_and_exact(spark):
    rows = [("o", i, "p", "hot", "x", 1.0, 1.0) for i in range(1000)]
    rows += [("o", i, "p", f"s{i % 400}", "x", 1.0, 1.0) for i in range(2000)]
    df = spark.createDataFrame(rows, schemas.ORDER_ITEMS).repartition(8)
    got = {r.seller_id: r.share_approx for r in approx.heavy_hitters(df, "seller_id", 0.01).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 1 / 3) <= 0.001


def test_hot_postal_prefix_centroid(spark):
    rows = [("1037", -10.0 - (i % 2), -40.0, "x", "SP") for i in range(3000)]
    rows += [(f"{10000 + i}", -20.0, -50.0, "y", "RJ") for i in range(6000)]
    df = spark.createDataFrame(rows, schemas.GEOLOCATION).repartition(8)
    got = {r.zip5: (r.latitude, r.point_count) for r in geo.zip_centroids(df).collect()}
    assert got["01037"] == (-10.5, 3000) and len(got) == 6001


def test_huge_group_of_identical_copies_at_the_scoring_cap(spark):
    copy = ("r5", "o5", 4, None, "comentario identico sobre a entrega no prazo", "2018-01-01", None)
    others = [(f"r{i}", f"o{i}", 4, None, "outro comentario sobre a qualidade", "2018-01-01", None)
              for i in range(5)]
    df = spark.createDataFrame(others + [copy] * 3000, schemas.ORDER_REVIEWS).repartition(8)
    kept = reviews.capped_review_fact(df, cap=200, overflow="keep")
    assert kept.count() == 3005
    assert kept.where("ai_sentiment is not null").count() == 200
    assert kept.where("review_id = 'r5' and ai_sentiment is null").count() == 2805
    dropped = reviews.capped_review_fact(df, cap=200, overflow="drop")
    assert dropped.count() == 200
