import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from ordermart import schemas
from ordermart.jobs import streams as jobs
from ordermart.streaming import aggregates, changelog, unpaid

CASES = ["orders_stream_dedup", "payments_stream_totals", "centroids_stream", "items_stream_seller_totals",
         "order_volume_windows_stream", "reviews_stream_scoring"]


def _split_copy(spark, src_root, table, parts=4):
    """Copy a table as several files, rows in scrambled order, to drive several micro-batches."""
    out = tempfile.mkdtemp(prefix="ordermart-stream-src-")
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    (df.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r")
       .repartition(parts).write.parquet(f"{out}/{table}.parquet"))
    return out


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_batch_sql_on_whole_table(spark, sf01, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sf01, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name,table", [("orders_stream_dedup", "shop_orders"),
                                        ("payments_stream_totals", "order_payments"),
                                        ("order_volume_windows_stream", "shop_orders"),
                                        ("reviews_stream_scoring", "order_reviews")])
def test_stream_over_many_scrambled_files(spark, odd, name, table):
    src = _split_copy(spark, odd, table)
    assert_matches_sql(getattr(jobs, name)(spark, src), odd, getattr(jobs, name.upper() + "_SQL"))


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, odd):
    payments = spark.read.parquet(f"{odd}/order_payments.parquet")
    src = tempfile.mkdtemp(prefix="ordermart-stream-restart-")
    halves = payments.randomSplit([0.5, 0.5], seed=5)
    base = tempfile.mkdtemp(prefix="ordermart-stream-out-")
    halves[0].write.parquet(f"{src}/part1")
    for i, half in enumerate(halves[1:], start=2):
        stream = spark.readStream.schema(schemas.ORDER_PAYMENTS).parquet(f"{src}/part*")
        changelog.run_to_changelog(aggregates.payment_totals(stream), f"{base}/table", f"{base}/_cp")
        half.write.parquet(f"{src}/part{i}")
    stream = spark.readStream.schema(schemas.ORDER_PAYMENTS).parquet(f"{src}/part*")
    updates = aggregates.payment_totals(stream)
    changelog.run_to_changelog(updates, f"{base}/table", f"{base}/_cp")
    result = changelog.latest_by_key(spark, f"{base}/table", ["order_id"], updates.schema)
    assert_matches_sql(result, odd, jobs.PAYMENTS_STREAM_TOTALS_SQL)


def test_many_batches_and_a_retried_one_give_one_row_per_key(spark, odd):
    payments = spark.read.parquet(f"{odd}/order_payments.parquet")
    src = tempfile.mkdtemp(prefix="ordermart-batches-src-")
    base = tempfile.mkdtemp(prefix="ordermart-batches-out-")

    def run():
        stream = (spark.readStream.schema(schemas.ORDER_PAYMENTS).option("maxFilesPerTrigger", 1).parquet(f"{src}/part*"))
        updates = aggregates.payment_totals(stream)
        changelog.run_to_changelog(updates, f"{base}/table", f"{base}/_cp")
        return updates.schema

    for i, part in enumerate(payments.randomSplit([0.25] * 4, seed=9)):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
        if i == 1:
            run()
            # As after a stop before the last batch was recorded: it runs again on the next start.
            last = max(os.listdir(f"{base}/_cp/commits"), key=lambda name: (name.isdigit(), name))
            for name in (last, f".{last}.crc"):
                os.remove(f"{base}/_cp/commits/{name}")
    schema = run()
    assert len([name for name in os.listdir(f"{base}/table") if name.startswith("batch-")]) == 4
    result = changelog.latest_by_key(spark, f"{base}/table", ["order_id"], schema)
    assert result.count() == result.select("order_id").distinct().count()
    assert_matches_sql(result, odd, jobs.PAYMENTS_STREAM_TOTALS_SQL)


def test_unpaid_orders_are_reported_once_when_due_also_after_a_restart(spark, tmp_path):
    def at(hours):
        return dt.datetime(2018, 1, 1) + dt.timedelta(hours=hours)

    schemas_ = {"orders": "order_id string, order_purchase_timestamp timestamp", "payments": "order_id string, paid_at timestamp"}

    def arrive(name, *rows):
        spark.createDataFrame([(o, at(h)) for o, h in rows], schemas_[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def reported():
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{n}") for n, s in schemas_.items()]
        overdue = unpaid.overdue_orders(*streams)
        changelog.run_append(overdue, f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
        return sorted((r["order_id"], r["payment_due"]) for r in spark.read.schema(overdue.schema).parquet(f"{tmp_path}/sink").collect())

    arrive("payments", ("early", 0), ("paid", 5), ("paid", 5))
    arrive("orders", ("late", 1), ("paid", 2), ("early", 3), ("exact", 4), ("never", 60))
    assert reported() == []
    arrive("payments", ("paid", 6), ("exact", 52), ("late", 70), (None, 80))
    arrive("orders", (None, 80))
    assert reported() == [("late", at(49))]
    assert reported() == [("late", at(49))]
    arrive("payments", ("late", 200), ("never", 200))
    arrive("orders", ("last", 200))
    assert reported() == [("late", at(49)), ("never", at(108))]


def test_many_unpaid_orders_share_few_states(spark, tmp_path):
    start, end = dt.datetime(2018, 1, 1), dt.datetime(2018, 3, 1)
    orders = [(f"o{i}", start + dt.timedelta(minutes=i)) for i in range(3000)]
    payments = [(order, time + dt.timedelta(hours=i % 60)) for i, (order, time) in enumerate(orders) if i % 3]
    streams = []
    for name, time, rows in (("orders", "order_purchase_timestamp", orders), ("payments", "paid_at", payments)):
        schema = f"order_id string, {time} timestamp"
        for part in (rows, [(None, end)]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}"))
    query = changelog.run_append(unpaid.overdue_orders(*streams, groups=4), f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 4
    overdue = sorted(r["order_id"] for r in spark.read.parquet(f"{tmp_path}/sink").collect())
    assert overdue == sorted(f"o{i}" for i in range(3000) if i % 3 == 0 or i % 60 > 48)
