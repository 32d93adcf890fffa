"""The copy of the star schema for outsiders."""

import collections

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.plans import refresh, sharing
from ordermart.session import work_dir
from ordermart.sources.tables import read_raw_inputs


def test_shared_copy_keeps_joins_and_hides_ids_rare_places_and_comments(spark, odd):
    source, raw = work_dir(spark, "test-own"), read_raw_inputs(spark, odd)
    refresh.write_outputs(raw, source)
    copies = [work_dir(spark, "test-shared") for _ in range(3)]
    for path, key in zip(copies, (b"one", b"one", b"two")):  # made-up keys
        sharing.share_star_schema(spark, source, path, key, least_persons=3)

    def table(root, name):
        return spark.read.schema(schemas.OUTPUT_TABLES[name]).parquet(f"{root}/{name}")

    def facts(root):
        orders, people, reviews = (table(root, n) for n in ("fact_orders", "dim_customers", "fact_reviews"))
        joined = orders.join(people, "customer_id").join(reviews, "order_id")
        return (orders.count(), joined.count(), orders.agg(F.count_distinct("order_id")).first()[0],
                people.agg(F.count_distinct("customer_unique_id")).first()[0], orders.agg(F.sum("total_payment")).first()[0])

    assert facts(copies[0])[:4] == facts(source)[:4] and facts(copies[0])[4] == pytest.approx(facts(source)[4])
    ids = [{r["order_id"] for r in table(root, "fact_orders").collect()} for root in (source, *copies)]
    assert ids[1] == ids[2] and not ids[0] & ids[1] and not ids[1] & ids[3]
    assert table(copies[0], "fact_reviews").where("review_comment_message IS NOT NULL").isEmpty()
    shown = {r["z"] for r in table(copies[0], "fact_orders").selectExpr("customer_zip_code_prefix AS z").collect()} - {None}
    persons = collections.defaultdict(set)
    for r in table(source, "dim_customers").collect():
        persons[r["customer_zip_code_prefix"]].add(r["customer_unique_id"])
    common = {z for z, p in persons.items() if z and len(z) == 5 and z.isdigit() and len(p) >= 3}
    assert shown and shown <= common
    assert table(copies[0], "dim_customers").where("customer_zip_code_prefix IS NULL AND (customer_city IS NOT NULL OR latitude IS NOT NULL)").isEmpty()
