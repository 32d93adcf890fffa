"""Erase persons from the stored tables on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.plans.refresh import output_path
from ordermart.sinks import files

PERSON, PARTITIONS = "customer_unique_id", ("year", "month")


def orders_of(persons: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids of all raw orders under any buyer record of the persons, whether or not the order fact has them."""
    theirs = customers.join(persons, PERSON, "left_semi").select("customer_id")
    return orders.join(theirs, "customer_id", "left_semi").select("order_id").distinct()


def erase_persons(persons: DataFrame, orders: DataFrame, customers: DataFrame, output_root: str) -> DataFrame:
    """Remove the buyer records, orders and reviews of ``persons`` (``customer_unique_id``) from the stored tables.

    ``orders`` and ``customers`` are the raw extracts, which tell whose orders
    the reviews belong to. Of the order fact only months with a row to erase are
    rewritten. Each table's remaining rows are first stored beside it, so a stop
    loses none of them, and running again completes the erasure. Rows without a
    person or order id stay. Returns ``table_name``, ``rows_before``,
    ``rows_erased`` and ``rows_after``.
    """
    spark = persons.sparkSession
    persons = files.materialize(persons.select(PERSON).where(F.col(PERSON).isNotNull()).distinct(), "erased-persons")
    reviewed = files.materialize(orders_of(persons, orders, customers), "erased-orders")
    erased = {"dim_customers": persons, "fact_orders": persons, "fact_reviews": reviewed}
    report = []
    for name, keys in erased.items():
        path, schema = output_path(output_root, name), schemas.OUTPUT_TABLES[name]
        by_month = name == "fact_orders"
        if by_month:
            files.finish_replacement(spark, path, schema, PARTITIONS)
        else:
            files.finish_table_replacement(spark, path, schema)
        stored = files.read_parquet(spark, path, schema)
        before, key = stored.count(), keys.columns[0]
        if by_month:
            touched = files.materialize(stored.join(keys, key, "left_semi").select(*PARTITIONS).distinct(), "erased-months")
            rest = stored.join(F.broadcast(touched), [*PARTITIONS], "left_semi").join(keys, key, "left_anti")
            files.replace_partitions(rest, touched, path, PARTITIONS)
        else:
            files.replace_table(stored.join(keys, key, "left_anti"), path)
        after = files.read_parquet(spark, path, schema).count()
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_after long")
