"""Incremental maintenance of the stored order fact.

* :func:`overwrite_months` rewrites only the (year, month) partitions present
  in new rows (dynamic partition overwrite); other months stay untouched.
* :func:`upsert_orders` merges newer rows by ``order_id``: every stored row of
  an order present in the new rows is replaced by its new rows, new orders are
  added, and everything else stays. Only partitions that hold a replaced order
  or receive a new row are rewritten. The rows to write are first stored beside
  the table, so no stop can lose a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ordermart import schemas
from ordermart.sinks import files

PARTITIONS = ("year", "month")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored order fact at ``path`` in its declared column order."""
    return files.read_parquet(spark, path, schemas.FACT_ORDERS).select(*schemas.FACT_ORDERS.fieldNames())


def overwrite_months(new_fact: DataFrame, path: str) -> None:
    """Replace the stored months that occur in ``new_fact`` with its rows."""
    files.finish_replacement(new_fact.sparkSession, path, schemas.FACT_ORDERS, PARTITIONS)
    files.write_partitioned(new_fact.select(*schemas.FACT_ORDERS.fieldNames()), path, PARTITIONS, dynamic=True)


def upsert_orders(spark: SparkSession, new_fact: DataFrame, path: str) -> None:
    """Merge ``new_fact`` into the stored fact at ``path`` by order id.

    A merge that was stopped is finished first, so running it again after a
    stop gives the same table.
    """
    files.finish_replacement(spark, path, schemas.FACT_ORDERS, PARTITIONS)
    stored = read_fact(spark, path)
    new = files.materialize(new_fact.select(*schemas.FACT_ORDERS.fieldNames()), "new_fact")
    new_ids = new.select("order_id").distinct()
    touched = files.materialize(stored.join(new_ids, "order_id", "left_semi").select(*PARTITIONS)
                                .unionByName(new.select(*PARTITIONS)).distinct(), "touched_months")
    kept = stored.join(touched, list(PARTITIONS), "left_semi").join(new_ids, "order_id", "left_anti")
    files.replace_partitions(kept.select(*new.columns).unionByName(new), touched, path, PARTITIONS)


def fact_changes(old: DataFrame, new: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys whose rows differ between two versions of a table, and in which columns.

    The rows of a key compare as a bag: their order is irrelevant and repeats
    count. Nulls are equal, and floating-point amounts are if they agree to two
    decimals. Returns ``key``, ``change`` (added, removed or changed) and, for
    changed keys, ``changed_columns`` in the order of the table; that list is
    empty when only the pairing of values differs.
    """
    columns = [f.name for f in new.schema.fields if f.name != key]
    values = F.struct(*[(F.round(f.name, 2) if f.dataType == DoubleType() else F.col(f.name)).alias(f.name)
                        for f in new.schema.fields if f.name != key])

    def bags(version: DataFrame, name: str) -> DataFrame:
        return version.groupBy(key).agg(F.array_sort(F.collect_list(values)).alias(name))

    both = bags(old, "before").join(bags(new, "after"), key, "full")
    differing = [F.when(~F.array_sort(f"before.{c}").eqNullSafe(F.array_sort(f"after.{c}")), F.lit(c)) for c in columns]
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed"))
    return (both.where(~F.col("before").eqNullSafe(F.col("after")))
            .select(key, change.alias("change"),
                    F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.array_compact(F.array(*differing)))
                    .alias("changed_columns")))
