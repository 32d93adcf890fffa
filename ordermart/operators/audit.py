"""Data-quality audits of the raw extracts: duplicates, orphans, row counts and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermart.operators.orders import RAW_ORDER_COLUMNS


def duplicate_order_audit(orders: DataFrame) -> DataFrame:
    """Order ids with two or more rows: rows, distinct whole rows (nulls equal),
    null-status rows and distinct non-null statuses.

    Whole rows are grouped first (partial aggregation collapses exact copies in
    every map task), then per order id -- so even an id repeated millions of
    times costs one pre-aggregated row per map task.
    """
    rows = orders.select(*RAW_ORDER_COLUMNS)
    variants = rows.groupBy(*RAW_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_order = variants.groupBy("order_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("order_status").isNull(), F.col("copies")).otherwise(0)).alias("null_status_rows"),
        F.count_distinct("order_status").alias("status_values"))
    return per_order.where(F.col("row_count") >= 2)


def _orphans(table: str, rows: DataFrame, known_orders: DataFrame) -> DataFrame:
    flagged = rows.select("order_id").join(known_orders, "order_id", "left")
    return flagged.agg(F.count_if(F.col("_known").isNull()).alias("orphan_rows"),
                       F.count(F.lit(1)).alias("total_rows")).select(F.lit(table).alias("table_name"), "*")


def orphan_rows_audit(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """Rows pointing at orders (or buyers) that the extracts do not contain."""
    known_orders = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    known_buyers = customers.select("customer_id").distinct().withColumn("_buyer", F.lit(True))
    buyers = (orders.select("order_id", "customer_id").distinct()
              .join(known_buyers, "customer_id", "left")
              .agg(F.count_distinct(F.when(F.col("_buyer").isNull(), F.col("order_id"))).alias("orphan_rows"),
                   F.count_distinct("order_id").alias("total_rows"))
              .select(F.lit("shop_orders").alias("table_name"), "*"))
    return (_orphans("order_items", items, known_orders)
            .unionByName(_orphans("order_payments", payments, known_orders))
            .unionByName(_orphans("order_reviews", reviews, known_orders))
            .unionByName(buyers))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table; an empty table gives 0."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, blank texts, distinct and most frequent values, extremes and text lengths.

    All columns are counted together: their values are dealt as (column, value)
    pairs, which are counted in every task before they move. Texts compare
    exactly; NaN equals itself and is the largest number.
    """
    columns = [(f.name, isinstance(f.dataType, StringType)) for f in table.schema]
    values = table.select(F.inline(F.array(*[F.struct(
        F.lit(column).alias("column_name"), (F.col(f"`{column}`") if is_text else F.lit(None)).cast("string").alias("text"),
        (F.lit(None) if is_text else F.col(f"`{column}`")).cast("double").alias("number")) for column, is_text in columns])))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    counted = values.groupBy("column_name", "text", "number").agg(F.count("*").alias("n"))
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.rtrim("text") == "", F.col("n")).otherwise(0)).alias("blank_count"),
        F.count_if(known).alias("distinct_count"), F.max(F.when(known, F.col("n")).otherwise(0)).alias("top_count"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        F.min(F.length("text")).alias("min_length"), F.max(F.length("text")).alias("max_length"))
    every = table.sparkSession.createDataFrame([(name, c) for c in table.columns], "table_name string, column_name string")
    joined = every.join(profile, "column_name", "left")
    counts = ("row_count", "null_count", "blank_count", "distinct_count", "top_count")
    return joined.select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                         "min_value", "max_value", "min_length", "max_length")
