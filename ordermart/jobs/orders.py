"""Order jobs over a folder of raw marketplace tables.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame; jobs that store a table write it under the session's shared work
folder and return what was read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import orders as ops
from ordermart.session import work_dir
from ordermart.sinks import files
from ordermart.sources.tables import read_raw


def orders_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id, preferring a copy with a known status."""
    return ops.dedup_orders(read_raw(spark, root, "orders"))


def timestamp_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its five time texts parsed (bad text -> null)."""
    return ops.parse_order_times(read_raw(spark, root, "orders"))


def orders_clean(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders with a known status, parsed times and delivery measures."""
    return ops.clean_orders(read_raw(spark, root, "orders"))


def delivery_measures(spark: SparkSession, root: str) -> DataFrame:
    """Days to deliver, days late against the estimate and the late flag per cleaned order."""
    return ops.delivery_measures(orders_clean(spark, root))


def payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total paid, payment rows and largest installment count per order id."""
    return ops.payment_totals(read_raw(spark, root, "payments"))


def item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line count, price, freight and order value per order id."""
    return ops.item_totals(read_raw(spark, root, "order_items"))


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Item and payment totals attached to every cleaned order, zero-filled where missing."""
    return ops.order_rollup(orders_clean(spark, root), read_raw(spark, root, "order_items"),
                            read_raw(spark, root, "payments"))


def order_customer_join(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders with every matching buyer row (orders without a buyer kept)."""
    return ops.order_customer_join(orders_clean(spark, root), read_raw(spark, root, "customers"))


def order_fact_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    """The four raw extracts the order fact is built from."""
    return tuple(read_raw(spark, root, n) for n in ("orders", "customers", "order_items", "payments"))


def write_order_fact(fact_rows: DataFrame, path: str) -> int:
    """Store the order fact partitioned by year and month, replacing the whole
    dataset; returns the row count before the purchase-time filter."""
    from ordermart.plans.refresh import store_order_fact
    return store_order_fact(fact_rows, path)


def read_order_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored order fact with its declared schema, year and month from the folders."""
    df = spark.read.schema(schemas.FACT_ORDERS).parquet(path)
    return df.select(*schemas.FACT_ORDERS.fieldNames())


def orders_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the order fact, then return it as read back from storage."""
    path = work_dir(spark, "fact_orders")
    write_order_fact(ops.order_fact_rows(*order_fact_inputs(spark, root)), path)
    return read_order_fact(spark, path)


def partition_layout_readback(spark: SparkSession, root: str) -> DataFrame:
    """Rows per year=/month= folder of the stored order fact, recovered from the paths."""
    path = work_dir(spark, "fact_orders")
    write_order_fact(ops.order_fact_rows(*order_fact_inputs(spark, root)), path)
    stored = read_order_fact(spark, path)  # year and month come from the folder names
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


def item_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the item fact by purchase month, then return it as read back."""
    path = work_dir(spark, "fact_items")
    fact = ops.build_item_fact(read_raw(spark, root, "orders"), read_raw(spark, root, "order_items"))
    files.write_partitioned(fact, path)
    return files.read_parquet(spark, path, fact.schema).select(*fact.columns)


# Reference SQL (DuckDB dialect, tables registered as views under their raw
# names) stating what the order jobs return; the tests compare against it.

PARSE_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?') "
    "THEN try_cast({c} AS TIMESTAMP) END"
)


def _parse(c: str) -> str:
    return PARSE_TIME_SQL.format(c=c)


DEDUP_ORDERS_CTE = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_status IS NULL, customer_id NULLS LAST, order_status NULLS LAST,
      order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
      order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
      order_estimated_delivery_date NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1)"""

CLEAN_ORDERS_CTE = DEDUP_ORDERS_CTE + f""",
parsed AS (
  SELECT order_id, customer_id, order_status,
    {_parse('order_purchase_timestamp')} AS order_purchase_timestamp,
    {_parse('order_approved_at')} AS order_approved_at,
    {_parse('order_delivered_customer_date')} AS order_delivered_customer_date,
    {_parse('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM dedup WHERE order_status IS NOT NULL),
clean AS (
  SELECT *,
    CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                   CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_to_deliver,
    CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                   CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days,
    coalesce(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) > 0, false) AS is_delayed
  FROM parsed)"""

ITEM_TOTALS_CTE = """
item_totals AS (
  SELECT order_id, count(*) AS total_items, sum(price) AS total_price,
         sum(freight_value) AS total_freight,
         sum(price) + sum(freight_value) AS total_order_value
  FROM order_items GROUP BY order_id)"""

PAYMENT_TOTALS_CTE = """
payment_totals AS (
  SELECT order_id, sum(payment_value) AS total_payment, count(*) AS payment_count,
         CAST(max(payment_installments) AS INTEGER) AS max_installments
  FROM order_payments GROUP BY order_id)"""

ROLLUP_CTE = CLEAN_ORDERS_CTE + "," + ITEM_TOTALS_CTE + "," + PAYMENT_TOTALS_CTE + """,
rollup AS (
  SELECT c.order_id,
    coalesce(i.total_items, 0) AS total_items, coalesce(i.total_price, 0) AS total_price,
    coalesce(i.total_freight, 0) AS total_freight,
    coalesce(i.total_order_value, 0) AS total_order_value,
    coalesce(p.total_payment, 0) AS total_payment, p.payment_count, p.max_installments
  FROM clean c LEFT JOIN item_totals i USING (order_id) LEFT JOIN payment_totals p USING (order_id))"""

FACT_CTE = ROLLUP_CTE + """,
fact_rows AS (
  SELECT c.order_id, c.customer_id, b.customer_unique_id, b.customer_zip_code_prefix,
    b.customer_city, b.customer_state, c.order_status, c.order_purchase_timestamp,
    c.order_approved_at, c.order_delivered_customer_date, c.order_estimated_delivery_date,
    c.days_to_deliver, c.delivery_delay_days, c.is_delayed,
    r.total_items, r.total_price, r.total_freight, r.total_order_value, r.total_payment,
    r.payment_count, r.max_installments
  FROM clean c JOIN rollup r USING (order_id)
  LEFT JOIN shop_customers b ON c.customer_id = b.customer_id),
fact AS (
  SELECT *, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
            CAST(month(order_purchase_timestamp) AS INTEGER) AS month
  FROM fact_rows WHERE order_purchase_timestamp IS NOT NULL)"""

ORDERS_DEDUP_SQL = "WITH" + DEDUP_ORDERS_CTE + " SELECT * FROM dedup"

TIMESTAMP_PARSING_SQL = "SELECT order_id, " + ", ".join(
    f"{_parse(c)} AS {c}" for c in ops.TIME_COLUMNS) + " FROM shop_orders"

ORDERS_CLEAN_SQL = "WITH" + CLEAN_ORDERS_CTE + " SELECT * FROM clean"

DELIVERY_MEASURES_SQL = ("WITH" + CLEAN_ORDERS_CTE +
                         " SELECT order_id, days_to_deliver, delivery_delay_days, is_delayed FROM clean")

PAYMENT_TOTALS_SQL = "WITH" + PAYMENT_TOTALS_CTE + " SELECT * FROM payment_totals"

ITEM_TOTALS_SQL = "WITH" + ITEM_TOTALS_CTE + " SELECT * FROM item_totals"

ORDER_ROLLUP_SQL = "WITH" + ROLLUP_CTE + " SELECT * FROM rollup"

ORDER_CUSTOMER_JOIN_SQL = "WITH" + CLEAN_ORDERS_CTE + """
SELECT c.order_id, c.customer_id, b.customer_unique_id, b.customer_zip_code_prefix,
       b.customer_city, b.customer_state
FROM clean c LEFT JOIN shop_customers b ON c.customer_id = b.customer_id"""

ORDERS_FACT_BUILD_SQL = "WITH" + FACT_CTE + " SELECT * FROM fact"

PARTITION_LAYOUT_READBACK_SQL = ("WITH" + FACT_CTE +
                                 " SELECT year, month, count(*) AS row_count FROM fact GROUP BY year, month")

ITEM_FACT_BUILD_SQL = "WITH" + CLEAN_ORDERS_CTE + f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, c.customer_id, c.order_status, c.order_purchase_timestamp,
       {_parse('i.shipping_limit_date')} AS shipping_limit_date, i.price, i.freight_value, c.days_to_deliver,
       c.delivery_delay_days, c.is_delayed, CAST(year(c.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(c.order_purchase_timestamp) AS INTEGER) AS month
FROM order_items i JOIN clean c USING (order_id) WHERE c.order_purchase_timestamp IS NOT NULL"""
