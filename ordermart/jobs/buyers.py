"""Jobs on how persons buy: coming back, distinct buyers of any period, and the risk and level of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.orders import CLEAN_ORDERS_CTE, orders_clean, orders_fact_build
from ordermart.jobs.sales import freight_distance
from ordermart.operators import buyers, learning, levels
from ordermart.session import work_dir
from ordermart.sources.tables import read_raw


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return buyers.purchases(orders_clean(spark, root), read_raw(spark, root, "customers"))


def repeat_purchase_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per state, how likely a buyer is to have ordered again after so many days."""
    return buyers.repeat_purchase_survival(_purchases(spark, root))


def distinct_buyers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers of every range of months, from stored monthly summaries."""
    path = work_dir(spark, "monthly-buyers")
    buyers.store_monthly_buyers(_purchases(spark, root), path)
    return buyers.distinct_buyers(spark, path)


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each order since April 2018 was to come late, as known at its purchase."""
    return learning.late_delivery_risk(orders_clean(spark, root), *(read_raw(spark, root, n) for n in ("customers", "order_items", "sellers")))


def delivery_promise(spark: SparkSession, root: str) -> DataFrame:
    """The delivery time to promise for each order since April 2018, so that 95% arrive in time."""
    return learning.delivery_promise(orders_clean(spark, root), *(read_raw(spark, root, n) for n in ("customers", "order_items", "sellers")),
                                     freight_distance(spark, root))


def sales_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady daily revenue in each buyer state."""
    return levels.revenue_levels(orders_fact_build(spark, root))


REPEAT_PURCHASE_SURVIVAL_SQL = "WITH" + CLEAN_ORDERS_CTE + """,
bought AS (
  SELECT DISTINCT customer_unique_id AS person, customer_state, order_id, order_purchase_timestamp AS ts
  FROM clean JOIN shop_customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
orders AS (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY ts, order_id) AS nth FROM (SELECT DISTINCT person, order_id, ts FROM bought)),
homes AS (
  SELECT person, customer_state FROM (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY ts, customer_state) AS rn FROM bought) WHERE rn = 1),
waits AS (
  SELECT h.customer_state, b.person IS NOT NULL AS again,
    date_diff('day', CAST(a.ts AS DATE), CAST(coalesce(b.ts, (SELECT max(ts) FROM bought)) AS DATE)) AS days
  FROM orders a JOIN homes h USING (person) LEFT JOIN orders b ON b.person = a.person AND b.nth = 2 WHERE a.nth = 1),
counts AS (
  SELECT customer_state, days, CAST(sum(count(*)) OVER (PARTITION BY customer_state ORDER BY days DESC) AS BIGINT) AS at_risk,
    count(*) FILTER (again) AS bought_again
  FROM waits GROUP BY customer_state, days)
SELECT customer_state, CAST(days AS INTEGER) AS days, at_risk, bought_again,
  1 - product(1 - bought_again / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS chance
FROM counts WHERE bought_again > 0"""
