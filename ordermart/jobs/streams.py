"""Streaming jobs: each reads a raw table as a stream of files, runs to the end
of the available input and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.session import work_dir
from ordermart.streaming import aggregates as agg
from ordermart.streaming import changelog


def _current(spark: SparkSession, updates: DataFrame, keys: list[str], name: str) -> DataFrame:
    base = work_dir(spark, name)
    changelog.run_to_changelog(updates, f"{base}/updates", f"{base}/_checkpoint")
    return changelog.latest_by_key(spark, f"{base}/updates", keys, updates.schema)


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    table, _member, schema = schemas.RAW_INPUTS[name]
    return changelog.stream_table(spark, root, table, schema)


def orders_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Order survivors maintained over the orders stream; the final table equals the batch dedup."""
    return _current(spark, agg.order_survivors(_stream(spark, root, "orders")), ["order_id"], "orders_dedup_stream")


def payments_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running payment totals per order over the payments stream."""
    return _current(spark, agg.payment_totals(_stream(spark, root, "payments")), ["order_id"], "payments_stream")


def centroids_stream(spark: SparkSession, root: str) -> DataFrame:
    """Prefix centroids maintained as location points arrive."""
    return _current(spark, agg.zip_centroid_sums(_stream(spark, root, "geolocation")), ["zip5"], "centroids_stream")


def items_stream_seller_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running lines, revenue and freight per seller over the item stream."""
    return _current(spark, agg.seller_item_totals(_stream(spark, root, "order_items")), ["seller_id"],
                     "items_stream")


def order_volume_windows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per one-day purchase window over the orders stream, late rows included."""
    daily = _current(spark, agg.daily_order_volume(_stream(spark, root, "orders")), ["day"], "volume_stream")
    return daily.select(F.col("day").cast("timestamp").alias("window_start"),
                        (F.col("day") + F.expr("INTERVAL 1 DAY")).cast("timestamp").alias("window_end"),
                        "orders")


def reviews_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Review rows scored as they arrive and appended to a review fact table."""
    base = work_dir(spark, "reviews_stream")
    changelog.run_append(agg.scored_reviews(_stream(spark, root, "reviews")), f"{base}/table", f"{base}/_checkpoint")
    return spark.read.schema(schemas.FACT_REVIEWS).parquet(f"{base}/table")


# Reference SQL (DuckDB): after all input, each stream equals its batch job.

def _batch_sql():
    from ordermart.jobs import geo, orders, reviews
    return orders, geo, reviews


_orders_sql, _geo_sql, _reviews_sql = _batch_sql()

ORDERS_STREAM_DEDUP_SQL = _orders_sql.ORDERS_DEDUP_SQL
PAYMENTS_STREAM_TOTALS_SQL = _orders_sql.PAYMENT_TOTALS_SQL
CENTROIDS_STREAM_SQL = _geo_sql.ZIP_CENTROIDS_SQL
REVIEWS_STREAM_SCORING_SQL = _reviews_sql.REVIEWS_FACT_BUILD_SQL
ITEMS_STREAM_SELLER_TOTALS_SQL = """
SELECT seller_id, count(*) AS lines, sum(price) AS revenue, sum(freight_value) AS freight
FROM order_items GROUP BY seller_id"""
ORDER_VOLUME_WINDOWS_STREAM_SQL = f"""
WITH t AS (SELECT DISTINCT order_id,
             date_trunc('day', {_orders_sql._parse('order_purchase_timestamp')}) AS day FROM shop_orders)
SELECT day AS window_start, day + INTERVAL 1 DAY AS window_end, count(*) AS orders
FROM t WHERE day IS NOT NULL GROUP BY day"""
