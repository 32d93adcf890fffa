"""Streaming versions of the order, payment, location, item and review jobs.

Each builder turns a streaming DataFrame into the running result; the final
table after all input equals the batch job over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import geo as geofn
from ordermart.functions import times
from ordermart.operators import orders as order_ops
from ordermart.operators import reviews as review_ops


def order_survivors(orders: DataFrame) -> DataFrame:
    """Running survivor per order id (same rule as the batch dedup): a later
    copy with a known status replaces an earlier null-status one."""
    return order_ops.dedup_orders(orders)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Running payment totals per order id."""
    return order_ops.payment_totals(payments)


def zip_centroid_sums(geolocation: DataFrame) -> DataFrame:
    """Running centroid per normalized prefix (means of non-null coordinates)."""
    points = geolocation.select(geofn.zip5("geolocation_zip_code_prefix").alias("zip5"),
                                "geolocation_lat", "geolocation_lng").where(F.col("zip5").isNotNull())
    return points.groupBy("zip5").agg(F.avg("geolocation_lat").alias("latitude"),
                                      F.avg("geolocation_lng").alias("longitude"),
                                      F.count(F.lit(1)).alias("point_count"))


def seller_item_totals(items: DataFrame) -> DataFrame:
    """Running lines, revenue and freight per seller."""
    return items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum("price").alias("revenue"),
                                          F.sum("freight_value").alias("freight"))


def daily_order_volume(orders: DataFrame) -> DataFrame:
    """Distinct orders per one-day purchase window, late rows included.

    Streams cannot count distinct values directly, so (order, day) pairs are
    deduplicated in state first and then counted; no watermark is set, so rows
    arriving late by any amount still count.
    """
    timed = (orders.select("order_id", times.parse_local_time("order_purchase_timestamp").alias("ts"))
             .where(F.col("ts").isNotNull())
             .withColumn("day", F.date_trunc("day", F.col("ts"))))
    pairs = timed.dropDuplicates(["order_id", "day"])
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Stateless: each review row scored (or nulled) as it arrives."""
    return review_ops.review_fact(reviews)
