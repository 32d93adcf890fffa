"""Declared schemas of the eight raw extracts and the five stored tables.

Raw extracts keep ids, postal codes, names, statuses, comments and time texts
as text exactly as delivered; only counts, sizes, money and coordinates are
typed. Time texts are parsed later, on purpose, so that bad text becomes null
in one audited place instead of failing a read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, D, L, B, T = StringType(), IntegerType(), DoubleType(), LongType(), BooleanType(), TimestampType()

ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", D), ("freight_value", D),
)
ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D),
)
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)

# Logical extract name -> (table name in the marketplace drop, CSV member name, schema).
RAW_INPUTS = {
    "orders": ("shop_orders", "orders.csv", ORDERS),
    "customers": ("shop_customers", "customers.csv", CUSTOMERS),
    "order_items": ("order_items", "order_items.csv", ORDER_ITEMS),
    "products": ("products", "products.csv", PRODUCTS),
    "sellers": ("sellers", "sellers.csv", SELLERS),
    "payments": ("order_payments", "order_payments.csv", ORDER_PAYMENTS),
    "reviews": ("order_reviews", "order_reviews.csv", ORDER_REVIEWS),
    "geolocation": ("geolocation", "geolocation.csv", GEOLOCATION),
}

# The eight member names a snapshot archive is expected to hold, in landing order.
EXPECTED_MEMBERS = [
    "orders.csv", "customers.csv", "order_items.csv", "products.csv",
    "sellers.csv", "order_payments.csv", "order_reviews.csv", "geolocation.csv",
]

SENTIMENT = StructType([
    StructField("sentiment", S, True),
    StructField("score", D, True),
    StructField("topics", ArrayType(S, True), True),
])

FACT_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("customer_unique_id", S),
    ("customer_zip_code_prefix", S), ("customer_city", S), ("customer_state", S),
    ("order_status", S), ("order_purchase_timestamp", T), ("order_approved_at", T),
    ("order_delivered_customer_date", T), ("order_estimated_delivery_date", T),
    ("days_to_deliver", I), ("delivery_delay_days", I), ("is_delayed", B),
    ("total_items", L), ("total_price", D), ("total_freight", D), ("total_order_value", D),
    ("total_payment", D), ("payment_count", L), ("max_installments", I),
    ("year", I), ("month", I),
)
FACT_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_message", S),
    ("ai_sentiment", S), ("ai_sentiment_score", D), ("ai_topics", S),
)
DIM_CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S), ("latitude", D), ("longitude", D),
)
DIM_PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)
DIM_SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ("latitude", D), ("longitude", D),
)

OUTPUT_TABLES = {
    "fact_orders": FACT_ORDERS,
    "fact_reviews": FACT_REVIEWS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_sellers": DIM_SELLERS,
}
