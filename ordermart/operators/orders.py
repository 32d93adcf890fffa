"""Order cleaning, order-level rollups and the stored order fact.

Every builder here is a pure function from DataFrames to a DataFrame; none
runs an action. Keys are compared exactly as stored. Extracts of several
snapshots can be built together: ``within`` names the columns, such as the
snapshot's id, that belong to every key then.

Shuffle plan of the order fact: deduplication, item totals and payment totals
all aggregate on ``order_id`` with map-side partial aggregation, so the three
meet in sort-merge joins that reuse one hash partitioning; only the buyer join
re-partitions, on ``customer_id``. A hot order id or buyer id is first
collapsed by partial aggregation, never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import times

TIME_COLUMNS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
RAW_ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + TIME_COLUMNS
CLEAN_TIME_COLUMNS = (
    "order_purchase_timestamp", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
BUYER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
ITEM_TOTAL_COLUMNS = ("total_items", "total_price", "total_freight", "total_order_value")
PAYMENT_TOTAL_COLUMNS = ("total_payment", "payment_count", "max_installments")
ZERO_FILLED = ("total_items", "total_price", "total_freight", "total_order_value", "total_payment")


def _survivor_key(cols: list[str], first: Column) -> Column:
    """A struct whose minimum is the preferred row: ``first`` then each column
    ascending with nulls last (each value is preceded by its null flag)."""
    fields = [first.alias("_rank")]
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dedup_by_key(df: DataFrame, key: str, prefer: Column | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the row with the smallest ``prefer`` flag (false first),
    then the smallest values column by column in table order, nulls last.

    Planned as a grouped ``min`` over a struct, so each partition pre-reduces its
    rows before the shuffle (a hot key costs one row per map task, not a whole
    group in one task) and the survivor is the same on every run. Exact copies
    collapse to one row; a null key forms one group.
    """
    others = [c for c in df.columns if c != key and c not in within]
    prefer = F.lit(False) if prefer is None else prefer
    best = df.groupBy(*within, key).agg(F.min(_survivor_key(others, prefer)).alias("_best"))
    return best.select(*within, key, *[F.col("_best").getField(c).alias(c) for c in others])


def dedup_orders(orders: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per order id of the raw extract, preferring a row with a known status."""
    raw = orders.select(*within, *RAW_ORDER_COLUMNS)
    return dedup_by_key(raw, "order_id", prefer=F.col("order_status").isNull(), within=within)


def parse_order_times(orders: DataFrame) -> DataFrame:
    """order_id and the five order time texts parsed to timestamps (bad text -> null)."""
    return orders.select("order_id", *[times.parse_time(c).alias(c) for c in TIME_COLUMNS])


def clean_orders(orders: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicate, then drop null statuses, parse times and derive delivery measures.

    Dedup runs first, so an order whose surviving copy has a null status is lost
    only when all its copies have one. Rows with a null purchase time stay.
    """
    deduped = dedup_orders(orders, within).where(F.col("order_status").isNotNull())
    local = {c: times.parse_local_time(c) for c in CLEAN_TIME_COLUMNS}
    with_times = deduped.select(*within, "order_id", "customer_id", "order_status",
                                *[local[c].alias(c) for c in CLEAN_TIME_COLUMNS])
    days = times.calendar_days("order_delivered_customer_date", "order_purchase_timestamp")
    delay = times.calendar_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return with_times.select(
        *within, "order_id", "customer_id", "order_status",
        *[F.col(c).cast("timestamp").alias(c) for c in CLEAN_TIME_COLUMNS],
        days.alias("days_to_deliver"),
        delay.alias("delivery_delay_days"),
        times.delay_flag(delay).alias("is_delayed"),
    )


def delivery_measures(clean: DataFrame) -> DataFrame:
    """The delivery columns of cleaned orders."""
    return clean.select("order_id", "days_to_deliver", "delivery_delay_days", "is_delayed")


def payment_totals(payments: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per order id: sum of values, payment rows (repeats and null values count)
    and the largest installment count."""
    return payments.groupBy(*within, "order_id").agg(
        F.sum("payment_value").cast("double").alias("total_payment"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").cast("int").alias("max_installments"),
    )


def item_totals(items: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per order id: line count, price and freight sums and their sum (null if either is)."""
    agg = items.groupBy(*within, "order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
    )
    return agg.withColumn("total_order_value", F.col("total_price") + F.col("total_freight"))


def attach_totals(orders: DataFrame, items: DataFrame, payments: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Orders with item and payment totals, each aggregated before its join so
    that items and payments cannot multiply each other. Totals of unknown
    orders are dropped; missing totals are zero-filled, except ``payment_count``
    and ``max_installments`` which stay null."""
    joined = (orders
              .join(item_totals(items, within), [*within, "order_id"], "left")
              .join(payment_totals(payments, within), [*within, "order_id"], "left"))
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType))
                               for c in ZERO_FILLED})


def order_rollup(clean: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item and payment totals per cleaned order."""
    rolled = attach_totals(clean.select("order_id"), items, payments)
    return rolled.select("order_id", *ITEM_TOTAL_COLUMNS, *PAYMENT_TOTAL_COLUMNS)


def attach_buyers(orders: DataFrame, customers: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Left join of buyer rows on customer_id: every matching buyer row gives its
    own row (buyers are not deduplicated); orders without a buyer keep nulls."""
    buyers = customers.select(*within, "customer_id", *BUYER_COLUMNS)
    return orders.join(buyers, [*within, "customer_id"], "left")


def order_customer_join(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with their buyer attributes (left join, buyers not deduplicated)."""
    return attach_buyers(clean.select("order_id", "customer_id"), customers).select(
        "order_id", "customer_id", *BUYER_COLUMNS)


FACT_COLUMNS = (
    "order_id", "customer_id", *BUYER_COLUMNS, "order_status", *CLEAN_TIME_COLUMNS,
    "days_to_deliver", "delivery_delay_days", "is_delayed",
    *ITEM_TOTAL_COLUMNS, *PAYMENT_TOTAL_COLUMNS,
)


def order_fact_rows(orders: DataFrame, customers: DataFrame, items: DataFrame,
                    payments: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The order fact before the purchase-time filter (one row per order and buyer row)."""
    clean = clean_orders(orders, within)
    rolled = attach_totals(clean, items, payments, within)
    return attach_buyers(rolled, customers, within).select(*within, *FACT_COLUMNS)


def stored_order_fact(fact_rows: DataFrame) -> DataFrame:
    """Rows with a purchase time, with ``year`` and ``month`` taken from it."""
    ts = F.col("order_purchase_timestamp")
    return (fact_rows.where(ts.isNotNull())
            .withColumns({"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int")}))


def build_order_fact(orders: DataFrame, customers: DataFrame, items: DataFrame,
                     payments: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The stored form of the order fact (rows with a purchase time, plus year and month)."""
    return stored_order_fact(order_fact_rows(orders, customers, items, payments, within))


ITEM_FACT_ORDER_COLUMNS = ("customer_id", "order_status", "order_purchase_timestamp", "days_to_deliver",
                           "delivery_delay_days", "is_delayed")


def build_item_fact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item line of an order in the stored order fact, repeats included.

    Lines join cleaned orders, of which there is one per id, and not the order
    fact, where an order has a row for each of its buyer rows.
    """
    bought = F.col("order_purchase_timestamp")
    known = clean_orders(orders).where(bought.isNotNull()).select("order_id", *ITEM_FACT_ORDER_COLUMNS)
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id",
                         times.parse_time("shipping_limit_date").alias("shipping_limit_date"), "price", "freight_value")
    return lines.join(known, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "order_status", "order_purchase_timestamp",
        "shipping_limit_date", "price", "freight_value", "days_to_deliver", "delivery_delay_days", "is_delayed",
        F.year(bought).cast("int").alias("year"), F.month(bought).cast("int").alias("month"))
