"""Sales, delivery, payment and seller analytics over the cleaned orders.

Inputs are the outputs of :mod:`ordermart.operators.orders` (cleaned orders,
order rollups, the order fact) and raw extracts. Aggregations are written so
that Spark pre-aggregates in every map task before shuffling: per-seller,
per-person and per-category results first reduce item lines to one row per
(key, order) pair, so a seller or person holding a large share of all rows
never lands whole in one task. Shares over a handful of result rows use a
window over the already-aggregated rows, never over raw data. Product and seller
tables are stored before raw lines join them: Spark splits a hot key in a join
only when no aggregation stands between a side and its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import geo as geofn
from ordermart.functions import times
from ordermart.operators.orders import dedup_by_key, dedup_orders
from ordermart.sinks.files import materialize


def _lit_all() -> Window:
    return Window.partitionBy()


def clean_order_lines(clean: DataFrame, items: DataFrame, *cols: str) -> DataFrame:
    """Item lines whose order survived cleaning, with the order columns ``cols``."""
    return items.join(clean.select("order_id", *cols), "order_id")


def sellers_by_id(sellers: DataFrame) -> DataFrame:
    """One row per seller id (copies of a seller collapse)."""
    return dedup_by_key(sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
                        "seller_id")


def product_categories(products: DataFrame) -> DataFrame:
    """Smallest non-null category per product id (null if none)."""
    return products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))


def monthly_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Per (year, month, buyer state) of the order fact: distinct orders, value, payments, delayed orders."""
    return fact.groupBy("year", "month", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_order_value").alias("order_value"),
        F.sum("total_payment").alias("payments"),
        F.count_distinct(F.when(F.col("is_delayed"), F.col("order_id"))).alias("delayed_orders"))


def delivery_performance_by_state(fact: DataFrame) -> DataFrame:
    """Per buyer state over delivered fact rows: orders, mean days, late share, max delay, early rows."""
    delivered = fact.where(F.col("days_to_deliver").isNotNull())
    return delivered.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.avg("days_to_deliver").alias("avg_days"),
        F.avg(F.col("is_delayed").cast("double")).alias("late_share"),
        F.max("delivery_delay_days").alias("max_delay"),
        F.count_if(F.col("delivery_delay_days") < 0).alias("early_rows"))


def seller_scorecard(clean: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: distinct orders, lines, revenue, freight, late orders and the
    mean rating of the distinct reviews of its orders."""
    lines = clean_order_lines(clean, items, "is_delayed")
    per_pair = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"), F.max("is_delayed").alias("late"))
    per_seller = per_pair.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"),
        F.count_if("late").alias("late_orders"))
    rated = reviews.distinct().select("order_id", "review_score")
    ratings = (per_pair.select("seller_id", "order_id").join(rated, "order_id")
               .groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score")))
    return per_seller.join(ratings, "seller_id", "left")


def category_revenue(clean: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category of cleaned-order lines: lines, distinct orders, revenue and mean price."""
    lines = clean_order_lines(clean, items).join(materialize(product_categories(products), "product_categories"), "product_id", "left")
    return lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"), F.avg("price").alias("avg_price"))


def estimate_accuracy_by_category(clean: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: distinct delivered (order, category) pairs, mean days and late share."""
    delivered = clean.where(F.col("days_to_deliver").isNotNull())
    pairs = (clean_order_lines(delivered, items, "days_to_deliver", "is_delayed")
             .join(materialize(product_categories(products), "product_categories"), "product_id", "left")
             .select("order_id", "product_category_name", "days_to_deliver", "is_delayed").distinct())
    return pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days_to_deliver").alias("avg_days"),
        F.avg(F.col("is_delayed").cast("double")).alias("late_share"))


def buyer_orders(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (person, order) with the order's purchase time, for orders
    with a purchase time matched to at least one buyer row."""
    pairs = (clean.where(F.col("order_purchase_timestamp").isNotNull())
             .select("order_id", "customer_id", "order_purchase_timestamp")
             .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return pairs.groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased"))


def repeat_buyers(clean: DataFrame, customers: DataFrame, rollup: DataFrame) -> DataFrame:
    """Persons with at least two distinct orders: count, first and last purchase, spend."""
    per_order = buyer_orders(clean, customers).join(rollup.select("order_id", "total_order_value"), "order_id")
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("purchased").alias("first_purchase"),
        F.max("purchased").alias("last_purchase"), F.sum("total_order_value").alias("spend"))
    return per_person.where(F.col("orders") >= 2)


def buyer_rfm(clean: DataFrame, customers: DataFrame, rollup: DataFrame, reference_date: str) -> DataFrame:
    """Per person: days from the last purchase to ``reference_date``, orders and payments."""
    per_order = buyer_orders(clean, customers).join(rollup.select("order_id", "total_payment"), "order_id")
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.max("purchased").alias("last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_payment").alias("monetary"))
    recency = times.calendar_days(F.to_date(F.lit(reference_date)), F.col("last"))
    return per_person.select("customer_unique_id", recency.alias("recency_days"), "frequency", "monetary")


def first_purchase_cohorts(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly retention: persons of each first-purchase month buying N months later.

    Rows are first reduced to distinct (person, month) pairs, so the per-person
    window that finds the first month sees at most one row per month.
    """
    months = (buyer_orders(clean, customers)
              .select("customer_unique_id",
                      (F.year("purchased") * 12 + F.month("purchased") - 1).alias("m"))
              .distinct())
    first = F.min("m").over(Window.partitionBy("customer_unique_id"))
    with_cohort = months.withColumn("c", first)
    cells = with_cohort.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("c"))
    cohort = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return cells.select(cohort.alias("cohort"), "months_since", "buyers", size.alias("cohort_size"))


def payment_mix(clean: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type of cleaned orders: payments, orders, value and mean installments."""
    paid = payments.join(clean.select("order_id"), "order_id", "left_semi")
    return paid.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"))


def installment_profile(payments: DataFrame, payment_type: str = "credit_card") -> DataFrame:
    """Per installment count of one payment type: payments, mean and total value, share."""
    card = payments.where(F.col("payment_type") == payment_type)
    cells = card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.avg("payment_value").alias("avg_value"),
        F.sum("payment_value").alias("total_value"))
    return cells.withColumn("share", F.try_divide(F.col("payments"), F.sum("payments").over(_lit_all())))


def review_score_vs_delay(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per late flag: distinct reviews of timed orders, mean rating and low-rating share."""
    timed = clean.where(F.col("delivery_delay_days").isNotNull()).select("order_id", "is_delayed")
    rated = reviews.distinct().join(timed, "order_id")
    return rated.groupBy("is_delayed").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"),
        F.try_divide(F.count_if(F.col("review_score") <= 2), F.count("review_score")).alias("low_share"))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per stored status (null its own group): orders and how many reached
    approval, the carrier and the buyer, with each status's share of all orders."""
    deduped = dedup_orders(orders).select(
        "order_status", *[times.parse_time(c).alias(c) for c in
                          ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")])
    cells = deduped.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("at_carrier"),
        F.count("order_delivered_customer_date").alias("delivered"))
    return cells.withColumn("share", F.try_divide(F.col("orders"), F.sum("orders").over(_lit_all())))


def basket_size_distribution(rollup: DataFrame) -> DataFrame:
    """Per line count of the order rollup: orders, mean value and mean payment."""
    return rollup.groupBy("total_items").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("total_order_value").alias("avg_order_value"),
        F.avg("total_payment").alias("avg_payment"))


def top_sellers_per_state(clean: DataFrame, items: DataFrame, sellers: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` sellers by revenue in each seller state (ties by seller id)."""
    revenue = (clean_order_lines(clean, items).groupBy("seller_id")
               .agg(F.sum("price").alias("revenue")))
    placed = revenue.join(sellers_by_id(sellers).select("seller_id", "seller_state"), "seller_id")
    order = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id"))
    ranked = placed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def late_delivery_trend(clean: DataFrame) -> DataFrame:
    """Per estimated-delivery month of timed orders: orders, late, late share, mean delay."""
    timed = clean.where(F.col("delivery_delay_days").isNotNull())
    grouped = timed.groupBy(times.month_text("order_estimated_delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_delayed").alias("late"),
        F.avg(F.when(F.col("is_delayed"), F.col("delivery_delay_days"))).alias("avg_delay"))
    return grouped.select("month", "orders", "late", F.try_divide(F.col("late"), F.col("orders")).alias("late_share"),
                          "avg_delay")


def payment_item_reconciliation(rollup: DataFrame) -> DataFrame:
    """Orders whose payments and item value differ by more than one cent.

    Money has two decimals, so the difference is compared in whole cents,
    immune to floating-point noise in the sums.
    """
    diff = F.col("total_payment") - F.col("total_order_value")
    return (rollup.where(F.abs(F.round(diff * 100)) > 1)
            .select("order_id", "total_order_value", "total_payment", diff.alias("difference")))


def _located_buyers(clean: DataFrame, customers: DataFrame, centroids: DataFrame) -> DataFrame:
    coords = F.broadcast(centroids.select(F.col("zip5").alias("customer_zip5"),
                                          F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng")))
    buyers = customers.select("customer_id", geofn.zip5("customer_zip_code_prefix").alias("customer_zip5"))
    return (clean.select("order_id", "customer_id").join(buyers, "customer_id")
            .join(coords, "customer_zip5").drop("customer_id"))


def _located_sellers(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    coords = F.broadcast(centroids.select(F.col("zip5").alias("seller_zip5"),
                                          F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng")))
    located = (sellers_by_id(sellers).select("seller_id", geofn.zip5("seller_zip_code_prefix").alias("seller_zip5"))
               .join(coords, "seller_zip5"))
    return materialize(located, "located_sellers")


def freight_distance(clean: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                     centroids: DataFrame) -> DataFrame:
    """Item lines of located buyers and sellers with the great-circle distance between them."""
    lines = (items.select("order_id", "order_item_id", "seller_id", "freight_value")
             .join(_located_buyers(clean, customers, centroids), "order_id")
             .join(_located_sellers(sellers, centroids), "seller_id"))
    return lines.select("order_id", "order_item_id", "seller_id", "customer_zip5", "seller_zip5",
                        geofn.haversine_km("s_lat", "s_lng", "c_lat", "c_lng").alias("distance_km"),
                        "freight_value")


DISTANCE_BANDS = ((0.0, 100.0, "0-100"), (100.0, 500.0, "100-500"), (500.0, 1000.0, "500-1000"),
                  (1000.0, 2000.0, "1000-2000"), (2000.0, None, "2000+"))


def distance_band(km: Column) -> Column:
    """Name of the distance band a distance in km falls into."""
    expr = None
    for low, high, name in DISTANCE_BANDS:
        cond = km >= low if high is None else (km >= low) & (km < high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def freight_by_distance_band(distances: DataFrame) -> DataFrame:
    """Per distance band: lines, mean freight and mean distance."""
    return distances.groupBy(distance_band(F.col("distance_km")).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("freight_value").alias("avg_freight"),
        F.avg("distance_km").alias("avg_distance"))


def seller_state_flows(clean: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per (seller state, buyer state): distinct orders, lines, price and mean freight."""
    buyers = clean.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id")
    per_pair = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"), F.count("freight_value").alias("freight_n"))
    flows = (per_pair.join(buyers, "order_id")
             .join(materialize(sellers_by_id(sellers).select("seller_id", "seller_state"), "seller_states"), "seller_id"))
    return flows.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("lines").alias("lines"),
        F.sum("price").alias("total_price"),
        F.try_divide(F.sum("freight"), F.sum("freight_n")).alias("avg_freight"))


def shipping_limit_compliance(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: item lines of cleaned orders handed to the carrier, and how
    many were handed over after the line's shipping limit date."""
    deduped = dedup_orders(orders).where(F.col("order_status").isNotNull()).select(
        "order_id", times.parse_local_time("order_delivered_carrier_date").alias("carrier"))
    lines = (items.select("order_id", "seller_id", times.parse_local_time("shipping_limit_date").alias("limit"))
             .join(deduped.where(F.col("carrier").isNotNull()), "order_id")
             .where(F.col("limit").isNotNull()))
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("carrier") > F.col("limit")).alias("late_handoffs"))
    per_state = (per_seller.join(sellers_by_id(sellers).select("seller_id", "seller_state"), "seller_id")
                 .groupBy("seller_state").agg(F.sum("lines").alias("lines"),
                                              F.sum("late_handoffs").alias("late_handoffs")))
    return per_state.withColumn("late_share", F.try_divide(F.col("late_handoffs"), F.col("lines")))


def review_title_usage(reviews: DataFrame) -> DataFrame:
    """Per star rating (null its own group): reviews, how many carry a non-blank
    title, that share, and the mean trimmed length of usable comments."""
    from ordermart.functions import text as textfn
    title = F.col("review_comment_title")
    comment = F.col("review_comment_message")
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.length(F.trim(title)) > 0).alias("titled"),
        F.avg(F.when(textfn.is_usable(comment), textfn.trimmed_length(comment))).alias("avg_comment_length")
    ).withColumn("titled_share", F.try_divide(F.col("titled"), F.col("reviews")))


def freight_per_kilogram(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: lines of cleaned orders with a known positive weight and
    freight, and their mean freight per kilogram (the product's smallest recorded
    weight is used when a product id repeats with different weights)."""
    clean_ids = dedup_orders(orders).where(F.col("order_status").isNotNull()).select("order_id")
    weights = products.groupBy("product_id").agg(
        F.min("product_category_name").alias("product_category_name"),
        F.min(F.when(F.col("product_weight_g") > 0, F.col("product_weight_g"))).alias("weight_g"))
    lines = (items.where(F.col("freight_value").isNotNull()).select("order_id", "product_id", "freight_value")
             .join(clean_ids, "order_id", "left_semi")
             .join(materialize(weights.where(F.col("weight_g").isNotNull()), "product_weights"), "product_id"))
    return lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("freight_value") / (F.col("weight_g") / F.lit(1000.0))).alias("freight_per_kg"))


def freight_per_litre(clean: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: lines of cleaned orders with a freight and a known package
    volume, and their freight per litre.

    Product rows without three positive lengths say nothing about the volume; of
    rows that differ the smallest volume counts.
    """
    sides = ("product_length_cm", "product_height_cm", "product_width_cm")
    litres = F.when(F.least(*sides) > 0, F.col(sides[0]).cast("double") * F.col(sides[1]) * F.col(sides[2]) / 1000)
    known = F.col(sides[0]).isNotNull() & F.col(sides[1]).isNotNull() & F.col(sides[2]).isNotNull()
    volumes = products.groupBy("product_id").agg(
        F.min("product_category_name").alias("product_category_name"), F.min(F.when(known, litres)).alias("volume"))
    lines = (items.where(F.col("freight_value").isNotNull()).select("order_id", "product_id", "freight_value")
             .join(clean.select("order_id"), "order_id", "left_semi")
             .join(materialize(volumes.where("volume IS NOT NULL"), "product_volumes"), "product_id"))
    return lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"), F.sum("volume").alias("litres")
    ).withColumn("freight_per_litre", F.col("freight") / F.col("litres"))


def products_bought_together(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    Pairs form within one order's distinct products and are counted in every
    task before the shuffle. The counts per product and of all orders come from
    the same stored baskets.
    """
    baskets = materialize(items.select("order_id", "product_id").join(clean.select("order_id"), "order_id", "left_semi")
                          .where(F.col("product_id").isNotNull()).distinct(), "baskets")
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    single = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")), "product_orders")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(second, "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    counted = (pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
               .join(single.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b"))
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def complaint_topics_by_category(scored: DataFrame, clean: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Scored reviews per product category of their order and topic, and how many of them are negative.

    ``scored`` has one row per distinct scored review. A review counts once per
    category, however many lines of its order fall into it.
    """
    categories = (clean_order_lines(clean, items).select("order_id", "product_id")
                  .join(materialize(product_categories(products), "product_categories"), "product_id", "left")
                  .select("order_id", "product_category_name").distinct())
    told = scored.where("ai_topics <> ''").select("order_id", "review_score", (F.col("ai_sentiment") == "negative").alias("negative"),
                                                  F.explode(F.split("ai_topics", ", ")).alias("topic"))
    counted = told.join(categories, "order_id").groupBy("product_category_name", "topic").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("negative").alias("negative"), F.avg("review_score").alias("avg_review_score"))
    return counted.select("product_category_name", "topic", "reviews", "negative",
                          (F.col("negative") / F.col("reviews")).alias("negative_share"), "avg_review_score")


def category_demand_forecast(clean: DataFrame, items: DataFrame, products: DataFrame, start: dt.date, weeks: int = 8,
                             half_life_weeks: float = 4.0) -> DataFrame:
    """Expected item lines per product category in each of ``weeks`` weeks from ``start``, beside those then sold.

    The forecast is the mean of all earlier weekly counts, in which a week
    weighs half as much as one ``half_life_weeks`` later; weeks without sales
    count as zero. It learns only from purchases before ``start``, a Monday.
    Forecast and sales come from one aggregation with a row per category.
    """
    day = F.to_date("order_purchase_timestamp")
    week = F.floor(F.datediff(day, F.lit(start)) / 7).cast("int")  # -1: the last week to learn from
    known = clean.where("order_purchase_timestamp IS NOT NULL").select("order_id", week.alias("week"))
    past = F.col("week") < 0
    fading = 0.5 ** (1 / half_life_weeks)
    weight = F.pow(F.lit(fading), -1 - F.col("week"))
    first = known.agg(F.min("week")).scalar()
    every_week = (1 - F.pow(F.lit(fading), -first)) / (1 - fading)  # the weights of all weeks since the first
    sold = [F.count_if(F.col("week") == n).alias(f"week_{n}") for n in range(weeks)]
    lines = items.select("order_id", "product_id").join(known, "order_id").join(
        materialize(product_categories(products), "product_categories"), "product_id", "left")
    totals = lines.groupBy("product_category_name").agg(F.sum(F.when(past, weight)).alias("weighted"), *sold).where("weighted IS NOT NULL")
    rows = F.inline(F.array(*[F.struct(F.lit(start + dt.timedelta(weeks=n)).alias("week_start"),
                                       (F.col("weighted") / every_week).alias("lines_forecast"),
                                       F.col(f"week_{n}").alias("lines_actual")) for n in range(weeks)]))
    return totals.select("product_category_name", rows)


def repeat_purchase_interval(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between consecutive purchase dates of the same person, per buyer state.

    A person's purchases are first reduced to distinct purchase dates, so the
    per-person window holds at most one row per calendar day however many
    orders the person placed. Each person counts under the smallest buyer
    state among their buyer rows.
    """
    pairs = (clean.where(F.col("order_purchase_timestamp").isNotNull())
             .select("customer_id", "order_purchase_timestamp")
             .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    states = pairs.groupBy("customer_unique_id").agg(F.min("customer_state").alias("customer_state"))
    days = pairs.select("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("customer_unique_id").orderBy("day"))
    gaps = (days.withColumn("previous", previous).where(F.col("previous").isNotNull())
            .select("customer_unique_id", F.datediff("day", "previous").alias("gap_days")))
    return gaps.join(states, "customer_unique_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("intervals"), F.count_distinct("customer_unique_id").alias("persons"),
        F.avg("gap_days").alias("avg_gap_days"), F.max("gap_days").alias("max_gap_days"))


def payments_by_seller(clean: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and money per seller and payment type: each payment is divided among the sellers of its order.

    Shares follow price plus freight of their lines, or the number of lines where
    these add up to nothing. Payments of orders without lines go to a null
    seller, so the amounts add up to all that was paid. Lines and payments are
    each summed up per order before they meet.
    """
    worth = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    baskets = items.groupBy("order_id", "seller_id").agg(F.sum(worth).alias("worth"), F.count("*").alias("lines"))
    totals = baskets.groupBy("order_id").agg(F.sum("worth").alias("all_worth"), F.sum("lines").alias("all_lines"))
    shares = baskets.join(totals, "order_id").select(
        "order_id", "seller_id",
        F.when(F.col("all_worth") != 0, F.col("worth") / F.col("all_worth")).otherwise(F.col("lines") / F.col("all_lines")).alias("share"))
    paid = (payments.groupBy("order_id", "payment_type").agg(F.sum(F.coalesce("payment_value", F.lit(0.0))).alias("paid"))
            .join(clean.select("order_id"), "order_id"))
    return paid.join(shares, "order_id", "left").groupBy("seller_id", "payment_type").agg(
        F.count("*").alias("orders"), F.sum(F.col("paid") * F.coalesce("share", F.lit(1.0))).alias("amount"))
