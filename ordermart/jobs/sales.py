"""Analytics, audit and approximate jobs over the raw marketplace tables."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.jobs import geo as geo_jobs
from ordermart.jobs import orders as order_jobs
from ordermart.jobs import reviews as review_jobs
from ordermart.operators import approx, audit, geo, sales
from ordermart.operators import orders as order_ops
from ordermart.operators import reviews as review_ops
from ordermart.sinks.files import materialize
from ordermart.sources.tables import read_raw

RFM_REFERENCE_DATE = "2018-10-01"


def _t(spark, root, name):
    return read_raw(spark, root, name)


def _clean(spark, root):
    return order_ops.clean_orders(_t(spark, root, "orders"))


def _fact(spark, root):
    return order_ops.build_order_fact(*order_jobs.order_fact_inputs(spark, root))


def _rollup(spark, root, clean):
    return order_ops.order_rollup(clean, _t(spark, root, "order_items"), _t(spark, root, "payments"))


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders, order value, payments and delayed orders per purchase month and buyer state."""
    return sales.monthly_revenue_by_state(_fact(spark, root))


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivery speed, lateness and early deliveries per buyer state."""
    return sales.delivery_performance_by_state(_fact(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue, freight, late orders and mean rating per seller."""
    return sales.seller_scorecard(_clean(spark, root), _t(spark, root, "order_items"), _t(spark, root, "reviews"))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and revenue per product category."""
    return sales.category_revenue(_clean(spark, root), _t(spark, root, "order_items"), _t(spark, root, "products"))


def estimate_accuracy_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days and late share per product category of delivered orders."""
    return sales.estimate_accuracy_by_category(_clean(spark, root), _t(spark, root, "order_items"),
                                               _t(spark, root, "products"))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Persons with two or more orders: count, first and last purchase, spend."""
    clean = _clean(spark, root)
    return sales.repeat_buyers(clean, _t(spark, root, "customers"), _rollup(spark, root, clean))


def buyer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency (days to 2018-10-01), frequency and monetary value per person."""
    clean = _clean(spark, root)
    return sales.buyer_rfm(clean, _t(spark, root, "customers"), _rollup(spark, root, clean), RFM_REFERENCE_DATE)


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return sales.first_purchase_cohorts(_clean(spark, root), _t(spark, root, "customers"))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, orders, value and mean installments per payment type."""
    return sales.payment_mix(_clean(spark, root), _t(spark, root, "payments"))


def installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Card payments per installment count with value and share."""
    return sales.installment_profile(_t(spark, root, "payments"))


def review_score_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and low-rating share of late versus on-time delivered orders."""
    return sales.review_score_vs_delay(_clean(spark, root), _t(spark, root, "reviews"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far the orders of each status got: approved, at the carrier, delivered."""
    return sales.order_status_funnel(_t(spark, root, "orders"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and mean value per count of item lines."""
    return sales.basket_size_distribution(_rollup(spark, root, _clean(spark, root)))


def top_sellers_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-revenue sellers of each seller state."""
    return sales.top_sellers_per_state(_clean(spark, root), _t(spark, root, "order_items"),
                                       _t(spark, root, "sellers"))


def late_delivery_trend(spark: SparkSession, root: str) -> DataFrame:
    """Late share and mean delay per estimated-delivery month."""
    return sales.late_delivery_trend(_clean(spark, root))


def payment_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments and item value differ by more than one cent."""
    return sales.payment_item_reconciliation(_rollup(spark, root, _clean(spark, root)))


def freight_distance(spark: SparkSession, root: str) -> DataFrame:
    """Seller-to-buyer great-circle distance of each item line beside its freight."""
    return sales.freight_distance(_clean(spark, root), _t(spark, root, "customers"), _t(spark, root, "order_items"),
                                  _t(spark, root, "sellers"), geo_jobs.zip_centroids(spark, root))


def freight_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean freight and distance per distance band."""
    return sales.freight_by_distance_band(freight_distance(spark, root))


def seller_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and money from each seller state to each buyer state."""
    return sales.seller_state_flows(_clean(spark, root), _t(spark, root, "customers"),
                                    _t(spark, root, "order_items"), _t(spark, root, "sellers"))


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons per buyer state (HyperLogLog++, within a few percent)."""
    return approx.approx_distinct(_t(spark, root, "customers"), "customer_state", "customer_unique_id",
                                  "buyers_approx")


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state."""
    return approx.approx_quantiles(_fact(spark, root), "customer_state", "days_to_deliver")


def heavy_hitter_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding at least 1% of all item lines, found in one pass."""
    return approx.heavy_hitters(_t(spark, root, "order_items"), "seller_id", min_share=0.01)


def duplicate_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order ids present more than once and how their copies differ."""
    return audit.duplicate_order_audit(_t(spark, root, "orders"))


def orphan_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows pointing at orders or buyers the extracts do not contain."""
    return audit.orphan_rows_audit(_t(spark, root, "orders"), _t(spark, root, "customers"),
                                   _t(spark, root, "order_items"), _t(spark, root, "payments"),
                                   _t(spark, root, "reviews"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eight raw extracts."""
    tables = {table: _t(spark, root, name) for name, (table, _m, _s) in schemas.RAW_INPUTS.items()}
    return audit.table_row_counts(tables)


# Reference SQL (DuckDB) for the analytics jobs.

_C = order_jobs.CLEAN_ORDERS_CTE
_R = order_jobs.ROLLUP_CTE
_F = order_jobs.FACT_CTE
_G = geo_jobs.CENTROIDS_CTE
_z = geo_jobs._zip5


def payments_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """How much of the money that buyers paid belongs to each seller, per payment type."""
    return sales.payments_by_seller(_clean(spark, root), _t(spark, root, "order_items"), _t(spark, root, "payments"))


def raw_extract_profile(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of the eight raw extracts."""
    profiles = [audit.column_profile(_t(spark, root, name), table) for name, (table, _member, _schema) in schemas.RAW_INPUTS.items()]
    return functools.reduce(DataFrame.unionByName, profiles)


MONTHLY_REVENUE_BY_STATE_SQL = "WITH" + _F + """
SELECT year, month, customer_state, count(DISTINCT order_id) AS orders, sum(total_order_value) AS order_value,
       sum(total_payment) AS payments, count(DISTINCT order_id) FILTER (WHERE is_delayed) AS delayed_orders
FROM fact GROUP BY ALL"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = "WITH" + _F + """
SELECT customer_state, count(DISTINCT order_id) AS orders, avg(days_to_deliver) AS avg_days,
       avg(CAST(is_delayed AS DOUBLE)) AS late_share, max(delivery_delay_days) AS max_delay,
       count(*) FILTER (WHERE delivery_delay_days < 0) AS early_rows
FROM fact WHERE days_to_deliver IS NOT NULL GROUP BY customer_state"""

SELLER_SCORECARD_SQL = "WITH" + _C + """,
lines AS (SELECT i.*, c.is_delayed FROM order_items i JOIN clean c USING (order_id)),
base AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(price) AS revenue,
                sum(freight_value) AS freight, count(DISTINCT order_id) FILTER (WHERE is_delayed) AS late_orders
         FROM lines GROUP BY seller_id),
so AS (SELECT DISTINCT seller_id, order_id FROM lines),
rv AS (SELECT DISTINCT * FROM order_reviews),
rating AS (SELECT so.seller_id, avg(rv.review_score) AS avg_review_score
           FROM so JOIN rv USING (order_id) GROUP BY so.seller_id)
SELECT base.*, rating.avg_review_score FROM base LEFT JOIN rating USING (seller_id)"""

_CATEGORIES = "cat AS (SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY 1)"

CATEGORY_REVENUE_SQL = "WITH" + _C + ", " + _CATEGORIES + """
SELECT cat.product_category_name, count(*) AS lines, count(DISTINCT i.order_id) AS orders,
       sum(i.price) AS revenue, avg(i.price) AS avg_price
FROM order_items i JOIN clean c USING (order_id) LEFT JOIN cat USING (product_id)
GROUP BY cat.product_category_name"""

ESTIMATE_ACCURACY_BY_CATEGORY_SQL = "WITH" + _C + ", " + _CATEGORIES + """,
pairs AS (SELECT DISTINCT i.order_id, cat.product_category_name, c.days_to_deliver, c.is_delayed
          FROM order_items i JOIN clean c USING (order_id) LEFT JOIN cat USING (product_id)
          WHERE c.days_to_deliver IS NOT NULL)
SELECT product_category_name, count(*) AS orders, avg(days_to_deliver) AS avg_days,
       avg(CAST(is_delayed AS DOUBLE)) AS late_share
FROM pairs GROUP BY product_category_name"""

_BUYER_ORDERS = """
bo AS (SELECT b.customer_unique_id, c.order_id, min(c.order_purchase_timestamp) AS purchased
       FROM clean c JOIN shop_customers b ON c.customer_id = b.customer_id
       WHERE c.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)"""

REPEAT_BUYERS_SQL = "WITH" + _R + "," + _BUYER_ORDERS + """
SELECT customer_unique_id, count(*) AS orders, min(purchased) AS first_purchase,
       max(purchased) AS last_purchase, sum(r.total_order_value) AS spend
FROM bo JOIN rollup r USING (order_id) GROUP BY customer_unique_id HAVING count(*) >= 2"""

BUYER_RFM_SQL = "WITH" + _R + "," + _BUYER_ORDERS + f"""
SELECT customer_unique_id,
       CAST(date_diff('day', CAST(max(purchased) AS DATE), DATE '{RFM_REFERENCE_DATE}') AS INTEGER) AS recency_days,
       count(*) AS frequency, sum(r.total_payment) AS monetary
FROM bo JOIN rollup r USING (order_id) GROUP BY customer_unique_id"""

FIRST_PURCHASE_COHORTS_SQL = "WITH" + _C + "," + _BUYER_ORDERS + """,
m AS (SELECT DISTINCT customer_unique_id, year(purchased) * 12 + month(purchased) - 1 AS m FROM bo),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_unique_id) AS c FROM m),
cells AS (SELECT c, CAST(m - c AS INTEGER) AS months_since, count(*) AS buyers FROM c GROUP BY 1, 2)
SELECT printf('%04d-%02d', CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER)) AS cohort, months_since, buyers,
       sum(buyers) FILTER (WHERE months_since = 0) OVER (PARTITION BY c) AS cohort_size
FROM cells"""

PAYMENT_MIX_SQL = "WITH" + _C + """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS total_value,
       avg(payment_installments) AS avg_installments
FROM order_payments WHERE order_id IN (SELECT order_id FROM clean) GROUP BY payment_type"""

INSTALLMENT_PROFILE_SQL = """
SELECT payment_installments, count(*) AS payments, avg(payment_value) AS avg_value,
       sum(payment_value) AS total_value, count(*) / sum(count(*)) OVER () AS share
FROM order_payments WHERE payment_type = 'credit_card' GROUP BY payment_installments"""

REVIEW_SCORE_VS_DELAY_SQL = "WITH" + _C + """
SELECT c.is_delayed, count(*) AS reviews, avg(r.review_score) AS avg_review_score,
       count(*) FILTER (WHERE r.review_score <= 2) / nullif(count(r.review_score), 0) AS low_share
FROM (SELECT DISTINCT * FROM order_reviews) r JOIN clean c USING (order_id)
WHERE c.delivery_delay_days IS NOT NULL GROUP BY c.is_delayed"""

ORDER_STATUS_FUNNEL_SQL = "WITH" + order_jobs.DEDUP_ORDERS_CTE + f"""
SELECT order_status, count(*) AS orders,
       count({order_jobs._parse('order_approved_at')}) AS approved,
       count({order_jobs._parse('order_delivered_carrier_date')}) AS at_carrier,
       count({order_jobs._parse('order_delivered_customer_date')}) AS delivered,
       count(*) / sum(count(*)) OVER () AS share
FROM dedup GROUP BY order_status"""

BASKET_SIZE_DISTRIBUTION_SQL = "WITH" + _R + """
SELECT total_items, count(*) AS orders, avg(total_order_value) AS avg_order_value, avg(total_payment) AS avg_payment
FROM rollup GROUP BY total_items"""

_SELLER_STATES = "ss AS (SELECT DISTINCT seller_id, seller_state FROM sellers)"

TOP_SELLERS_PER_STATE_SQL = "WITH" + _C + ", " + _SELLER_STATES + """,
rev AS (SELECT seller_id, sum(price) AS revenue FROM order_items JOIN clean USING (order_id) GROUP BY seller_id),
ranked AS (SELECT ss.seller_state, rev.seller_id, rev.revenue,
                  row_number() OVER (PARTITION BY ss.seller_state ORDER BY rev.revenue DESC NULLS LAST,
                                     rev.seller_id) AS rank
           FROM rev JOIN ss USING (seller_id))
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, revenue FROM ranked WHERE rank <= 3"""

LATE_DELIVERY_TREND_SQL = "WITH" + _C + """
SELECT strftime(order_estimated_delivery_date, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE is_delayed) AS late,
       count(*) FILTER (WHERE is_delayed) / count(*) AS late_share,
       avg(delivery_delay_days) FILTER (WHERE is_delayed) AS avg_delay
FROM clean WHERE delivery_delay_days IS NOT NULL GROUP BY 1"""

PAYMENT_ITEM_RECONCILIATION_SQL = "WITH" + _R + """
SELECT order_id, total_order_value, total_payment, total_payment - total_order_value AS difference
FROM rollup WHERE abs(round((total_payment - total_order_value) * 100)) > 1"""

FREIGHT_DISTANCE_CTE = _C + "," + _G + f""",
bl AS (SELECT c.order_id, g.zip5 AS customer_zip5, g.latitude AS c_lat, g.longitude AS c_lng
       FROM clean c JOIN shop_customers b ON c.customer_id = b.customer_id
       JOIN centroids g ON {_z('b.customer_zip_code_prefix')} = g.zip5),
sl AS (SELECT s.seller_id, g.zip5 AS seller_zip5, g.latitude AS s_lat, g.longitude AS s_lng
       FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers) s
       JOIN centroids g ON {_z('s.seller_zip_code_prefix')} = g.zip5),
fd AS (SELECT i.order_id, i.order_item_id, i.seller_id, bl.customer_zip5, sl.seller_zip5,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(c_lat - s_lat) / 2), 2) +
           cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin(radians(c_lng - s_lng) / 2), 2)))) AS distance_km,
         i.freight_value
       FROM order_items i JOIN bl USING (order_id) JOIN sl USING (seller_id))"""

FREIGHT_DISTANCE_SQL = "WITH" + FREIGHT_DISTANCE_CTE + " SELECT * FROM fd"

FREIGHT_BY_DISTANCE_BAND_SQL = "WITH" + FREIGHT_DISTANCE_CTE + """
SELECT CASE WHEN distance_km < 100 THEN '0-100' WHEN distance_km < 500 THEN '100-500'
            WHEN distance_km < 1000 THEN '500-1000' WHEN distance_km < 2000 THEN '1000-2000' ELSE '2000+' END AS band,
       count(*) AS lines, avg(freight_value) AS avg_freight, avg(distance_km) AS avg_distance
FROM fd GROUP BY 1"""

SELLER_STATE_FLOWS_SQL = "WITH" + _C + ", " + _SELLER_STATES + """
SELECT ss.seller_state, b.customer_state, count(DISTINCT i.order_id) AS orders, count(*) AS lines,
       sum(i.price) AS total_price, avg(i.freight_value) AS avg_freight
FROM order_items i JOIN clean c USING (order_id) JOIN shop_customers b ON c.customer_id = b.customer_id
JOIN ss ON i.seller_id = ss.seller_id
GROUP BY ss.seller_state, b.customer_state"""

DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, count(*) AS row_count,
       count(DISTINCT (customer_id, order_status, order_purchase_timestamp, order_approved_at,
                       order_delivered_carrier_date, order_delivered_customer_date,
                       order_estimated_delivery_date)) AS distinct_rows,
       count(*) FILTER (WHERE order_status IS NULL) AS null_status_rows,
       count(DISTINCT order_status) AS status_values
FROM shop_orders GROUP BY order_id HAVING count(*) >= 2"""

ORPHAN_ROWS_AUDIT_SQL = """
SELECT 'order_items' AS table_name,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) AS orphan_rows,
       count(*) AS total_rows FROM order_items
UNION ALL
SELECT 'order_payments', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)), count(*)
FROM order_payments
UNION ALL
SELECT 'order_reviews', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)), count(*)
FROM order_reviews
UNION ALL
SELECT 'shop_orders',
       count(DISTINCT order_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)),
       count(DISTINCT order_id) FROM shop_orders"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t, _m, _s in schemas.RAW_INPUTS.values())


def shipping_limit_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Item lines handed to the carrier after their shipping limit, per seller state."""
    return sales.shipping_limit_compliance(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                           _t(spark, root, "sellers"))


def review_title_usage(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a title and mean usable comment length per star rating."""
    return sales.review_title_usage(_t(spark, root, "reviews"))


def freight_per_kilogram(spark: SparkSession, root: str) -> DataFrame:
    """Mean freight per kilogram per product category."""
    return sales.freight_per_kilogram(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                      _t(spark, root, "products"))


SHIPPING_LIMIT_COMPLIANCE_SQL = "WITH" + order_jobs.DEDUP_ORDERS_CTE + f""",
o AS (SELECT order_id, {order_jobs._parse('order_delivered_carrier_date')} AS carrier
      FROM dedup WHERE order_status IS NOT NULL),
l AS (SELECT i.seller_id, o.carrier, {order_jobs._parse('i.shipping_limit_date')} AS lim
      FROM order_items i JOIN o USING (order_id) WHERE o.carrier IS NOT NULL),
s AS (SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE carrier > lim) AS late_handoffs
      FROM l WHERE lim IS NOT NULL GROUP BY seller_id),
""" + _SELLER_STATES + """
SELECT ss.seller_state, sum(lines) AS lines, sum(late_handoffs) AS late_handoffs,
       sum(late_handoffs) / sum(lines) AS late_share
FROM s JOIN ss USING (seller_id) GROUP BY ss.seller_state"""

REVIEW_TITLE_USAGE_SQL = """
SELECT review_score, count(*) AS reviews,
       count(*) FILTER (WHERE length(trim(review_comment_title, ' ')) > 0) AS titled,
       avg(CASE WHEN review_comment_message IS NOT NULL AND length(trim(review_comment_message, ' ')) > 20
                THEN length(trim(review_comment_message, ' ')) END) AS avg_comment_length,
       count(*) FILTER (WHERE length(trim(review_comment_title, ' ')) > 0) / count(*) AS titled_share
FROM order_reviews GROUP BY review_score"""

FREIGHT_PER_KILOGRAM_SQL = "WITH" + order_jobs.DEDUP_ORDERS_CTE + """,
w AS (SELECT product_id, min(product_category_name) AS product_category_name,
             min(CASE WHEN product_weight_g > 0 THEN product_weight_g END) AS weight_g
      FROM products GROUP BY product_id)
SELECT w.product_category_name, count(*) AS lines, avg(i.freight_value / (w.weight_g / 1000.0)) AS freight_per_kg
FROM order_items i JOIN w USING (product_id)
WHERE i.freight_value IS NOT NULL AND w.weight_g IS NOT NULL
  AND i.order_id IN (SELECT order_id FROM dedup WHERE order_status IS NOT NULL)
GROUP BY w.product_category_name"""


def freight_per_litre(spark: SparkSession, root: str) -> DataFrame:
    """Freight per litre of package volume per product category."""
    return sales.freight_per_litre(_clean(spark, root), _t(spark, root, "order_items"), _t(spark, root, "products"))


FREIGHT_PER_LITRE_SQL = "WITH" + _C + """,
v AS (SELECT product_id, min(product_category_name) AS product_category_name,
             min(CASE WHEN product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
                      THEN product_length_cm::DOUBLE * product_height_cm * product_width_cm / 1000 END) AS volume
      FROM products GROUP BY product_id)
SELECT v.product_category_name, count(*) AS lines, sum(i.freight_value) AS freight, sum(v.volume) AS litres,
       sum(i.freight_value) / sum(v.volume) AS freight_per_litre
FROM order_items i JOIN clean USING (order_id) JOIN v USING (product_id)
WHERE i.freight_value IS NOT NULL AND v.volume IS NOT NULL
GROUP BY v.product_category_name"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, with their lift over chance."""
    return sales.products_bought_together(_clean(spark, root), _t(spark, root, "order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH" + _C + """,
b AS (SELECT DISTINCT order_id, product_id FROM order_items JOIN clean USING (order_id)),
s AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, p.orders, sa.orders AS orders_a, sb.orders AS orders_b,
       p.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (sa.orders::DOUBLE * sb.orders) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b"""


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive purchase dates of the same person, per buyer state."""
    return sales.repeat_purchase_interval(_clean(spark, root), _t(spark, root, "customers"))


REPEAT_PURCHASE_INTERVAL_SQL = "WITH" + _C + """,
p AS (SELECT b.customer_unique_id, b.customer_state, c.order_purchase_timestamp
      FROM clean c JOIN shop_customers b ON c.customer_id = b.customer_id
      WHERE c.order_purchase_timestamp IS NOT NULL),
st AS (SELECT customer_unique_id, min(customer_state) AS customer_state FROM p GROUP BY 1),
d AS (SELECT DISTINCT customer_unique_id, CAST(order_purchase_timestamp AS DATE) AS day FROM p),
g AS (SELECT customer_unique_id,
             date_diff('day', lag(day) OVER (PARTITION BY customer_unique_id ORDER BY day), day) AS gap_days
      FROM d)
SELECT st.customer_state, count(*) AS intervals, count(DISTINCT g.customer_unique_id) AS persons,
       avg(gap_days) AS avg_gap_days, CAST(max(gap_days) AS INTEGER) AS max_gap_days
FROM g JOIN st USING (customer_unique_id) WHERE gap_days IS NOT NULL GROUP BY st.customer_state"""


def complaint_topics_by_category(spark: SparkSession, root: str) -> DataFrame:
    """What buyers complain about in each product category, from the scored comments."""
    reviews = _t(spark, root, "reviews").select(*review_ops.KEY_COLUMNS, review_ops.COMMENT).distinct()
    return sales.complaint_topics_by_category(review_ops.lexicon_scores(reviews), _clean(spark, root),
                                              _t(spark, root, "order_items"), _t(spark, root, "products"))


COMPLAINT_TOPICS_BY_CATEGORY_SQL = "WITH" + _C + ", " + _CATEGORIES + "," + review_jobs.LEXICON_CTE + """,
r AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_message, ai_sentiment, topic_list FROM scored),
c AS (SELECT DISTINCT i.order_id, cat.product_category_name
      FROM order_items i JOIN clean USING (order_id) LEFT JOIN cat USING (product_id)),
t AS (SELECT c.product_category_name, unnest(topic_list) AS topic, ai_sentiment = 'negative' AS negative, review_score
      FROM r JOIN c USING (order_id))
SELECT product_category_name, topic, count(*) AS reviews, count(*) FILTER (WHERE negative) AS negative,
       count(*) FILTER (WHERE negative) / count(*) AS negative_share, avg(review_score) AS avg_review_score
FROM t GROUP BY ALL"""


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Item lines expected per product category in the eight weeks from 4 June 2018, beside those then sold."""
    return sales.category_demand_forecast(_clean(spark, root), _t(spark, root, "order_items"), _t(spark, root, "products"),
                                          start=dt.date(2018, 6, 4))


def buyer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored dimension of persons' addresses over time."""
    return materialize(geo.buyer_address_history(_clean(spark, root), _t(spark, root, "customers")), "buyer-addresses")


BUYER_ADDRESS_HISTORY_SQL = "WITH" + _C + f""",
p AS (SELECT b.customer_unique_id AS person, {geo_jobs._zip5('b.customer_zip_code_prefix')} AS zip5, b.customer_state AS state,
             c.order_purchase_timestamp AS ts
      FROM clean c JOIN shop_customers b USING (customer_id) WHERE ts IS NOT NULL),
a AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY person, ts ORDER BY zip5 NULLS LAST, state NULLS LAST) = 1),
s AS (SELECT * FROM a WINDOW w AS (PARTITION BY person ORDER BY ts)
      QUALIFY row_number() OVER w = 1 OR zip5 IS DISTINCT FROM lag(zip5) OVER w OR state IS DISTINCT FROM lag(state) OVER w)
SELECT person AS customer_unique_id, zip5, state AS customer_state, ts AS valid_from,
       lead(ts) OVER (PARTITION BY person ORDER BY ts) AS valid_to FROM s"""

PAYMENTS_BY_SELLER_SQL = "WITH" + order_jobs.CLEAN_ORDERS_CTE + """,
lines AS (SELECT order_id, seller_id, coalesce(price, 0) + coalesce(freight_value, 0) AS worth FROM order_items),
shares AS (
  SELECT order_id, seller_id,
    CASE WHEN sum(worth) OVER o <> 0 THEN worth / sum(worth) OVER o ELSE 1.0 / count(*) OVER o END AS share
  FROM lines WINDOW o AS (PARTITION BY order_id))
SELECT s.seller_id, p.payment_type, count(DISTINCT p.order_id) AS orders,
  sum(coalesce(p.payment_value, 0) * coalesce(s.share, 1)) AS amount
FROM order_payments p JOIN clean USING (order_id) LEFT JOIN shares s ON s.order_id = p.order_id
GROUP BY s.seller_id, p.payment_type"""


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    value = f'"{column}"'
    lengths = f"min(length({value}))::INTEGER, max(length({value}))::INTEGER" if is_text else "NULL::INTEGER, NULL::INTEGER"
    extremes = "NULL::DOUBLE, NULL::DOUBLE" if is_text else f"min({value})::DOUBLE, max({value})::DOUBLE"
    blanks = f"count(*) FILTER (rtrim({value}, ' ') = '')" if is_text else "0::BIGINT"
    top = f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {value} IS NOT NULL GROUP BY {value})), 0)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({value}) AS null_count, "
            f"{blanks} AS blank_count, count(DISTINCT {value}) AS distinct_count, {top} AS top_count, {extremes}, {lengths} FROM {table}")


RAW_EXTRACT_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(table, field.name, field.dataType.typeName() == "string")
    for table, _member, schema in schemas.RAW_INPUTS.values() for field in schema)
