"""Postal-code centroids, location quality and the customer, product and seller dimensions.

Postal-code prefixes are normalized to five digits (``1037`` and ``01037``
match). A centroid table has at most one row per five-digit prefix, so it is
bounded by 100,000 rows whatever the data volume: joining it by broadcast is
safe at any scale and avoids shuffling the large side. Centroids are plain
means computed with partial aggregation, so a prefix holding a large share of
all points is pre-reduced in every map task. Only when several snapshots are
built together (``within`` names the columns that belong to every key then) is
there no such bound, and Spark picks the join.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermart.functions import geo as geofn
from ordermart.session import ship_package

# Country bounding box used to flag location outliers (degrees, inclusive).
BOX_LAT_MIN, BOX_LAT_MAX = -34.0, 6.0
BOX_LNG_MIN, BOX_LNG_MAX = -74.0, -34.0


def zip_normalization(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every distinct raw prefix text of the three tables with its five-digit form."""
    raw = (customers.select(F.col("customer_zip_code_prefix").alias("raw_zip"))
           .union(sellers.select(F.col("seller_zip_code_prefix").alias("raw_zip")))
           .union(geolocation.select(F.col("geolocation_zip_code_prefix").alias("raw_zip")))
           .where(F.col("raw_zip").isNotNull())
           .distinct())
    return raw.select("raw_zip", geofn.zip5("raw_zip").alias("zip5"))


def zip_centroids(geolocation: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Mean latitude and longitude (each over its non-null values) and point count
    per normalized prefix; rows whose prefix does not normalize are dropped."""
    points = geolocation.select(*within, geofn.zip5("geolocation_zip_code_prefix").alias("zip5"),
                                "geolocation_lat", "geolocation_lng").where(F.col("zip5").isNotNull())
    return points.groupBy(*within, "zip5").agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
        F.count(F.lit(1)).alias("point_count"))


def _located(entities: DataFrame, zip_col: str, centroids: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Attach centroid coordinates by normalized prefix; unknown prefixes get nulls.

    The centroids of one snapshot have at most 100,000 rows (one per five-digit prefix).
    """
    coords = centroids.select(*within, F.col("zip5").alias("_zip5"), "latitude", "longitude")
    keyed = entities.withColumn("_zip5", geofn.zip5(zip_col))
    return keyed.join(coords if within else F.broadcast(coords), [*within, "_zip5"], "left")


def customer_dimension(customers: DataFrame, centroids: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct buyer records with padded prefix and the centroid of their prefix."""
    located = _located(customers, "customer_zip_code_prefix", centroids, within)
    return located.select(
        *within, "customer_id", "customer_unique_id",
        F.coalesce(F.col("_zip5"), F.col("customer_zip_code_prefix")).alias("customer_zip_code_prefix"),
        "customer_city", "customer_state", "latitude", "longitude").distinct()


def product_dimension(products: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct product records over the six dimension columns (nulls kept)."""
    return products.select(*within, "product_id", "product_category_name", "product_weight_g",
                           "product_length_cm", "product_height_cm", "product_width_cm").distinct()


def seller_dimension(sellers: DataFrame, centroids: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct seller records with padded prefix and the centroid of their prefix."""
    located = _located(sellers, "seller_zip_code_prefix", centroids, within)
    return located.select(
        *within, "seller_id",
        F.coalesce(F.col("_zip5"), F.col("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
        "seller_city", "seller_state", "latitude", "longitude").distinct()


def geo_outlier_points(geolocation: DataFrame, lat_min: float = BOX_LAT_MIN, lat_max: float = BOX_LAT_MAX,
                       lng_min: float = BOX_LNG_MIN, lng_max: float = BOX_LNG_MAX) -> DataFrame:
    """Per normalized prefix with any flagged row: rows outside the box, rows
    missing a coordinate, and all rows."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    flagged = geolocation.select(
        geofn.zip5("geolocation_zip_code_prefix").alias("zip5"),
        geofn.outside_box(lat, lng, lat_min, lat_max, lng_min, lng_max).alias("outside"),
        (lat.isNull() | lng.isNull()).alias("missing")).where(F.col("zip5").isNotNull())
    per_zip = flagged.groupBy("zip5").agg(
        F.count_if("outside").alias("outside_rows"),
        F.count_if("missing").alias("missing_rows"),
        F.count(F.lit(1)).alias("total_rows"))
    return per_zip.where((F.col("outside_rows") > 0) | (F.col("missing_rows") > 0))


def buyer_geo_coverage(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per buyer state: buyer rows and the share whose prefix has a full centroid."""
    full = centroids.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = _located(customers, "customer_zip_code_prefix", full)
    per_state = located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("latitude").isNotNull()).alias("located"))
    return per_state.withColumn("share", F.try_divide(F.col("located"), F.col("buyers")))


def canonical_city(text: str | None) -> str | None:
    """Outer white space removed, lower-cased, accents removed (NFD, marks dropped)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


def _canonical_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(canonical_city)


def city_name_variants(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Group city spellings differing only in case, accents or outer spaces.

    Rows are first reduced to distinct (spelling, state) pairs with partial
    aggregation; only those pairs -- not every row -- go through the Python
    normalizer, because Spark has no Unicode decomposition built in.
    """
    ship_package(customers.sparkSession)
    cities = (customers.select(F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
              .unionByName(sellers.select(F.col("seller_city").alias("city"), F.col("seller_state").alias("state")))
              .unionByName(geolocation.select(F.col("geolocation_city").alias("city"),
                                              F.col("geolocation_state").alias("state")))
              .where(F.col("city").isNotNull()))
    spellings = cities.groupBy("city", "state").agg(F.count(F.lit(1)).alias("rows"))
    canon = F.pandas_udf(_canonical_batches, StringType())
    named = spellings.withColumn("canonical", canon(F.col("city")))
    return named.groupBy("canonical", "state").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))


def buyer_address_history(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived and from when until when, as their orders show.

    An address is a normalized zip and a state; of several at one purchase time
    the smallest counts. Purchases in a row at one address form a period, which
    lasts until the next one starts; the last stays open. Address changes are
    first found within each person's months, so that the purchases of a very
    busy person are spread over many tasks and only changes meet in one.
    """
    address = F.struct(F.col("zip5").isNull().alias("no_zip"), "zip5", F.col("customer_state").isNull().alias("no_state"), "customer_state")
    homes = customers.select("customer_id", "customer_unique_id", geofn.zip5("customer_zip_code_prefix").alias("zip5"), "customer_state")
    bought = F.col("order_purchase_timestamp")
    seen = (clean.where(bought.isNotNull()).select("customer_id", bought.alias("valid_from")).join(homes, "customer_id")
            .groupBy("customer_unique_id", F.trunc("valid_from", "month").alias("month"), "valid_from").agg(F.min(address).alias("address")))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("address").over(Window.partitionBy(*group).orderBy("valid_from"))
        return rows.withColumn("before", before).where(~F.col("address").eqNullSafe(F.col("before"))).drop("before")

    periods = changes(changes(seen, "customer_unique_id", "month"), "customer_unique_id")
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return periods.select("customer_unique_id", "address.zip5", "address.customer_state", "valid_from", following.alias("valid_to"))
