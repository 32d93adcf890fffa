"""Location jobs: prefix normalization, centroids, dimensions and location quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import geo as geofn
from ordermart.operators import geo as ops
from ordermart.operators import learning, medians, nearest
from ordermart.session import work_dir
from ordermart.sinks import files
from ordermart.sources.tables import read_raw


def _t(spark, root, name):
    return read_raw(spark, root, name)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    files.overwrite_parquet(df, path)
    return files.read_parquet(spark, path, schemas.OUTPUT_TABLES[name])


def zip_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every raw postal prefix text of buyers, sellers and locations with its five-digit form."""
    return ops.zip_normalization(_t(spark, root, "customers"), _t(spark, root, "sellers"),
                                 _t(spark, root, "geolocation"))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates and point count per five-digit prefix of the location table."""
    return ops.zip_centroids(_t(spark, root, "geolocation"))


def customer_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and read back the buyer dimension with prefix centroids."""
    dim = ops.customer_dimension(_t(spark, root, "customers"), zip_centroids(spark, root))
    return _store(spark, dim, "dim_customers")


def product_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and read back the distinct product records."""
    return _store(spark, ops.product_dimension(_t(spark, root, "products")), "dim_products")


def seller_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and read back the seller dimension with prefix centroids."""
    dim = ops.seller_dimension(_t(spark, root, "sellers"), zip_centroids(spark, root))
    return _store(spark, dim, "dim_sellers")


def geo_outlier_points(spark: SparkSession, root: str) -> DataFrame:
    """Per prefix, location rows outside the country box or missing a coordinate."""
    return ops.geo_outlier_points(_t(spark, root, "geolocation"))


def buyer_geo_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer state, the share of buyer rows whose prefix has a full centroid."""
    return ops.buyer_geo_coverage(_t(spark, root, "customers"), zip_centroids(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City spellings grouped by their case-, accent- and space-free form, per state."""
    return ops.city_name_variants(_t(spark, root, "customers"), _t(spark, root, "sellers"),
                                  _t(spark, root, "geolocation"))


def nearest_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The five sellers nearest to each buyer zip."""
    centroids = files.materialize(zip_centroids(spark, root), "centroids")
    return nearest.nearest_sellers(_t(spark, root, "customers"), _t(spark, root, "sellers"), centroids)


def robust_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Geometric median of each normalized prefix's points (repeats count again)."""
    pts = _t(spark, root, "geolocation").select(
        geofn.zip5("geolocation_zip_code_prefix").alias("zip5"), "geolocation_lat", "geolocation_lng"
    ).where(F.col("zip5").isNotNull())
    return medians.geometric_medians(pts, "zip5", "geolocation_lat", "geolocation_lng")


def delivery_zone_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight k-means delivery zones over the distinct buyer prefixes with a full centroid."""
    centroids = zip_centroids(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    buyer_zips = _t(spark, root, "customers").select(
        geofn.zip5("customer_zip_code_prefix").alias("zip5")).where(F.col("zip5").isNotNull()).distinct()
    points = buyer_zips.join(centroids, "zip5").select("zip5", "latitude", "longitude")
    return learning.delivery_zones(points, "zip5", k=8)


# Reference SQL (DuckDB) for the location jobs.

ZIP5_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,5}}') THEN lpad({c}, 5, '0') END"


def _zip5(c: str) -> str:
    return ZIP5_SQL.format(c=c)


CENTROIDS_CTE = f"""
centroids AS (
  SELECT {_zip5('geolocation_zip_code_prefix')} AS zip5, avg(geolocation_lat) AS latitude,
         avg(geolocation_lng) AS longitude, count(*) AS point_count
  FROM geolocation WHERE {_zip5('geolocation_zip_code_prefix')} IS NOT NULL GROUP BY 1)"""

ZIP_NORMALIZATION_SQL = f"""
WITH raw AS (
  SELECT customer_zip_code_prefix AS raw_zip FROM shop_customers
  UNION SELECT seller_zip_code_prefix FROM sellers
  UNION SELECT geolocation_zip_code_prefix FROM geolocation)
SELECT raw_zip, {_zip5('raw_zip')} AS zip5 FROM raw WHERE raw_zip IS NOT NULL"""

ZIP_CENTROIDS_SQL = "WITH" + CENTROIDS_CTE + " SELECT * FROM centroids"

CUSTOMER_DIMENSION_BUILD_SQL = "WITH" + CENTROIDS_CTE + f"""
SELECT DISTINCT c.customer_id, c.customer_unique_id,
       coalesce({_zip5('c.customer_zip_code_prefix')}, c.customer_zip_code_prefix) AS customer_zip_code_prefix,
       c.customer_city, c.customer_state, g.latitude, g.longitude
FROM shop_customers c LEFT JOIN centroids g ON {_zip5('c.customer_zip_code_prefix')} = g.zip5"""

PRODUCT_DIMENSION_BUILD_SQL = """
SELECT DISTINCT product_id, product_category_name, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm FROM products"""

SELLER_DIMENSION_BUILD_SQL = "WITH" + CENTROIDS_CTE + f"""
SELECT DISTINCT s.seller_id,
       coalesce({_zip5('s.seller_zip_code_prefix')}, s.seller_zip_code_prefix) AS seller_zip_code_prefix,
       s.seller_city, s.seller_state, g.latitude, g.longitude
FROM sellers s LEFT JOIN centroids g ON {_zip5('s.seller_zip_code_prefix')} = g.zip5"""

GEO_OUTLIER_POINTS_SQL = f"""
WITH p AS (
  SELECT {_zip5('geolocation_zip_code_prefix')} AS zip5,
    geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND NOT (
      geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS outside,
    geolocation_lat IS NULL OR geolocation_lng IS NULL AS missing
  FROM geolocation),
z AS (SELECT zip5, count(*) FILTER (WHERE outside) AS outside_rows,
             count(*) FILTER (WHERE missing) AS missing_rows, count(*) AS total_rows
      FROM p WHERE zip5 IS NOT NULL GROUP BY zip5)
SELECT * FROM z WHERE outside_rows > 0 OR missing_rows > 0"""

BUYER_GEO_COVERAGE_SQL = "WITH" + CENTROIDS_CTE + f"""
SELECT c.customer_state, count(*) AS buyers,
       count(*) FILTER (WHERE g.zip5 IS NOT NULL) AS located,
       count(*) FILTER (WHERE g.zip5 IS NOT NULL) / count(*) AS share
FROM shop_customers c LEFT JOIN (SELECT * FROM centroids WHERE latitude IS NOT NULL AND longitude IS NOT NULL) g
  ON {_zip5('c.customer_zip_code_prefix')} = g.zip5
GROUP BY c.customer_state"""

NEAREST_SELLERS_SQL = """
WITH placed AS (
  SELECT lpad(geolocation_zip_code_prefix, 5, '0') AS zip5, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE regexp_full_match(geolocation_zip_code_prefix, '[0-9]{1,5}') GROUP BY 1
  HAVING avg(geolocation_lat) BETWEEN -90 AND 90 AND avg(geolocation_lng) BETWEEN -180 AND 180),
shops AS (
  SELECT seller_id, min(zip5) AS zip5 FROM sellers JOIN placed ON zip5 = lpad(seller_zip_code_prefix, 5, '0') GROUP BY seller_id),
buyers AS (SELECT DISTINCT p.* FROM shop_customers JOIN placed p ON zip5 = lpad(customer_zip_code_prefix, 5, '0')),
pairs AS (
  SELECT b.zip5 AS customer_zip5, s.seller_id, s.zip5 AS seller_zip5,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(p.lat - b.lat) / 2), 2)
      + cos(radians(b.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - b.lng) / 2), 2)))) AS distance_km
  FROM buyers b, shops s JOIN placed p ON p.zip5 = s.zip5),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_zip5 ORDER BY round(distance_km, 3), seller_id) AS INTEGER) AS seller_rank FROM pairs)
SELECT customer_zip5, seller_rank, seller_id, seller_zip5, distance_km FROM ranked WHERE seller_rank <= 5"""
