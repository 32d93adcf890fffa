"""A copy of the star schema for outsiders: pseudonyms for ids, no rare places, no comments.

A pseudonym is a keyed hash (HMAC-SHA256, 128 bits): equal ids keep equal
pseudonyms in all tables, so joins and counts stay as they were, but without the
key nobody can compute the pseudonym of an id. The key goes to the tasks only
and is written nowhere.
"""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import geo as geofn
from ordermart.plans.refresh import output_path
from ordermart.session import ship_package
from ordermart.sinks import files

IDS = frozenset({"order_id", "customer_id", "customer_unique_id", "review_id", "seller_id"})
BUYER_PLACE = ("customer_zip_code_prefix", "customer_city", "latitude", "longitude")


def pseudonym(column: str, key: bytes) -> Column:
    """32 hexadecimal digits for every id; null stays null."""
    @F.arrow_udf("string")
    def keyed(ids: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.digest(key, v.encode(), "sha256").hex()[:32] for v in ids.to_pylist()], pa.string())

    return keyed(column).alias(column)


def share_star_schema(spark: SparkSession, source_root: str, target_root: str, key: bytes, least_persons: int = 10) -> None:
    """Copy the five tables under ``source_root`` to ``target_root`` for outsiders.

    Zips get five digits. A buyer's zip, city and coordinates stay only where at
    least ``least_persons`` persons of the buyer dimension share the zip.
    Comments become null; everything else stays, repeats included.
    """
    ship_package(spark)
    stored = {name: files.read_parquet(spark, output_path(source_root, name), schema) for name, schema in schemas.OUTPUT_TABLES.items()}
    zip5 = geofn.zip5("customer_zip_code_prefix")
    common = stored["dim_customers"].groupBy(zip5.alias("common_zip")).agg(F.count_distinct("customer_unique_id").alias("persons"))
    # One row per five-digit zip at most.
    common = F.broadcast(files.materialize(common.where((F.col("persons") >= least_persons) & F.col("common_zip").isNotNull())
                                           .select("common_zip"), "common-zips"))
    for name, table in stored.items():
        columns = table.columns
        if "customer_zip_code_prefix" in columns:
            table = table.join(common, zip5 == F.col("common_zip"), "left")
            place = {c: F.when(F.col("common_zip").isNotNull(), F.col(c)) for c in BUYER_PLACE if c in columns}
            table = table.withColumns(place | {"customer_zip_code_prefix": F.col("common_zip")})
        if name == "fact_reviews":
            table = table.withColumn("review_comment_message", F.lit(None).cast("string"))
        if name == "dim_sellers":
            table = table.withColumn("seller_zip_code_prefix", geofn.zip5("seller_zip_code_prefix"))
        shared = table.select(*[pseudonym(c, key) if c in IDS else F.col(c) for c in columns])
        if name == "fact_orders":
            files.write_partitioned(shared, output_path(target_root, name))
        else:
            files.overwrite_parquet(shared, output_path(target_root, name))
