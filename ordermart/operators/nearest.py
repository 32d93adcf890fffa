"""Nearest sellers of every buyer zip, found in a grid that grows where sellers are rare.

Centroids lie on the unit sphere, in cubic cells. A zip looks into its own cell
and the 26 around it, which hold every seller up to one cell's width away. Zips
that are not sure of their nearest sellers then go on with wider cells. Both
sides are zips, so no table here grows with the number of buyers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import geo as geofn
from ordermart.sinks.files import materialize

#: Widths of the cells, in earth radii: from 12 km to wide enough for all of the earth.
WIDTHS = [2.0**exponent for exponent in range(-9, 2, 2)]
#: Distances are compared to the metre.
DIGITS = 3


def _located(zips: DataFrame, centroids: DataFrame) -> DataFrame:
    """The zips with a centroid on earth, with its place on the unit sphere. There are at most 100,000 centroids."""
    on_earth = centroids.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return zips.join(F.broadcast(on_earth.select("zip5", "latitude", "longitude")), "zip5").withColumns(
        {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width) for axis in "xyz"]


def nearest_sellers(customers: DataFrame, sellers: DataFrame, centroids: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest sellers of every located buyer zip: ``customer_zip5``, ``seller_rank``, ``seller_id``,
    ``seller_zip5`` and ``distance_km``.

    Sellers rank by distance to the metre, then by id; a seller with several
    zips counts at the smallest. There are fewer rows only if there are fewer
    located sellers.
    """
    first = Window.partitionBy("zip5").orderBy("seller_id")
    shops = (_located(sellers.select("seller_id", geofn.zip5("seller_zip_code_prefix").alias("zip5")), centroids)
             .groupBy("seller_id").agg(F.min(F.struct("zip5", "latitude", "longitude", "x", "y", "z")).alias("at"))
             .select("seller_id", "at.*").withColumn("n", F.row_number().over(first)).where(F.col("n") <= count))
    shops = materialize(shops.drop("n"), "seller-zips")
    open_zips = materialize(_located(customers.select(geofn.zip5("customer_zip_code_prefix").alias("zip5")).distinct(), centroids), "buyer-zips")
    found = []
    for width in WIDTHS:
        around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        cells = [c.alias(f"c{axis}") for axis, c in zip("xyz", _cell(width))]
        looking = open_zips.select(F.col("zip5").alias("customer_zip5"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), *cells)
        for axis in "xyz":
            looking = looking.withColumn("step", F.explode(around)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
        there = shops.select("seller_id", F.col("zip5").alias("seller_zip5"), "latitude", "longitude", *cells)
        distance = geofn.haversine_km("lat", "lng", "latitude", "longitude")
        near = looking.join(there, ["cx", "cy", "cz"]).select("customer_zip5", "seller_id", "seller_zip5", distance.alias("distance_km"))
        rank = F.row_number().over(Window.partitionBy("customer_zip5").orderBy(F.round("distance_km", DIGITS), "seller_id"))
        ranked = near.withColumn("seller_rank", rank).where(F.col("seller_rank") <= count)
        ranked = materialize(ranked, "near-sellers")
        if width == WIDTHS[-1]:
            found.append(ranked)
            break
        # Sellers that were not met are at least this far away.
        reach = 2 * geofn.EARTH_RADIUS_KM * math.asin(width / 2) - 2 * 10**-DIGITS
        sure = ranked.where((F.col("seller_rank") == count) & (F.col("distance_km") < reach)).select("customer_zip5")
        found.append(ranked.join(sure, "customer_zip5", "left_semi"))
        open_zips = materialize(open_zips.join(sure, F.col("zip5") == F.col("customer_zip5"), "left_anti"), "open-zips")
        if open_zips.isEmpty():
            break
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("customer_zip5", F.col("seller_rank").cast("int"), "seller_id", "seller_zip5", "distance_km")
