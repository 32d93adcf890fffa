"""Postal-code and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ZIP_DIGITS = r"^[0-9]{1,5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(raw: Column | str) -> Column:
    """One to five ASCII digits, left-padded with zeros to five; anything else null.

    ``1037`` and ``01037`` both become ``01037``; no trimming is applied.
    """
    z = _col(raw)
    return F.when(z.rlike(ZIP_DIGITS), F.lpad(z, 5, "0"))


def haversine_km(lat1: Column | str, lng1: Column | str,
                 lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def outside_box(lat: Column | str, lng: Column | str, lat_min: float, lat_max: float,
                lng_min: float, lng_max: float) -> Column:
    """Both coordinates present and either outside the inclusive box."""
    la, lo = _col(lat), _col(lng)
    inside = la.between(lat_min, lat_max) & lo.between(lng_min, lng_max)
    return la.isNotNull() & lo.isNotNull() & ~inside
