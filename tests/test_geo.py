import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from compare import assert_matches_sql
from ordermart.jobs import geo as jobs
from ordermart.operators import geo as ops
from ordermart.operators import medians

CASES = ["zip_normalization", "zip_centroids", "customer_dimension_build", "product_dimension_build",
         "seller_dimension_build", "geo_outlier_points", "buyer_geo_coverage", "nearest_sellers"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


def test_centroid_of_repeated_points(spark):
    df = spark.createDataFrame([("1037", -10.0, -40.0, "x", "SP"), ("01037", -10.0, -40.0, "x", "SP"),
                                ("1037", -13.0, -43.0, "x", "SP"), ("1037", None, None, "x", "SP")],
                               "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
                               "geolocation_city string, geolocation_state string")
    (row,) = ops.zip_centroids(df).collect()
    assert (row.zip5, row.latitude, row.longitude, row.point_count) == ("01037", -11.0, -41.0, 4)


def test_city_variants_match_python(spark, odd):
    rows = []
    for table, city, state in [("shop_customers", "customer_city", "customer_state"),
                               ("sellers", "seller_city", "seller_state"),
                               ("geolocation", "geolocation_city", "geolocation_state")]:
        rows += [(r[0], r[1]) for r in spark.read.parquet(f"{odd}/{table}.parquet").select(city, state).collect()]
    spellings, counts = defaultdict(set), defaultdict(int)
    for city, state in rows:
        if city is None:
            continue
        canon = "".join(ch for ch in unicodedata.normalize("NFD", city.strip().lower())
                        if unicodedata.category(ch) != "Mn")
        spellings[(canon, state)].add(city)
        counts[(canon, state)] += 1
    got = {(r.canonical, r.state): (r.variants, r.rows) for r in jobs.city_name_variants(spark, odd).collect()}
    assert got == {k: (len(v), counts[k]) for k, v in spellings.items()}


def _objective(pts, x, y):
    return sum(w * math.hypot(px - x, py - y) for px, py, w in pts)


def _assert_minimizer(pts, x, y, eps=1e-6):
    base = _objective(pts, x, y)
    for dx, dy in [(1, 0), (-1, 0), (0, 1), (0, -1), (0.7, 0.7), (-0.7, 0.7), (0.7, -0.7), (-0.7, -0.7)]:
        assert _objective(pts, x + eps * dx, y + eps * dy) >= base - 1e-12


def test_medians_of_hot_and_special_groups(spark):
    rng = np.random.default_rng(3)
    groups = {"hot": rng.normal(-20, 1, (2000, 2)).tolist(), "few": rng.normal(-20, 1, (7, 2)).tolist(), "one": [[1.0, 2.0]],
              "two": [[0.0, 0.0], [1.0, 1.0]], "line": [[float(i), 2.0 * i] for i in range(5)],
              "repeated": rng.normal(0, 1, (40, 2)).tolist() + [[0.5, 0.5]] * 30 + [[60.0, 10.0]],
              "square": [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]], "far": [[0.0, 0.0], [1e-5, 0.0], [0.0, 1e-5], [500.0, 3.0]]}
    rows = [(k, x, y) for k, pts in groups.items() for x, y in pts] + [("hot", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, lat double, lng double")
    got = {r.k: (r.latitude, r.longitude, r.point_count) for r in medians.geometric_medians(df, "k", "lat", "lng").collect()}
    assert {k: v[2] for k, v in got.items()} == {k: len(v) for k, v in groups.items()}
    for k, pts in groups.items():
        _assert_minimizer([(x, y, 1) for x, y in pts], *got[k][:2])
    with pytest.raises(RuntimeError, match="no geometric median"):
        medians.geometric_medians(df, "k", "lat", "lng", max_rounds=1)


@pytest.mark.parametrize("which", ["sf01", "sf1"])
def test_robust_centroids_are_minimizers(spark, request, which):
    root = request.getfixturevalue(which)
    geo = spark.read.parquet(f"{root}/geolocation.parquet")
    got = {r.zip5: (r.latitude, r.longitude) for r in jobs.robust_zip_centroids(spark, root).collect()}
    pts = defaultdict(list)
    for r in geo.collect():
        z = r.geolocation_zip_code_prefix
        if r.geolocation_lat is None or r.geolocation_lng is None or not z.isdigit() or len(z) > 5:
            continue
        pts[z.zfill(5)].append((r.geolocation_lat, r.geolocation_lng, 1))
    assert set(got) == set(pts)
    biggest = sorted(pts, key=lambda z: -len(pts[z]))[:5]
    for z in list(pts)[:400] + biggest:
        _assert_minimizer(pts[z], *got[z])


@pytest.mark.parametrize("which", ["sf01", "sf1"])
def test_delivery_zones_are_a_fixed_point(spark, request, which):
    root = request.getfixturevalue(which)
    zones = jobs.delivery_zone_clusters(spark, root)
    cents = jobs.zip_centroids(spark, root).where("latitude is not null and longitude is not null")
    rows = zones.join(cents, "zip5").collect()
    centers = {r.zone: (r.center_lat, r.center_lng) for r in rows}
    assert 1 <= len(centers) <= 8
    members = defaultdict(list)
    for r in rows:
        members[r.zone].append((r.latitude, r.longitude))
        d_own = math.hypot(r.latitude - r.center_lat, r.longitude - r.center_lng)
        assert all(d_own <= math.hypot(r.latitude - c[0], r.longitude - c[1]) + 1e-9 for c in centers.values())
    for zone, pts in members.items():
        assert abs(np.mean([p[0] for p in pts]) - centers[zone][0]) < 1e-6
        assert abs(np.mean([p[1] for p in pts]) - centers[zone][1]) < 1e-6


def test_dimensions_match_prefixes_with_and_without_leading_zero(spark):
    from ordermart import schemas

    customers = spark.createDataFrame([("c1", "u1", "1037", "sao paulo", "SP"), ("c1", "u1", "1037", "Sao Paulo", "SP"),
                                       ("c1", "u1", "1037", "sao paulo", "SP"), ("c2", "u2", "99999", "x", "RJ")],
                                      schemas.CUSTOMERS)
    points = spark.createDataFrame([("01037", -10.0, -40.0, "sp", "SP"), ("1037", -12.0, -42.0, "sp", "SP")],
                                   schemas.GEOLOCATION)
    dim = {(r.customer_id, r.customer_city): (r.customer_zip_code_prefix, r.latitude, r.longitude)
           for r in ops.customer_dimension(customers, ops.zip_centroids(points)).collect()}
    assert dim == {("c1", "sao paulo"): ("01037", -11.0, -41.0), ("c1", "Sao Paulo"): ("01037", -11.0, -41.0),
                   ("c2", "x"): ("99999", None, None)}
    sellers = spark.createDataFrame([("s1", "1037", "sp", "SP"), ("s1", "1037", "sp", "SP")], schemas.SELLERS)
    rows = ops.seller_dimension(sellers, ops.zip_centroids(points)).collect()
    assert [(r.seller_id, r.seller_zip_code_prefix, r.latitude) for r in rows] == [("s1", "01037", -11.0)]
