"""Geometric median (outlier-resistant centre) of the points of each group.

The geometric median minimizes the sum of distances to a group's points. All
groups are solved together by repeated weighted sums over the points, so a group
that holds a large share of all points is summed in every task like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sinks import files

COINCIDE = 1e-12
#: A centre is found when Newton's method would move it by no more than this.
STEP_TOLERANCE = 1e-9
#: ... or when the pull of all points on it, per point, is no more than this.
PULL_TOLERANCE = 1e-12


def geometric_medians(points: DataFrame, key: str, lat: str, lng: str, max_rounds: int = 200) -> DataFrame:
    """One row per group: ``key, latitude, longitude, point_count`` (rows with both coordinates).

    Each round looks at up to three places per group and goes on from the one
    with the smallest sum of distances: the Newton step, the Weiszfeld step,
    which never makes the sum larger, and the nearest data point, where the
    minimum often lies. A group is finished only when its place passes the test
    for a minimum; a group that does not pass within ``max_rounds`` is an error.
    """
    weighted = files.materialize(
        points.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key"), F.col(lat).alias("x"), F.col(lng).alias("y"))
        .agg(F.count(F.lit(1)).alias("w")), "median_points")
    state = weighted.groupBy("key").agg(
        F.sum("w").alias("n"), F.array(F.struct((F.sum(F.expr("w * x")) / F.sum("w")).alias("cx"),
                                                (F.sum(F.expr("w * y")) / F.sum("w")).alias("cy"))).alias("places"))
    finished = None
    for _ in range(max_rounds):
        judged = files.materialize(_next_places(weighted, state), "medians")
        done = judged.where("done").select(F.col("key").alias(key), F.col("cx").alias("latitude"),
                                           F.col("cy").alias("longitude"), F.col("n").alias("point_count"))
        finished = done if finished is None else finished.unionByName(done)
        state = judged.where("NOT done").select("key", "n", "places")
        if state.isEmpty():
            return finished
    raise RuntimeError(f"no geometric median within {max_rounds} rounds for {state.count()} groups")


def _next_places(weighted: DataFrame, state: DataFrame) -> DataFrame:
    """The best of each group's places, whether it is the minimum, and where to look next."""
    tried = state.select("key", "n", F.inline("places"))
    d = F.sqrt(F.pow(F.col("x") - F.col("cx"), 2) + F.pow(F.col("y") - F.col("cy"), 2))
    pulls = (weighted.join(tried, "key").withColumn("d", d)
             .withColumn("far", F.col("d") > COINCIDE)
             .withColumn("u", F.expr("CASE WHEN far THEN (x - cx) / d ELSE 0D END"))
             .withColumn("v", F.expr("CASE WHEN far THEN (y - cy) / d ELSE 0D END"))
             .withColumn("c", F.expr("CASE WHEN far THEN w / d ELSE 0D END")))
    sums = pulls.groupBy("key", "n", "cx", "cy").agg(
        F.sum(F.expr("w * d")).alias("total"), F.sum("c").alias("s"),
        F.sum(F.expr("w * u")).alias("gx"), F.sum(F.expr("w * v")).alias("gy"),
        F.sum(F.expr("c * v * v")).alias("hxx"), F.sum(F.expr("-c * u * v")).alias("hxy"),
        F.sum(F.expr("c * u * u")).alias("hyy"),
        F.sum(F.expr("CASE WHEN far THEN 0 ELSE w END")).alias("here"),
        F.min(F.expr("CASE WHEN far THEN struct(d, x, y) END")).alias("near"))
    best = (sums.groupBy("key", "n").agg(F.min(F.struct(
        "total", "cx", "cy", "s", "gx", "gy", "hxx", "hxy", "hyy", "here", "near")).alias("b")).select("key", "n", "b.*"))
    # Points at the place itself hold it back with their weight (Vardi and Zhang).
    left = (best.withColumn("pull", F.expr("sqrt(gx * gx + gy * gy)"))
            .withColumn("free", F.expr("CASE WHEN pull > here THEN 1 - here / pull ELSE 0D END"))
            .withColumn("det", F.expr("hxx * hyy - hxy * hxy"))
            .withColumn("nx", F.expr("try_divide(free * (hyy * gx - hxy * gy), det)"))
            .withColumn("ny", F.expr("try_divide(free * (hxx * gy - hxy * gx), det)")))
    settled = F.expr(f"free * pull <= {PULL_TOLERANCE} * n OR "
                     f"(here = 0 AND coalesce(sqrt(nx * nx + ny * ny) <= {STEP_TOLERANCE}, false))")
    places = F.expr("""filter(array(
        struct(cx + nx AS cx, cy + ny AS cy),
        struct(cx + free * gx / s AS cx, cy + free * gy / s AS cy),
        struct(near.x AS cx, near.y AS cy)), p -> p.cx IS NOT NULL AND p.cy IS NOT NULL)""")
    return left.select("key", "n", "cx", "cy", settled.alias("done"), F.when(~settled, places).alias("places"))
