"""Connected components of an edge table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sinks.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Each step links the larger neighbours of a node to its smallest neighbour,
    then the smaller ones, until every component is a star around its smallest
    node. Per node, only its smallest neighbour is computed, so a node with very
    many edges is reduced before the shuffle. Returns ``node`` and ``label`` for
    nodes with at least one edge to another node, as a stored table.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .where("high <> low").distinct(), "links")
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        nearest = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "nearest")
        # Large star: hang every larger neighbour of a node on the node's least neighbour.
        large = (links.select(F.col("low").alias("node"), "high").join(nearest, "node")
                 .select("high", F.col("least").alias("low")).distinct())
        large = materialize(large, "links")
        # Small star: hang a node and its smaller neighbours on the least of them.
        nearest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        hung = large.join(nearest, F.col("high") == F.col("node"))
        links = materialize(hung.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                            .where("high <> low").distinct(), "links")
        # Done when every component is a star: no node hangs twice, and no centre hangs.
        roles = links.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("centre")),
            F.struct(F.col("low").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("centre")))).alias("r"))
        unfinished = (roles.groupBy("r.node").agg(F.sum("r.hangs").alias("hangs"), F.max("r.centre").alias("centre"))
                      .where("hangs + centre > 1"))
        if unfinished.isEmpty():
            centres = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("label"))
            return materialize(links.select(F.col("high").alias("node"), F.col("low").alias("label")).union(centres),
                               "components")
