"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each runs in one pass with bounded state per task, so its cost stays linear
in the data and its shuffle stays tiny whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per group, plus the exact row count.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``n / accuracy``.
    """
    valued = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), [0.5, 0.9], accuracy)
    return valued.groupBy(group).agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        group, F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"), "rows")


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, found in one pass.

    ``approx_top_k`` keeps a frequent-items sketch of bounded size per task; only
    the sketches are shuffled. Its counts are off by at most 3.5 rows per
    tracked item and row of input, so tracking ``4 / error`` items keeps
    ``share_approx`` within ``error`` of the exact share. Keys at or above
    ``min_share - error`` by estimate are returned. Null keys count as rows only.
    """
    candidates = int(1 / (min_share - error)) + 1
    tracked = max(int(4 / error), candidates)
    found = df.agg(F.expr(f"approx_top_k({key}, {candidates}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
    share = F.col("t.count") / F.col("rows")
    return (found.select("rows", F.explode("top").alias("t")).where(share >= min_share - error)
            .select(F.col("t.item").alias(key), share.alias("share_approx")))
