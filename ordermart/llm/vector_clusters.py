"""Cluster vectors around centroids, with zone maps that spare most comparisons.

Vectors are put in the order of a Hilbert curve and cut into blocks, each stored
with the smallest and largest value of every component. These boxes bound the
distance of all vectors of a block to a centroid: a centroid that is surely
farther than another is never compared with the vectors. All others are, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package
from ordermart.sinks.files import materialize

#: Components are whole numbers of at most this size, so that squared distances of 64 of them fit a long.
LARGEST = 1 << 27
BLOCK_ROWS = 256
#: Bits of the curve for each component.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (numbers below ``2**bits``), as rows of bytes that sort alike."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for row in x:
            turned = (row >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swapped)
            row ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    planes = np.concatenate([x >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(planes.astype(np.uint8), axis=0).T


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector in a box."""
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    most = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((least**2).sum(axis=1) <= (most**2).sum(axis=1).min())


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid and squared distance of each vector of a block; the smaller number wins a tie."""
    near = candidates(low, high, centroids)
    distances = np.stack([np.einsum("ij,ij->i", d, d) for d in (points - centroids[c] for c in near)])
    best = distances.argmin(axis=0)
    return near[best], distances[best, np.arange(len(points))]


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale`` rounded down, of all complete vectors."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    complete = (F.size(values) == dimensions) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    point = F.transform(values, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(F.coalesce(complete, F.lit(False))).select("vec_id", point.alias("point"))


def first_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.select(order.alias("hash"), "point").orderBy("hash", "point").limit(clusters).collect()
    return np.array([r["point"] for r in rows], dtype=np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_blocks(points: DataFrame) -> DataFrame:
    """Store the vectors in blocks along the curve: ``ids``, ``points`` (32-bit numbers), ``low`` and ``high``.

    Equal vectors share a place on the curve; their ids spread them over partitions.
    """
    value = F.explode("point")
    centre, spread = points.select(value.alias("x")).agg(F.avg("x"), F.stddev_pop("x")).first()
    centre, width = centre or 0.0, 4 * (spread or 1.0)

    @F.arrow_udf("binary")
    def place(column: pa.Array) -> pa.Array:
        cells = np.clip(((_matrix(column) - centre) / width + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pa.array([key.tobytes() for key in hilbert_keys(cells)], pa.binary())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("point")).astype(np.int32)
            parts = [(batch.column("vec_id")[i:i + BLOCK_ROWS], matrix[i:i + BLOCK_ROWS]) for i in range(0, len(matrix), BLOCK_ROWS)]
            if parts:
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([ids.to_pylist() for ids, _ in parts], pa.list_(pa.int64())),
                    "points": pa.array([p.tobytes() for _, p in parts], pa.binary()),
                    "low": pa.array([p.min(axis=0) for _, p in parts], pa.list_(pa.int32())),
                    "high": pa.array([p.max(axis=0) for _, p in parts], pa.list_(pa.int32()))})

    spread_out = F.xxhash64("vec_id")
    ordered = (points.select("vec_id", "point", place("point").alias("place"))
               .repartitionByRange("place", spread_out).sortWithinPartitions("place", spread_out))
    return materialize(ordered.select("vec_id", "point").mapInArrow(
        blocks, "ids array<long>, points binary, low array<int>, high array<int>"), "vector-blocks")


def _each_block(centroids: np.ndarray) -> Callable:
    """Reader of stored blocks: ids, vectors, nearest centroid and distance."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for ids, data, low, high in zip(batch.column("ids"), batch.column("points"), _matrix(batch.column("low")),
                                            _matrix(batch.column("high"))):
                points = np.frombuffer(data.as_py(), dtype=np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
                yield ids.values, points, *nearest(points, low.astype(np.int64), high.astype(np.int64), centroids)
    return read


def move_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of the vectors nearest to each centroid, rounded down; one without vectors stays."""
    read, (clusters, dimensions) = _each_block(centroids), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for _, points, cluster, _ in read(batches):
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=clusters)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64()),
                                          "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = blocks.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)]).collect()
    moved = centroids.copy()
    for cluster, n, *sums in totals:
        moved[cluster] = [s // n for s in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """k-means on whole numbers: the same clusters in every run, whatever the partitions.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x becomes
    ``floor(scale * x)``, held within 2**27 of zero. Vectors of another length or with null or infinite
    components are left out. The first centroids are the vectors with the
    smallest hashes of their ids, fewer if there are fewer vectors. Returns
    ``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(points, clusters).reshape(-1, dimensions)
    blocks = build_blocks(points)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(blocks, centroids)
    read = _each_block(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in read(batches):
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": pa.array(cluster, pa.int32()),
                                              "distance": pa.array(distance, pa.int64())})

    assigned = materialize(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
