"""Quality classifier: Bradley-Terry ranking of documents by text features.

A document's strength is a weighted sum of its features. The weights are learned
from all preference pairs, one good and one poor labelled document each: the chance that the
good one wins is the logistic function of the difference of the strengths. The
strength with the fewest errors on all labelled documents then separates the two classes.

Pairs are never listed. What a document adds to the slope of the loss depends only on its
own strength and on how the strengths of the other class are spread, so each
step of the fit counts strengths on a grid and then sums over documents, both in Spark tasks.

Besides counts of words and characters, the features hold how often each pair of
neighbouring letters occurs. Good texts are also preferred to copies of
themselves with random letters, so that these pairs tell language from noise
even if no labelled text is noise. Features are compact and stored, so texts are read once.
Labels are joined to the features; texts are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package
from ordermart.sinks.files import materialize

FEATURES = ("words", "word_length", "upper_share", "digit_share", "symbol_share", "mark_share",
            "distinct_words", "distinct_pairs", "distinct_lines", "top_word_share")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_VISIBLE = _BYTES > 32
_SYMBOL = _VISIBLE & ~(_LETTER | _DIGIT | _MARK)
#: Letters without their case from 1, other characters 0.
_LETTER_CODES = np.where(_LETTER, np.where(_BYTES < 128, _BYTES & 31, _BYTES - 100), 0)


#: Letter pairs are counted in so many groups.
PAIR_GROUPS = 256
WIDTH = len(FEATURES) + PAIR_GROUPS

#: Strengths are counted at these places; one between two places counts at both in part. Beyond the ends a winner is clear.
GRID = np.linspace(-32, 32, 257)
#: Weight of the pairs of a good text and its copy with random letters, among all pairs.
COPIES = 0.2
#: Bits of the label filter, 8 MB however many labels there are; each of its pages is one Spark bitmap.
FILTER_BITS = 26
PAGE_BITS = 15


def text_features(data: bytes) -> np.ndarray:
    """The ``FEATURES`` of a whole text, then the square root of each group's share of its letter pairs.

    Empty texts have zeros and full diversity.
    """
    characters = np.frombuffer(data, dtype=np.uint8)
    counts = np.bincount(characters, minlength=256)
    words = data.split()
    n, visible, letters = max(len(words), 1), max(counts[_VISIBLE].sum(), 1), max(counts[_LETTER].sum(), 1)
    ids: dict[bytes, int] = {}
    order = np.fromiter((ids.setdefault(w, len(ids)) for w in words), dtype=np.int64, count=len(words))
    pairs = len(np.unique(order[:-1] * (len(ids) + 1) + order[1:])) if len(words) > 1 else 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    dense = [np.log1p(len(words)), np.log1p(letters / n), counts[_UPPER].sum() / letters, counts[_DIGIT].sum() / visible,
             counts[_SYMBOL].sum() / visible, counts[_MARK].sum() / visible,
             len(ids) / n if words else 1.0, pairs / max(len(words) - 1, 1), len(set(lines)) / max(len(lines), 1) if lines else 1.0,
             np.bincount(order).max() / n if words else 0.0]
    codes = _LETTER_CODES[characters]
    first, second = codes[:-1], codes[1:]
    groups = (first * 37 + second)[(first > 0) & (second > 0)] % PAIR_GROUPS
    shares = np.bincount(groups, minlength=PAIR_GROUPS) / max(len(groups), 1)
    return np.concatenate([dense, np.sqrt(shares)])


def random_letters(data: bytes) -> bytes:
    """The text with each of its letters A to Z replaced by a random one of the same case, alike in every run."""
    characters = np.frombuffer(data, dtype=np.uint8).copy()
    letters = _LETTER[characters] & (characters < 128)
    drawn = np.random.default_rng(zlib.crc32(data)).integers(0, 26, int(letters.sum()), dtype=np.uint8)
    characters[letters] = drawn + np.where(_UPPER[characters[letters]], 65, 97).astype(np.uint8)
    return characters.tobytes()


def filter_place(doc_id: str, good: Column) -> Column:
    """Place of a label in the label filter."""
    return F.pmod(F.xxhash64(doc_id, good), F.lit(2**FILTER_BITS))


def label_filter(labelled: DataFrame) -> np.ndarray:
    """Bit filter of ``labelled_id`` and ``good``, as bytes: the bit of every label is set, and few others."""
    place = filter_place("labelled_id", F.col("good"))
    pages = (labelled.select(F.shiftright(place, PAGE_BITS).alias("page"), place.bitwiseAND(2**PAGE_BITS - 1).alias("bit"))
             .repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((max(2**FILTER_BITS >> PAGE_BITS, 1), 2**PAGE_BITS // 8), dtype=np.uint8)
    for r in pages:
        bits[r["page"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return bits.ravel()


def describe_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Store ``doc_id`` and ``features`` of every document (16-bit numbers), reading each text once.

    Documents in ``labels`` (``doc_id``, ``quality`` 0 or 1) also get ``good`` and, if it is
    true, in ``noise`` the features of a copy with random letters. An id with several labels has the higher one.

    While a text is at hand, a bit filter tells whether it may have a label. Only the features of
    these documents are then joined with the labels; a false hit there costs time, never a wrong result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    labelled_id = F.col("doc_id").try_cast(documents.schema["doc_id"].dataType).alias("labelled_id")
    labelled = materialize(labels.where("quality IS NOT NULL").groupBy(labelled_id).agg((F.max("quality") == 1).alias("good"))
                           .where("labelled_id IS NOT NULL"), "training-labels")
    bits = spark.sparkContext.broadcast(label_filter(labelled))

    @F.arrow_udf("struct<listed: boolean, features: binary, noise: binary>")
    def describe(texts: pa.Array, good_place: pa.Array, poor_place: pa.Array) -> pa.Array:
        def packed(data: bytes) -> bytes:
            return text_features(data).astype(np.float16).tobytes()

        values = [t.as_py() or b"" for t in texts]
        good, poor = (bits.value[p >> 3] >> (p & 7) & 1 > 0 for p in (good_place.to_numpy(), poor_place.to_numpy()))
        return pa.StructArray.from_arrays(
            [pa.array(good | poor), pa.array(map(packed, values), pa.binary()),
             pa.array([packed(random_letters(t)) if g else None for t, g in zip(values, good)], pa.binary())], ["listed", "features", "noise"])

    places = (filter_place("doc_id", F.lit(good)) for good in (True, False))
    described = materialize(documents.select("doc_id", describe(F.col("text").cast("binary"), *places).alias("d")).select("doc_id", "d.*"),
                            "text-features")
    listed = described.where("listed").join(labelled, F.col("doc_id") == F.col("labelled_id"), "left")
    known = materialize(listed.select("doc_id", "good", "features", F.when(F.col("good"), F.col("noise")).alias("noise")), "labelled-features")
    others = described.where("NOT listed").select("doc_id", F.lit(None).cast("boolean").alias("good"), "features",
                                                  F.lit(None).cast("binary").alias("noise"))
    return others.union(known)


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the strength at which a document counts as good."""

    weights: tuple[float, ...]
    threshold: float

    def strength(self, features: Column) -> Column:
        """Above 0 for good documents."""
        weights, threshold = np.array(self.weights), self.threshold

        @F.arrow_udf("double")
        def strength(rows: pa.Array) -> pa.Array:
            return pa.array(unpack(rows.to_pylist()) @ weights - threshold, pa.float64())

        return strength(features)

    def score(self, features: Column) -> Column:
        """0 to 1 and growing with the strength; 0.5 at the threshold."""
        return 1 / (1 + F.exp(-self.strength(features)))


def unpack(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype=np.float16).reshape(-1, WIDTH).astype(float)


def total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure(good, features, noise)`` over blocks of labelled rows; ``noise`` has a row for each good one."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (measure(np.array(b["good"].to_pylist(), dtype=bool), unpack(b["features"].to_pylist()), unpack(b["noise"].drop_null().to_pylist()))
                 for b in batches if b.num_rows)
        for first in parts:
            yield pa.record_batch([pa.array([reduce(np.add, parts, first).tobytes()], pa.binary())], ["total"])

    sums = rows.select("good", "features", "noise").mapInArrow(add_up, "total binary")
    return sums.rdd.map(lambda r: np.frombuffer(r["total"])).treeReduce(np.add)


def slopes(rows: DataFrame, n_good: int, n_poor: int, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean logistic loss over all pairs, for weights of centred and scaled features."""
    def placed(x: np.ndarray) -> np.ndarray:
        return np.clip(x @ weights, GRID[0], GRID[-1])

    def spread(good: np.ndarray, features: np.ndarray, noise: np.ndarray) -> np.ndarray:
        x = (features - centre) / scale
        shares = np.clip(1 - np.abs(placed(x)[:, None] - GRID) / (GRID[1] - GRID[0]), 0, None)
        x = np.column_stack([np.ones(len(x)), x])
        return np.concatenate([(shares[side].T @ x[side]).ravel() for side in (good, ~good)])

    better, worse = total(rows, spread).reshape(2, len(GRID), WIDTH + 1) / np.array([n_good, n_poor])[:, None, None]
    upset = 1 / (1 + np.exp(GRID[:, None] - GRID))
    change = upset * (1 - upset)
    good_change, poor_change = change @ worse[:, 0] / n_good, better[:, 0] @ change / n_poor

    def bend(good: np.ndarray, features: np.ndarray, noise: np.ndarray) -> np.ndarray:
        x, apart = (features - centre) / scale, (features[good] - noise) / scale
        places = placed(x)
        factor = np.where(good, np.interp(places, GRID, good_change), np.interp(places, GRID, poor_change))
        lost = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        curve = (1 - COPIES) * (x * factor[:, None]).T @ x + COPIES / n_good * (apart * (lost * (1 - lost))[:, None]).T @ apart
        return np.concatenate([curve.ravel(), COPIES / n_good * lost @ apart])

    summed = total(rows, bend)
    both = better[:, 1:].T @ change @ worse[:, 1:]
    gradient = better[:, 1:].T @ (upset @ worse[:, 0]) - worse[:, 1:].T @ (better[:, 0] @ upset)
    return (1 - COPIES) * gradient + summed[-WIDTH:], summed[:-WIDTH].reshape(WIDTH, WIDTH) - (1 - COPIES) * (both + both.T)


def train_ranker(described: DataFrame, penalty: float = 1e-3, steps: int = 100) -> Ranker:
    """Fit on all labelled rows of :func:`describe_documents` by Newton's method.

    With one class only, every document scores 0.5 or the class it has: there is
    nothing to prefer, so all weights are 0 and the threshold follows the label.
    """
    rows = described.where("good IS NOT NULL")
    counts = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(counts) < 2:
        return Ranker((0.0,) * WIDTH, -5.0 if True in counts else 5.0 if counts else 0.0)
    sums = total(rows, lambda good, features, noise: np.concatenate([features.sum(axis=0), (features**2).sum(axis=0)]))
    centre, squares = sums.reshape(2, WIDTH) / sum(counts.values())
    scale, weights = np.sqrt(np.maximum(squares - centre**2, 0)) + 1e-2, np.zeros(WIDTH)
    for _ in range(steps):
        gradient, curve = slopes(rows, counts[True], counts[False], centre, scale, weights)
        step = np.linalg.solve(curve + penalty * np.eye(WIDTH), gradient - penalty * weights)
        weights += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-3:
            break
    weights = np.round(weights, 6) / scale
    return Ranker(tuple(map(float, weights)), best_threshold(rows, Ranker(tuple(map(float, weights)), float(centre @ weights))))


def best_threshold(rows: DataFrame, ranker: Ranker) -> float:
    """The threshold with the smallest sum of the two classes' shares of errors, from rounded strengths of all labelled rows."""
    strength = F.round(F.greatest(F.least(ranker.strength(F.col("features")), F.lit(GRID[-1])), F.lit(GRID[0])), 2)
    found = rows.groupBy("good", strength.alias("strength")).count().collect()
    places, at = np.unique([r["strength"] for r in found], return_inverse=True)
    good, poor = (np.bincount(at, [r["count"] * (r["good"] == side) for r in found]) for side in (True, False))
    errors = np.cumsum(good) / good.sum() + 1 - np.cumsum(poor) / poor.sum()
    best = np.nonzero(errors <= errors.min() + 1e-12)[0]
    chosen = best[len(best) // 2]
    return ranker.threshold + float(places[chosen:chosen + 2].mean())


def score_quality(described: DataFrame, ranker: Ranker) -> DataFrame:
    """``doc_id`` and ``score`` of every described document; null and empty texts are scored too."""
    return described.select("doc_id", ranker.score(F.col("features")).alias("score"))
