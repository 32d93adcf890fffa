"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Two 64-bit fingerprints differ in at most ``d`` bits only if, for every split
of the bits into m parts with thresholds adding up to ``d - m + 1``, some part
differs in no more bits than its threshold. Correlated bits go into the same
part, and dynamic programming picks the thresholds with the fewest expected
probes and candidates, estimated from bit statistics of all fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.session import ship_package
from ordermart.sinks.files import materialize

BITS = 64
#: Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z become lower case, words are runs without ASCII white space, and every
    shingle of ``shingle_words`` words counts as often as it occurs. A bit is 1
    if it is set in over half of the shingles' XXH64 hashes. Shorter texts are
    one shingle; texts without words (null too) give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:min(start + BLOCK, n) + shingle_words - 1]
        columns = [part[k:] for k in range(min(shingle_words, len(part)))]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*columns)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how often both are set.

    Every task adds up its fingerprints; only 64 rows of 64 sums reach the driver.
    """
    def count(batches):
        total = np.zeros((BITS + 1, BITS), dtype=np.int64)
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), dtype="<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total[:BITS] += np.rint(bits.T @ bits).astype(np.int64)
            total[BITS, 0] += len(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(BITS + 1), BITS)), pa.array(np.tile(np.arange(BITS), BITS + 1)),
             pa.array(total.ravel())], names=["i", "j", "n"])

    sums = np.zeros((BITS + 1, BITS))
    for i, j, n in prints.select("fp").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").sum("n").collect():
        sums[i, j] = n
    return int(sums[BITS, 0]), sums[:BITS]


def _difference_model(n: int, both: np.ndarray) -> np.ndarray:
    """``model[i, j, a, b]``: chance that two random fingerprints differ (1) or not (0) in bit i (a) and bit j (b)."""
    set_ = np.diag(both) / n
    p11 = both / n
    p10, p01 = set_[:, None] - p11, set_[None, :] - p11
    p00 = 1 - p11 - p10 - p01
    model = np.empty((BITS, BITS, 2, 2))
    model[..., 0, 0] = p00**2 + p01**2 + p10**2 + p11**2
    model[..., 0, 1] = 2 * (p00 * p01 + p10 * p11)
    model[..., 1, 0] = 2 * (p00 * p10 + p01 * p11)
    model[..., 1, 1] = 2 * (p00 * p11 + p01 * p10)
    return np.clip(model, 1e-12, 1)


def _order_by_correlation(n: int, both: np.ndarray) -> list[int]:
    """All bits in a row, each after the most correlated one that came before it last."""
    set_ = np.diag(both) / n
    spread = np.sqrt(np.clip(set_ * (1 - set_), 1e-12, None))
    correlation = np.abs(both / n - np.outer(set_, set_)) / np.outer(spread, spread)
    order, rest = [0], set(range(1, BITS))
    while rest:
        order.append(max(sorted(rest), key=lambda b: correlation[order[-1], b]))
        rest.remove(order[-1])
    return order


def _chance_within(part: list[int], model: np.ndarray, most: int) -> list[float]:
    """Chance that two random fingerprints differ in at most 0, 1, ... ``most`` bits of a part.

    The bits form a chain in which each depends on the one before it.
    """
    start = model[part[0], part[0]]
    state = {(0, 0): start[0, 0], (1, 1): start[1, 1]}  # (differs in the last bit, bits that differ)
    for before, bit in zip(part, part[1:]):
        step = model[before, bit] / model[before, bit].sum(axis=1, keepdims=True)
        following: dict[tuple[int, int], float] = {}
        for (a, k), chance in state.items():
            for b in (0, 1):
                if k + b <= most:
                    following[b, k + b] = following.get((b, k + b), 0.0) + chance * step[a, b]
        state = following
    return [sum(c for (_, k), c in state.items() if k <= t) for t in range(most + 1)]


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe and the threshold of each.

    For 1 to ``distance + 2`` parts, dynamic programming spreads the thresholds
    (-1: the part is not probed) over the parts at the least expected number of
    probes and candidate pairs; the cheapest number of parts is taken.
    """
    order, model = _order_by_correlation(n, both), _difference_model(n, both)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for m in range(1, distance + 3):
        parts = [list(map(int, p)) for p in np.array_split(order, m)]
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for part in parts:
            within, following = _chance_within(part, model, distance), {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, distance + 1):
                    probes = n * sum(comb(len(part), k) for k in range(t + 1))
                    price = cost + (probes + n * n * within[t] / 2 if t >= 0 else 0)
                    if price < following.get(used + t, (float("inf"),))[0]:
                        following[used + t] = (price, chosen + [(part, t)])
            plans = following
        cost, chosen = plans.get(distance - m + 1, (float("inf"), []))
        best = min(best, (cost, [(part, t) for part, t in chosen if t >= 0]), key=lambda x: x[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that change at most ``most`` of the bits."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def links_within(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that connect all fingerprints which differ in at most ``distance`` bits.

    ``prints`` is a stored table of distinct fingerprints (``fp``). Every link
    (``a``, ``b``) is within the distance, and any two fingerprints within it are
    connected by links. Where a key gathers so many fingerprints that comparing
    them all would cost more, its members meet through the values half-way
    between them: two fingerprints within the distance share a value that each
    reaches with half of the changes, and members link to the least one there.
    The work per fingerprint is bounded either way. ``distance`` must be even,
    as only then every shared value proves a link.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    n, both = bit_statistics(prints)
    if n < 2:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    fp, probes, index = F.col("fp"), [], []
    for number, (part, threshold) in enumerate(plan_parts(n, both, distance)):
        mask = F.lit(_signed(sum(1 << b for b in part)))
        key = fp.bitwiseAND(mask)
        index.append(prints.select(F.lit(number).alias("part"), key.alias("key"), "fp"))
        flips = F.explode(F.array(*[F.lit(f) for f in _flips(part, threshold)]))
        probes.append(prints.select("fp", key.alias("own"), flips.alias("flip"))
                      .select(F.lit(number).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "fp"))
    index, probes = reduce(DataFrame.union, index), reduce(DataFrame.union, probes)
    reach = _flips(list(range(BITS)), distance // 2)
    crowded = materialize(index.groupBy("part", "key").count().where(F.col("count") > 2 * len(reach))
                          .select("part", "key"), "crowded-keys")
    keys = ["part", "key"]
    pairs = (index.join(crowded, keys, "left_anti").withColumnRenamed("fp", "a")
             .join(probes.withColumnRenamed("fp", "b"), keys)
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    if crowded.isEmpty():
        return pairs
    members = probes.join(crowded, keys, "left_semi").select("fp").distinct()
    halfway = materialize(members.select("fp", F.explode(F.array(*[F.lit(f) for f in reach])).alias("flip"))
                          .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
                          .agg(F.sort_array(F.collect_set("fp")).alias("near")).where(F.size("near") > 1)
                          .select("near"), "halfway")
    stars = halfway.select(F.explode("near").alias("b"), F.col("near")[0].alias("a")).where("a < b")
    return pairs.union(stars.select("a", "b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``fp`` and ``component_id``, the smallest
    id among all documents that are connected by fingerprints at ``distance`` or
    fewer differing bits (null if none of them has an id). Copies share a
    fingerprint and are reduced to one row before any comparison.
    """
    ship_package(documents.sparkSession)
    prints = materialize(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                          fingerprint_column(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(links_within(distinct.select("fp"), distance))
    labelled = (distinct.join(components, F.col("fp") == F.col("node"), "left")
                .select("fp", "first_id", F.coalesce("label", "fp").alias("label")))
    labelled = materialize(labelled, "labelled-fingerprints")
    first = materialize(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")), "component-ids")
    groups = materialize(labelled.join(first, "label").select("fp", "component_id", "label"), "groups")
    return prints.join(groups, "fp").select("doc_id", "text_hash", "fp", "component_id", "label")


def fingerprint_text(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The document with the smallest id stays (any id before null; among rows
    with one id the smallest text hash). Of fully repeated rows one stays.
    """
    groups = near_duplicates(documents, shingle_words, distance)
    keep = materialize(groups.groupBy("label").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("k"))
        .select(F.xxhash64("k.doc_id").alias("id_hash"), F.col("k.text_hash").alias("text_hash")), "kept-documents")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id").alias("id_hash"),
                            F.xxhash64("text").alias("text_hash"))
    key = ["id_hash", "text_hash"]
    return rows.join(keep, key, "left_semi").dropDuplicates(key).select("document.*")
