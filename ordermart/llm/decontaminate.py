"""Find benchmark passages in documents: a prefix-filtered join of word windows.

A benchmark item is cut into windows of ``window_words`` words. Each window is a
set of shorter shingles that must all occur where the window occurs. Shingles
are ordered by how rare they are in the documents, and only a window's rarest
one, its necessary prefix, is joined. Length and position bounds and an exact
comparison of the window's words follow.

One pass over the documents keeps only the stretches of text that consist of
benchmark shingles, found with a bit filter of fixed size; a false hit there
costs a comparison later, never a wrong result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package
from ordermart.sinks.files import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Bits of the shingle filter, 8 MB however large the benchmark is.
FILTER_BITS = 26
#: Longer stretches are compared in pieces of this many words, each with the words around it.
PIECE_WORDS = 256
PAGE_BYTES = 8192

#: Makes A-Z lower case and every ASCII character but letters and digits a space.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                  for c in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def benchmark_words(text: str | None) -> list[bytes]:
    """Lower-case words (UTF-8): runs of digits, letters and non-ASCII characters; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def _filter_places(hashes: np.ndarray, length: int) -> np.ndarray:
    """Place in the bit filter of every shingle of ``length`` words."""
    n = len(hashes) - length + 1
    mixed = np.full(max(n, 0), length, dtype=np.uint64)
    for k in range(length):
        mixed = (mixed ^ hashes[k:k + n]) * _MULTIPLIER if n > 0 else mixed
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _MULTIPLIER) >> np.uint64(64 - FILTER_BITS)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _shingle_filter(windows: DataFrame) -> np.ndarray:
    """Bit filter of the shingles of all windows, put together page by page on the executors."""
    def pages(batches):
        bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
        for batch in batches:
            for window in batch.column(0):
                words = window.as_py().encode().split(b" ")
                places = _filter_places(_hashes(words), min(SHINGLE_WORDS, len(words)))
                np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        table = bits.reshape(-1, PAGE_BYTES)
        filled = np.nonzero(table.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([table[i].tobytes() for i in filled], pa.binary())],
                                         names=["page", "bits"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged = np.zeros(PAGE_BYTES, dtype=np.uint8)
        for part in group["bits"]:
            merged |= np.frombuffer(part, dtype=np.uint8)
        return pd.DataFrame({"page": group["page"].iloc[:1], "bits": [merged.tobytes()]})

    schema = "page long, bits binary"
    table = np.zeros((1 << (FILTER_BITS - 3)) // PAGE_BYTES * PAGE_BYTES, dtype=np.uint8).reshape(-1, PAGE_BYTES)
    for page, bits in windows.select("window").mapInArrow(pages, schema).groupBy("page").applyInPandas(merge, schema).collect():
        table[page] = np.frombuffer(bits, dtype=np.uint8)
    return table.ravel()


def benchmark_stretches(text: str | None, bits: np.ndarray, lengths: list[int], least: int, most: int) -> tuple[int, Counter]:
    """Number of words of a text, and its stretches made of benchmark shingles.

    ``lengths`` are the shingle lengths in the filter, ``least`` and ``most`` the
    lengths of the shortest and longest window; stretches below ``least`` cannot
    hold one. Each piece of a stretch is counted as its words, the number of
    leading words that belong to the piece before, and the number of its own. All
    windows that touch its own words lie inside the piece.
    """
    words = benchmark_words(text)
    hashes, inside = _hashes(words), np.zeros(len(words) + 2, dtype=bool)
    for length in lengths:
        places = _filter_places(hashes, length)
        starts = np.nonzero(bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1)[0]
        for k in range(length):
            inside[starts + k + 1] = True
    edges = np.nonzero(inside[1:] != inside[:-1])[0]
    pieces = Counter()
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        for own in range(a, b, PIECE_WORDS) if b - a >= least else ():
            start, end = max(a, own - most + 1), min(b, own + PIECE_WORDS)
            pieces[b" ".join(words[start:min(b, end + most - 1)]).decode("utf-8", "replace"), own - start, end - own] += 1
    return len(words), pieces


def _stretches_column(text, bits: Broadcast, lengths: list[int], least: int, most: int):
    kind = pa.struct([("n_words", pa.int64()), ("stretches", pa.list_(
        pa.struct([("stretch", pa.string()), ("lead", pa.int32()), ("own", pa.int32()), ("times", pa.int64())])))])

    @F.arrow_udf("n_words long, stretches array<struct<stretch: string, lead: int, own: int, times: long>>")
    def stretches(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n, found = benchmark_stretches(text.as_py(), bits.value, lengths, least, most)
            rows.append({"n_words": n, "stretches": [{"stretch": s, "lead": lead, "own": own, "times": k}
                                                     for (s, lead, own), k in found.items()]})
        return pa.array(rows, kind)

    return stretches(text)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of every item: ``item_id``, ``window`` (words joined by spaces), ``n``.

    An item with fewer words than a window is one window; one without words has none.
    """
    @F.arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = benchmark_words(text.as_py())
            starts = range(max(1, len(words) - window_words + 1)) if words else ()
            found.append(sorted({b" ".join(words[s:s + window_words]).decode("utf-8", "replace") for s in starts}))
        return pa.array(found, pa.list_(pa.string()))

    return (benchmark.select("item_id", F.explode(windows("text")).alias("window")).distinct()
            .select("item_id", "window", F.size(F.split("window", " ")).alias("n")))


def _shingles(text: str, length: str):
    """Position and words of each shingle of ``length`` words, as a generator over a space-joined text."""
    return F.expr(f"posexplode(transform(sequence(0, size(split({text}, ' ')) - {length}), "
                  f"i -> array_join(slice(split({text}, ' '), i + 1, {length}), ' ')))").alias("position", "shingle")


def _judge_stretches(stretches: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Places of the words hit and items found in each distinct stretch (``stretch``, ``times``)."""
    split = stretches.select("stretch", "times", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    shingles = materialize(split.where(F.size(F.split("stretch", " ")) >= F.col("length"))
                           .select("stretch", "times", "length", _shingles("stretch", "length")), "stretch-shingles")
    counts = shingles.groupBy("length", "shingle").agg(F.sum("times").alias("count"))
    # The rarest shingle of each window is its prefix; a window with a shingle that no document has drops out.
    texts = windows.select("window", "n").distinct().withColumn("length", F.least("n", F.lit(SHINGLE_WORDS)))
    prefixes = materialize(
        texts.select("window", "n", "length", _shingles("window", "length"))
        .join(counts, ["length", "shingle"], "left")
        .groupBy("window", "n", "length")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", F.col("position").alias("offset"))).alias("p"))
        .where("p.count > 0").select("window", "n", "length", "p.shingle", "p.offset"), "window-prefixes")
    start = F.col("position") - F.col("offset")
    found = (shingles.join(prefixes, ["length", "shingle"])
             .where((start >= 0) & (start + F.col("n") <= F.size(F.split("stretch", " "))))
             .where(F.expr("array_join(slice(split(stretch, ' '), position - offset + 1, n), ' ') = window"))
             .select("stretch", "window", start.alias("start"), "n"))
    found = materialize(found, "windows-found")
    hits = found.groupBy("stretch").agg(F.expr(
        "array_distinct(flatten(transform(collect_set(struct(start, n)), s -> sequence(s.start, s.start + s.n - 1))))"
    ).alias("places"))
    items = (found.select("stretch", "window").distinct().join(windows.select("window", "item_id"), "window")
             .groupBy("stretch").agg(F.collect_set("item_id").alias("items")))
    return hits.join(items, "stretch")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document lies inside benchmark windows.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    window that occurs) and ``items`` (sorted ids of the items it belongs to; an
    item without id adds none). Null and empty texts have no words. Equal
    stretches of text are compared with the benchmark once, however many
    documents hold them.
    """
    spark = documents.sparkSession
    ship_package(spark)
    windows = materialize(benchmark_windows(benchmark, window_words), "benchmark-windows")
    sizes = sorted(r["n"] for r in windows.select("n").distinct().collect())
    lengths = sorted({min(SHINGLE_WORDS, n) for n in sizes})
    bits = spark.sparkContext.broadcast(_shingle_filter(windows))
    scanned = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        _stretches_column(F.col("text"), bits, lengths, min(sizes, default=1), max(sizes, default=1)).alias("s"))
        .select("row", "doc_id", "text_hash", "s.n_words", "s.stretches"), "scanned-documents")
    held = scanned.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    judged = materialize(_judge_stretches(held.groupBy("stretch").agg(F.sum("times").alias("times")), windows, lengths),
                         "judged-stretches")
    own_hits = F.size(F.filter("places", lambda p: (p >= F.col("lead")) & (p < F.col("lead") + F.col("own"))))
    found = held.join(judged, "stretch").groupBy("row").agg(
        F.sum(F.col("times") * own_hits).alias("n_hit"), F.flatten(F.collect_set("items")).alias("items"))
    items = F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
    return scanned.join(found, "row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hit = (find_contamination(documents, benchmark, window_words).where("n_hit > 0")
           .select(F.xxhash64("doc_id").alias("id_hash"), "text_hash"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id").alias("id_hash"),
                            F.xxhash64("text").alias("text_hash"))
    return rows.join(materialize(hit, "contaminated"), ["id_hash", "text_hash"], "left_anti").select("document.*")
