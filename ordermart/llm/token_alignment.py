"""Align two tokenizations of the same texts and count which tokens stand for each other.

Both tokenizers cut a text at byte positions. Where both cut, a group of tokens
of the one and of the other ends; tokens of a group are linked. A first pass
over the texts collects the linked pairs of ids with the number of documents
that hold each; a minimal perfect hash gives every pair a place in a dense
vector of counts, and the vectors of all tasks are summed slice by slice. A
second pass aligns the documents again and looks their links up. Encoding costs
far more than aligning, so the token ids are stored once for both passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.byte_level import ByteLevelTokenizer, byte_level_vocabulary
from ordermart.session import ship_package
from ordermart.sinks.files import materialize

#: Texts are encoded and aligned together up to about this many bytes.
BATCH_BYTES = 1 << 21
#: A group with more links than this is reduced to its distinct ids before they are paired.
WIDE_GROUP = 1 << 10
#: Pairs a task gathers before it hands them on.
GATHERED_PAIRS = 1 << 20
#: Counts in a slice of the summed vector, and first sums of each slice.
SLICE, BRANCHES = 1 << 16, 32


class Sizes(NamedTuple):
    """Bytes of each token of both tokenizers."""

    a: np.ndarray
    b: np.ndarray


class Tokenizers:
    """A byte-level tokenizer (A), given a space and the text, and a sentence-piece model (B), given the text."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        import sentencepiece

        self.a = ByteLevelTokenizer(vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = Sizes(self.a.sizes, np.array(list(map(len, self.bytes_b))))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both for each text; none where the text is null, empty or not the bytes of its tokens."""
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = f" {text or ''}"
            same = text and whole.encode() == b"".join(map(self.bytes_b.__getitem__, b))
            ids_a.append(self.a.encode(whole) if same else np.zeros(0, dtype=np.int64))
            ids_b.append(np.array(b if same else [], dtype=np.int64))
        return ids_a, ids_b


@dataclass
class Alignment:
    """The tokens of several texts in one row, with the group of each; groups never reach over a text's end."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    #: Tokens of A and of B in each group.
    count_a: np.ndarray
    count_b: np.ndarray
    #: First token of A, first token of B and first group of each text, and the ends of the last.
    text_a: np.ndarray
    text_b: np.ndarray
    text_group: np.ndarray


def align(ids_a: list[np.ndarray], ids_b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Cut the tokens of all texts into groups where tokens of both end at the same byte."""
    text_a, text_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    ending = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, dtype=np.uint8)
    ending[ends_a] = 1
    last_b = ending[ends_b] == 1
    ending[ends_b] += 2
    last_a = ending[ends_a] == 3
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    groups = int(last_a.sum())
    return Alignment(a, b, group_a, group_b, np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups),
                     text_a, text_b, np.concatenate([[0], np.cumsum(last_a)])[text_a])


def distinct_links(found: Alignment, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, pair (``A id * width + B id``) and number of links, one of each pair in a text, sorted."""
    wide = found.count_a * found.count_b > WIDE_GROUP
    first_a, first_b = (np.cumsum(c) - c for c in (found.count_a, found.count_b))
    partners = np.where(wide, 0, found.count_b)[found.group_a]
    at = np.repeat(np.arange(len(found.a)), partners)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(partners) - partners, partners)
    group = found.group_a[at]
    pairs = [found.a[at] * width + found.b[first_b[group] + nth]]
    groups, times = [group], [np.ones(len(at), dtype=np.int64)]
    for g in np.flatnonzero(wide):
        (a, n_a), (b, n_b) = (np.unique(ids[first[g]:first[g] + count[g]], return_counts=True) for ids, first, count in
                              ((found.a, first_a, found.count_a), (found.b, first_b, found.count_b)))
        pairs.append((a[:, None] * width + b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        groups.append(np.full(len(pairs[-1]), g))
    pairs, groups, times = map(np.concatenate, (pairs, groups, times))
    texts_of_groups = np.repeat(np.arange(len(found.text_group) - 1), np.diff(found.text_group))
    base = int(pairs.max(initial=0)) + 1
    keys = texts_of_groups[groups] * base + pairs
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts] // base, keys[starts] % base, np.add.reduceat(times, starts) if len(starts) else times


def group_texts(found: Alignment, labels: list[str]) -> list[str]:
    """Each text's groups, such as ``a1,a2|b1;a3|b2,b3``. ``labels`` has every id with a comma, a bar and a semicolon."""
    codes = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    before_b, through_a = np.cumsum(found.count_b) - found.count_b, np.cumsum(found.count_a)
    place_a = np.arange(len(found.a)) + before_b[found.group_a]
    place_b = np.arange(len(found.b)) + through_a[found.group_b]
    last_a, last_b = (np.append(group[1:] != group[:-1], True)[:len(group)] for group in (found.group_a, found.group_b))
    codes[place_a] = found.a * 3 + last_a
    codes[place_b] = found.b * 3 + 2 * last_b
    bounds = (found.text_a + found.text_b).tolist()
    return ["".join(map(labels.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(bounds, bounds[1:])]


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives n distinct keys the places 0 to n - 1.

    Keys alone at their place of a level get the next numbers, the others go
    on to the next, smaller level. The keys are kept, so that others are recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), dtype=np.int64)
        rest, placed = keys, 0
        while len(rest):
            at = (_mixed(rest, len(self.levels)) % np.uint64(2 * len(rest))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            numbers = np.where(alone, placed + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(numbers)
            settled = alone[at]
            self.keys[numbers[at[settled]]] = rest[settled]
            placed += int(alone.sum())
            rest = rest[~settled]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; -1 for keys that were not given at the start."""
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for seed, numbers in enumerate(self.levels):
            found[left] = numbers[(_mixed(keys[left], seed) % np.uint64(len(numbers))).astype(np.int64)]
            left = left[found[left] < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def _runs(sizes: list[int], most: int) -> Iterator[slice]:
    """Neighbouring rows of about ``most`` together."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most or i == len(sizes) - 1:
            yield slice(start, i + 1)
            start, total = i + 1, 0


def encode_documents(documents: DataFrame, load: Callable[[], Tokenizers]) -> DataFrame:
    """``doc_id`` and the ids of both tokenizers (``a``, ``b``), stored as bytes (see ``_id_type``)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load()
        for batch in batches:
            for rows in _runs(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), BATCH_BYTES):
                found = both.encode(batch.column(1)[rows].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows].cast(pa.int64()), *(
                    pa.array([x.astype(_id_type(sizes)).tobytes() for x in ids], pa.binary()) for ids, sizes in zip(found, both.sizes))],
                    names=["doc_id", "a", "b"])

    return materialize(documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, a binary, b binary"), "token-ids")


def _id_type(sizes: np.ndarray) -> np.dtype:
    """The smallest type that holds every id."""
    return np.min_scalar_type(len(sizes))


def _aligned(batch: pa.RecordBatch, sizes: Sizes) -> Iterator[tuple[pa.Array, Alignment]]:
    """Ids of the documents in a batch of stored tokens and their alignment, some documents at a time."""
    lengths = pc.add(pc.binary_length(batch.column(1)), pc.binary_length(batch.column(2)))
    for rows in _runs(lengths.to_pylist(), BATCH_BYTES // 2):
        ids = ([np.frombuffer(x.as_buffer(), dtype=_id_type(s)).astype(np.int64) for x in batch.column(i)[rows]]
               for i, s in enumerate(sizes, 1))
        yield batch.column(0)[rows], align(*ids, *sizes)


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(totals, at, np.concatenate(counts))
    return distinct, totals


def gather_pairs(encoded: DataFrame, shared: Broadcast) -> DataFrame:
    """First pass: linked pairs and the number of documents that hold each, added up per task (``pair``, ``n``)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, none = shared.value, np.zeros(0, dtype=np.int64)
        pairs, counts, waiting = none, none, []
        for _, found in (part for batch in batches for part in _aligned(batch, sizes)):
            waiting.append(distinct_links(found, len(sizes.b))[1])
            if sum(map(len, waiting)) > GATHERED_PAIRS:
                pairs, counts = _added_up([pairs, *waiting], [counts, *map(np.ones_like, waiting)])
                waiting = []
            if len(pairs) > GATHERED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
                pairs, counts = none, none
        pairs, counts = _added_up([pairs, *waiting], [counts, *map(np.ones_like, waiting)])
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    return materialize(encoded.mapInArrow(gather, "pair long, n long"), "linked-pairs")


def sum_counts(gathered: DataFrame, places: Broadcast) -> np.ndarray:
    """Number of documents at each pair's place of a ``PerfectHash``: one dense vector per task, summed as a tree."""
    kind = "slice int, branch int, counts binary"

    def row(number: int, branch: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "branch": pa.array([branch], pa.int32()),
                                           "counts": pa.array([counts.tobytes()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(places.value.keys), dtype=np.int64)
        for batch in batches:
            np.add.at(vector, places.value.find(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        branch = TaskContext.get().partitionId() % BRANCHES
        for start in range(0, len(vector), SLICE):
            if vector[start:start + SLICE].any():
                yield row(start // SLICE, branch, vector[start:start + SLICE])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for number, branch, counts in ((c.as_py() for c in r) for b in batches for r in zip(*b.columns)):
            total = total + np.frombuffer(counts, dtype=np.int64)
        yield row(number, branch, total)

    summed = gathered.mapInArrow(count, kind).groupBy("slice", "branch").applyInArrow(add, kind).groupBy("slice").applyInArrow(add, kind)
    totals = np.zeros(len(places.value.keys), dtype=np.int64)
    for part in summed.toLocalIterator():
        counts = np.frombuffer(part["counts"], dtype=np.int64)
        totals[part["slice"] * SLICE:][:len(counts)] = counts
    return totals


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str, max_pairs: int = 1 << 23) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) correspond in every document.

    A reads a space and the text, B the text; strings of special tokens are plain
    text. Null and empty texts, and texts that are not the bytes of their tokens
    (such as with U+2581), have no tokens. Returns ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups`` (the ids, such as ``a1,a2|b1;a3|b2``),
    and over the document's links: ``n_best``, those that are the commonest of
    their A id in the corpus, ties included, and ``count_sum``, how many
    documents hold each. Every row counts as a document.

    Up to ``max_pairs`` distinct pairs, some 30 bytes each, are held by every
    worker; if there are more, their counts are joined to the links instead.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as file:
        vocabulary = byte_level_vocabulary(file.read())
    with open(piece_file, "rb") as file:
        tokenizers = spark.sparkContext.broadcast((vocabulary, file.read()))
    sizes = spark.sparkContext.broadcast(Tokenizers(*tokenizers.value).sizes)
    encoded = encode_documents(documents, lambda: Tokenizers(*tokenizers.value))
    gathered = gather_pairs(encoded, sizes)
    pairs = materialize(gathered.select("pair").distinct(), "distinct-pairs")
    if pairs.count() > max_pairs:
        return _join_counts(encoded, sizes, gathered)
    places = PerfectHash(np.sort(np.array([r["pair"] for r in pairs.toLocalIterator()], dtype=np.int64)))
    counts = sum_counts(gathered, spark.sparkContext.broadcast(places))
    table = spark.sparkContext.broadcast((places, counts))

    def look_up(width: int, n_a: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        places, counts = table.value
        highest = np.zeros(n_a, dtype=np.int64)
        np.maximum.at(highest, places.keys // width, counts)

        def find(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = places.find(pairs)
            if (at < 0).any():
                raise ValueError("a linked pair has no count")
            return counts[at], counts[at] == highest[pairs // width]
        return find

    return encoded.mapInArrow(_describe(sizes, look_up), f"{DESCRIBED}, n_best long, count_sum long")


DESCRIBED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


def _describe(shared: Broadcast, look_up: Callable | None) -> Callable:
    """Second pass: each document's groups, with its links looked up, or listed if there is nothing to look them up in."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = shared.value
        width = len(sizes.b)
        labels = [f"{i}{mark}" for i in range(max(map(len, sizes))) for mark in ",|;"]
        find = look_up and look_up(width, len(sizes.a))
        for batch in batches:
            for doc_ids, found in _aligned(batch, sizes):
                at, pairs, times = distinct_links(found, width)
                bounds = np.searchsorted(at, np.arange(len(doc_ids) + 1))

                def total(values: np.ndarray) -> pa.Array:
                    return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]))

                columns = [doc_ids, *(pa.array(np.diff(x)) for x in (
                    found.text_a, found.text_b, found.text_group)), total(times), pa.array(group_texts(found, labels), pa.string())]
                if find:
                    counts, best = find(pairs)
                    columns += [total(times * best), total(times * counts)]
                else:
                    columns += [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(x)) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays(columns, names=[
                    "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", *(("n_best", "count_sum") if find else ("pairs", "times"))])
    return describe


def _join_counts(encoded: DataFrame, sizes: Broadcast, gathered: DataFrame) -> DataFrame:
    """The same result for any number of pairs: counts are joined to the links of each document."""
    width = len(sizes.value.b)
    counts = gathered.groupBy("pair").agg(F.sum("n").alias("documents"))
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("documents").alias("highest"))
    counts = materialize(counts.withColumn("a", F.expr(f"pair div {width}")).join(highest, "a")
                         .select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")), "pair-counts")
    described = materialize(encoded.mapInArrow(_describe(sizes, None), f"{DESCRIBED}, pairs array<long>, times array<long>")
                            .withColumn("row", F.monotonically_increasing_id()), "described-documents")
    links = described.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")).join(counts, "pair")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return described.join(sums, "row", "left").select(
        *[c.split()[0] for c in DESCRIBED.split(", ")], *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])
