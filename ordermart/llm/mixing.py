"""Mix sources to target weights with hash thresholds.

Every document has a fixed place in [0, 2**60) given by a hash of its id and
text. A source's budget becomes a threshold in that space: documents below it
are taken. The threshold is found from sums of words by source and hash bucket;
only the bucket in which the budget runs out is looked at again, in finer
buckets. Nothing is sorted, a larger budget takes all that a smaller one takes,
and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import word_count
from ordermart.sinks.files import materialize

HASH_BITS = 60
BITS_PER_LEVEL = 10


def place(doc_id: Column, text: Column) -> Column:
    """A document's place in the hash space; rows equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def share_budget(source_sizes: DataFrame, weights: Sequence[float], share: float,
                 max_repeats: float) -> DataFrame:
    """Split ``share`` times all words over the sources by weight.

    ``source_sizes`` has one row per source (``source``, ``source_size``). The
    sources take the weights in turn, in code point order with null last. No
    target exceeds ``max_repeats`` times its source; the excess is shared among
    the others by weight. With targets ``min(cap, level * weight)`` the level
    follows from one pass over the sources ordered by ``cap / weight``.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    sources = source_sizes.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * float(max_repeats)).alias("cap"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(share)
    levels = sources.select("*", F.row_number().over(by_ratio).alias("rank"),
                            ((budget - capped) / open_weight).alias("level"))
    fits = F.col("level") <= F.col("cap") / F.col("weight")
    level = F.min(F.when(fits, F.struct("rank", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("cap"), level * F.col("weight")), F.col("cap")).alias("target"))


def find_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source of ``targets`` its whole repeats and the hash threshold of the rest.

    ``sized`` has one row per document (``source``, ``size``, ``place``) and
    should be a stored table, as each level reads it. The bucket in which a
    budget runs out is split until it holds a single place; that place is taken
    if this brings the source nearer to its target. Returns ``source``,
    ``source_size``, ``target``, ``repeats`` and ``below`` as a stored table.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # start: first place of the bucket looked at; left: words still to take from it.
    state = materialize(targets.select(
        "*", whole.alias("repeats"), F.lit(0).cast("long").alias("start"),
        (F.col("target") - whole * F.col("source_size")).alias("left"),
        F.lit(None).cast("long").alias("below")), "mix-level")
    for shift in range(HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        still_open = state.where("below IS NULL").select(F.col("source").alias("s"), "start", "left")
        in_bucket = (F.col("source").eqNullSafe(F.col("s"))
                     & (F.shiftright("place", shift + BITS_PER_LEVEL)
                        == F.shiftright("start", shift + BITS_PER_LEVEL)))
        histogram = (sized.join(still_open, in_bucket)
                     .groupBy("source", "left", F.shiftright("place", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last")))
        running = Window.partitionBy("source").orderBy("bucket")
        left = F.col("left") - F.sum("words").over(running) + F.col("words")
        boundary = (histogram.select("*", left.alias("left_here"))
                    .where(F.col("left_here") < F.col("words"))
                    .groupBy("source").agg(F.min(F.struct("bucket", "left_here", "words", "first", "last")).alias("b")))
        single = F.col("b.first") == F.col("b.last")
        nearest = F.col("b.first") + (F.col("b.left_here") * 2 > F.col("b.words")).cast("long")
        found = boundary.select(
            F.col("source").alias("s"), F.shiftleft("b.bucket", shift).alias("next_start"),
            F.col("b.left_here").alias("next_left"), F.when(single, nearest).alias("next_below"))
        # A source without a boundary bucket has words for its whole budget: all its rows are taken.
        closed = F.when(F.col("next_start").isNull(), F.lit(1 << HASH_BITS)).otherwise(F.col("next_below"))
        state = materialize(
            state.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "repeats",
                F.coalesce("next_start", "start").alias("start"), F.coalesce("next_left", "left").alias("left"),
                F.coalesce("below", closed).alias("below")), "mix-level")
        if state.where("below IS NULL").isEmpty():
            break
    return state.select("source", "source_size", "target", "repeats", "below")


def plan_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             max_repeats: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the budget and threshold of every source.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; null or blank texts
    have size 0 and a null source is a source of its own. Both results are
    stored tables: one row per document (``doc_id``, ``source``, ``size``,
    ``place``) and one per source, as in ``find_thresholds``.
    """
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                         place(F.col("doc_id"), F.col("text")).alias("place")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, find_thresholds(sized, share_budget(sizes, weights, share, max_repeats))


def repeats_of(place_column: Column) -> Column:
    """How often the mix takes a document, beside its source's threshold row."""
    return (F.col("repeats") + (place_column < F.col("below")).cast("long")).cast("long")


def mix_report(documents: DataFrame, **parameters) -> DataFrame:
    """One row per document with its size, its source's size and target, and the words taken from it."""
    sized, budgets = plan_mix(documents, **parameters)
    per_source = budgets.withColumnRenamed("source", "s")
    return (sized.join(per_source, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * repeats_of(F.col("place"))).alias("taken")))


def mix(documents: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    Keeps all columns of ``documents`` and adds ``mix_copy``, 1 for the first
    copy of a document and 2 and up for its repeats; it replaces a column of that
    name, as an earlier mix leaves behind.
    """
    documents = documents.drop("mix_copy")
    _, budgets = plan_mix(documents, **parameters)
    rows = documents.select(F.struct("*").alias("document"), F.col("source").alias("s"),
                            place(F.col("doc_id"), F.col("text")).alias("place"))
    return (rows.join(budgets, F.col("source").eqNullSafe(F.col("s")))
            .withColumn("copies", repeats_of(F.col("place"))).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .select("document.*", F.col("copy").alias("mix_copy")))
