"""Review fact: usable-comment split, sentiment scoring, caps and pluggable scorers.

A comment is *usable* when it is not null and longer than 20 characters after
trimming outer U+0020 spaces. Usable rows keep their comment and get a
sentiment, a score and topics; the rest get a null comment and null scores.
The default scorer is the native keyword heuristic of
:mod:`ordermart.functions.sentiment`; any Python ``text -> JSON`` scorer (a
hosted model client, say) plugs in through :func:`apply_scorer`, which runs it
over Arrow batches and turns its failures into ``error`` rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermart import schemas
from ordermart.functions import sentiment as sent
from ordermart.functions import text as textfn
from ordermart.session import ship_package
from ordermart.sinks import files

COMMENT = "review_comment_message"
KEY_COLUMNS = ("review_id", "order_id", "review_score")
FACT_COLUMNS = ("review_id", "order_id", "review_score", COMMENT,
                "ai_sentiment", "ai_sentiment_score", "ai_topics")

# Default prompt around a comment for a hosted language model, asking for the
# fields that the reply parser reads.
PROMPT_HEAD = ("A buyer left the comment below, in Portuguese, about an order from an online shop.\n"
               "Decide whether the buyer is satisfied and which parts of the purchase they mention.\n"
               "<comment>\n")
PROMPT_TAIL = ("\n</comment>\n"
               "Output one JSON object and no other text. Its keys: sentiment (positive, negative or neutral), "
               "score (how sure you are, from 0 to 1) and topics (a list of short Portuguese nouns).")
PROMPT_MAX_CHARS = 500


def usable_split(reviews: DataFrame) -> DataFrame:
    """Every review row with its trimmed comment length and usable flag."""
    return reviews.select("review_id", "order_id",
                          textfn.trimmed_length(COMMENT).alias("trimmed_length"),
                          textfn.is_usable(COMMENT).alias("usable"))


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Rows whose comment is usable (not null, over 20 characters after trimming spaces)."""
    return reviews.where(textfn.is_usable(COMMENT))


def unusable_reviews(reviews: DataFrame) -> DataFrame:
    """The exact complement of :func:`usable_reviews` (null comments included)."""
    return reviews.where(~textfn.is_usable(COMMENT))


def short_text_flags(reviews: DataFrame) -> DataFrame:
    """Usable rows with their length after stripping all outer white space and
    whether that is too short to score (such rows get the neutral default)."""
    return usable_reviews(reviews).select(
        "review_id", "order_id",
        textfn.stripped_length(COMMENT).alias("stripped_length"),
        textfn.is_short(COMMENT).alias("is_short"))


def _null_scores() -> list[Column]:
    return [F.lit(None).cast("string").alias("ai_sentiment"),
            F.lit(None).cast("double").alias("ai_sentiment_score"),
            F.lit(None).cast("string").alias("ai_topics")]


def _scored(reviews: DataFrame, result: Column, within: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns of rows scored into the sentiment struct ``result``.

    The generator computes the struct once per row; its three fields would
    otherwise each carry the whole scoring expression.
    """
    once = F.inline(F.array(F.struct(result.alias("_result"))))
    return reviews.select(*within, *KEY_COLUMNS, COMMENT, once).select(
        *within, *KEY_COLUMNS, COMMENT, *sent.flatten_sentiment(F.col("_result")))


def lexicon_scores(reviews: DataFrame, lexicon: sent.Lexicon = sent.DEFAULT_LEXICON) -> DataFrame:
    """Usable rows scored by the native keyword heuristic (copies included)."""
    return _scored(usable_reviews(reviews), sent.lexicon_struct(F.col(COMMENT), lexicon))


def review_fact(reviews: DataFrame, lexicon: sent.Lexicon = sent.DEFAULT_LEXICON,
                scorer: Callable[[str], str] | None = None, concurrency: int = 1, within: tuple[str, ...] = ()) -> DataFrame:
    """Every review row: usable comments scored, the rest with null comment and scores.

    With ``scorer`` (see :func:`scorer_column`) the usable comments go to it
    instead of the keyword heuristic. One scan and one projection, no union.
    Columns named in ``within``, such as a snapshot's id, are kept.
    """
    usable_only = reviews.select(*within, *KEY_COLUMNS, F.when(textfn.is_usable(COMMENT), F.col(COMMENT)).alias(COMMENT))
    if scorer is None:
        return _scored(usable_only, F.when(F.col(COMMENT).isNotNull(), sent.lexicon_struct(F.col(COMMENT), lexicon)), within)
    ship_package(reviews.sparkSession)
    replied = usable_only.withColumn("_reply", scorer_column(scorer, F.col(COMMENT), concurrency))
    return replied.select(*within, *KEY_COLUMNS, COMMENT, *sent.flatten_sentiment(sent.parse_json(F.col("_reply"))))


def rescore_changed(reviews: DataFrame, stored: DataFrame, **scoring) -> DataFrame:
    """The review fact of ``reviews``, in which comments keep the scores they have in the fact ``stored``.

    Only comments that are new, changed, never scored or failed before go to the
    scorer; ``scoring`` is passed on to :func:`review_fact`.
    """
    known = (stored.where("ai_sentiment <> 'error'").groupBy("review_id", "order_id", COMMENT)
             .agg(F.min(F.struct(*FACT_COLUMNS[4:])).alias("known")))
    usable_only = reviews.select(*KEY_COLUMNS, F.when(textfn.is_usable(COMMENT), F.col(COMMENT)).alias(COMMENT))
    # Stored once, so that the join runs once for both kinds of rows.
    matched = files.materialize(usable_only.join(known, ["review_id", "order_id", COMMENT], "left"), "known_scores")
    kept = matched.where("known IS NOT NULL").select(*KEY_COLUMNS, COMMENT, "known.*")
    return kept.unionByName(review_fact(matched.where("known IS NULL"), **scoring))


def update_review_fact(reviews: DataFrame, path: str, **scoring) -> None:
    """Bring the review fact stored at ``path`` up to date (see :func:`rescore_changed`).

    An update that was stopped while replacing the fact is finished first, so no
    stored score is lost.
    """
    spark = reviews.sparkSession
    files.finish_table_replacement(spark, path, schemas.FACT_REVIEWS)
    stored = files.read_parquet(spark, path, schemas.FACT_REVIEWS)
    files.replace_table(rescore_changed(reviews, stored, **scoring).select(*FACT_COLUMNS), path)


def unscored_fact_rows(reviews: DataFrame) -> DataFrame:
    """Unusable rows in fact form: null comment and null scores."""
    return unusable_reviews(reviews).select(*[F.col(c) for c in KEY_COLUMNS],
                                            F.lit(None).cast("string").alias(COMMENT), *_null_scores())


def cap_order_key(df: DataFrame) -> Column:
    """Total order used to pick which usable rows a scoring cap keeps:
    review_id, order_id, then the remaining columns, ascending, nulls last."""
    first = ["review_id", "order_id"]
    cols = first + [c for c in df.columns if c not in first]
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def capped_review_fact(reviews: DataFrame, cap: int = 200, overflow: str = "drop",
                       lexicon: sent.Lexicon = sent.DEFAULT_LEXICON) -> DataFrame:
    """Review fact where only the first ``cap`` usable rows (by :func:`cap_order_key`)
    are scored.

    ``overflow="drop"`` leaves later usable rows out entirely; ``"keep"`` keeps
    them with their comment and null scores. The first ``cap`` rows are found
    with a per-partition top-k merged on the driver side of the plan
    (``TakeOrderedAndProject``), which never holds more than ``cap`` rows.

    For ``keep``, rows are split at the boundary key of the top ``cap``: keys
    before it are all scored, keys after it all unscored, and copies equal to
    the boundary key are split by count -- the scored copies come from the
    top-k itself and the remaining copies are regenerated with a distributed
    ``range``, so a huge group of identical copies is never gathered into one
    task.
    """
    if overflow not in ("drop", "keep"):
        raise ValueError("overflow must be 'drop' or 'keep'")
    usable = usable_reviews(reviews)
    keyed = usable.withColumn("_key", cap_order_key(usable))
    first = files.materialize(keyed.orderBy("_key").limit(cap), "capped_reviews")
    top = first.drop("_key")
    scored = _scored(top, sent.lexicon_struct(F.col(COMMENT), lexicon))
    parts = [unscored_fact_rows(reviews), scored]
    if overflow == "keep":
        spark = reviews.sparkSession
        boundary = first.agg(F.max("_key")).scalar()
        at_boundary = F.col("_key") == boundary
        later = keyed.where(F.col("_key") > boundary).drop("_key")
        parts.append(later.select(*[F.col(c) for c in KEY_COLUMNS], F.col(COMMENT), *_null_scores()))
        in_top = first.where(at_boundary).count()
        equal = keyed.where(at_boundary).drop("_key")
        remainder = equal.count() - in_top
        if remainder > 0:
            row = equal.first()
            copies = spark.range(remainder).select(
                *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in usable.schema.fields])
            parts.append(copies.select(*[F.col(c) for c in KEY_COLUMNS], F.col(COMMENT), *_null_scores()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sampled_lexicon_scores(reviews: DataFrame, fraction: float = 0.1, seed: int = 17,
                           lexicon: sent.Lexicon = sent.DEFAULT_LEXICON) -> DataFrame:
    """A Bernoulli sample of usable rows (each kept independently with probability
    ``fraction``; same seed and input layout, same sample), scored by the heuristic.
    Sampling happens before scoring so only the sample is scored."""
    sample = usable_reviews(reviews).sample(withReplacement=False, fraction=fraction, seed=seed)
    return _scored(sample, sent.lexicon_struct(F.col(COMMENT), lexicon))


# --- caller-supplied scorers -------------------------------------------------

ERROR_JSON = json.dumps(sent.ERROR_DEFAULT)
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def scorer_column(scorer: Callable[[str | None], str], text: Column, concurrency: int = 1) -> Column:
    """Run a Python ``text -> JSON text`` scorer over Arrow batches.

    A row whose call raises gets the error reply (error, 0.0, no topics), and a
    reply that is no text, or text that UTF-8 cannot hold, counts as null, so one
    bad row cannot fail the job; null text gives a null reply without a call.
    The function counts as not deterministic, so that Spark calls it once per
    row even if the answer is filtered on. Spark may retry a task, so the scorer may be
    called twice for a row; it must be safe to repeat. With ``concurrency`` > 1
    each task keeps that many calls in flight (for scorers that wait on a
    remote model), answers staying in row order.
    """
    def call(value):
        if value is None:
            return None
        try:
            reply = scorer(value)
        except Exception:
            return ERROR_JSON
        return reply if isinstance(reply, str) and not LONE_SURROGATE.search(reply) else None

    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if concurrency <= 1:
            for texts in batches:
                yield pd.Series([call(v) for v in texts.tolist()], dtype=object)
            return
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for texts in batches:
                yield pd.Series(list(pool.map(call, texts.tolist())), dtype=object)

    return F.pandas_udf(score_batches, StringType()).asNondeterministic()(text)


def apply_scorer(reviews: DataFrame, scorer: Callable[[str | None], str],
                 truncate_scores: bool = False, concurrency: int = 1) -> DataFrame:
    """Usable rows scored by a caller-supplied JSON scorer, answer parsed and flattened.

    Malformed replies give null fields; failures give error rows. With
    ``truncate_scores`` a model's free-form score is cut to two decimals;
    ``concurrency`` keeps several scorer calls in flight per task.
    """
    ship_package(reviews.sparkSession)
    usable = usable_reviews(reviews).select(*KEY_COLUMNS, COMMENT)
    replied = usable.withColumn("_reply", scorer_column(scorer, F.col(COMMENT), concurrency))
    out = replied.select(*KEY_COLUMNS, COMMENT, *sent.flatten_sentiment(sent.parse_json(F.col("_reply"))))
    if truncate_scores:
        out = out.withColumn("ai_sentiment_score", sent.truncate_two_decimals(F.col("ai_sentiment_score")))
    return out


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Free-text model replies -> the first flat JSON object in them, parsed and flattened."""
    extracted = textfn.first_flat_json_object(F.col(reply_col))
    with_obj = replies.withColumn("extracted", extracted)
    parsed = sent.parse_json(F.col("extracted"))
    return with_obj.select("review_id", "order_id", "extracted", *sent.flatten_sentiment(parsed))


def prompts(reviews: DataFrame, head: str = PROMPT_HEAD, tail: str = PROMPT_TAIL,
            max_chars: int = PROMPT_MAX_CHARS) -> DataFrame:
    """Usable rows with the prompt a language-model scorer would receive."""
    return usable_reviews(reviews).select(
        "review_id", "order_id", textfn.build_prompt(F.col(COMMENT), head, tail, max_chars).alias("prompt"))


def sentiment_json(reviews: DataFrame, lexicon: sent.Lexicon = sent.DEFAULT_LEXICON) -> DataFrame:
    """Usable rows with their heuristic result encoded as one JSON text."""
    return usable_reviews(reviews).select(
        "review_id", "order_id",
        sent.encode_json(sent.lexicon_struct(F.col(COMMENT), lexicon)).alias("sentiment_json"))
