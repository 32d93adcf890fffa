"""Keyword sentiment and topics for review comments, as native Column expressions.

This is a deterministic keyword heuristic, not a language model:

* comments that are too short once outer white space is stripped get the
  neutral default (neutral, 0.5, no topics);
* otherwise tokens are maximal runs of Unicode letters, lower-cased; ``p`` and
  ``n`` count tokens found in the positive and negative word lists;
* the label is positive if ``p > n``, negative if ``n > p``, else neutral;
  neutral scores 0.5, the others ``(30 + floor(65 * |p - n| / (p + n + 1))) / 100``,
  which stays within [0.30, 0.95];
* topics are the first three pool words found among the tokens, in pool order.

Everything runs inside the JVM (regexp_extract_all, higher-order filter,
size, slice), so scoring stays in whole-stage code generation. A real model
plugs in through :func:`ordermart.operators.reviews.apply_scorer` instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import text as textfn

# Default sentiment word lists (Portuguese) and topic pool, in pool order.
POSITIVE_WORDS = ("excelente", "bom")
NEGATIVE_WORDS = ("ruim", "péssimo")
TOPIC_POOL = ("entrega", "qualidade", "preço", "atendimento", "embalagem", "produto", "prazo")
MAX_TOPICS = 3

LETTER_RUN = r"\p{L}+"
TOPIC_SEPARATOR = ", "

NEUTRAL_DEFAULT = {"sentiment": "neutral", "score": 0.5, "topics": []}
ERROR_DEFAULT = {"sentiment": "error", "score": 0.0, "topics": []}


@dataclass(frozen=True)
class Lexicon:
    positive: tuple[str, ...] = POSITIVE_WORDS
    negative: tuple[str, ...] = NEGATIVE_WORDS
    topics: tuple[str, ...] = TOPIC_POOL
    max_topics: int = MAX_TOPICS


DEFAULT_LEXICON = Lexicon()


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTER_RUN), 0), lambda t: F.lower(t))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def lexicon_struct(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """``struct<sentiment, score, topics>`` for a comment, all in native expressions.

    The comment is split into words once.
    """
    pool = F.array(*[F.lit(w) for w in lexicon.topics])

    def counts(words):
        return F.struct(F.size(F.filter(words, lambda t: t.isin(list(lexicon.positive)))).alias("p"),
                        F.size(F.filter(words, lambda t: t.isin(list(lexicon.negative)))).alias("n"),
                        F.slice(F.filter(pool, lambda w: F.array_contains(words, w)), 1, lexicon.max_topics).alias("found"),
                        textfn.is_short(text).alias("short"))

    def judged(c):
        p, n = c["p"], c["n"]
        neutral = c["short"] | (p == n)
        polar = (F.lit(30) + F.floor(F.lit(65) * F.abs(p - n) / (p + n + F.lit(1)))) / F.lit(100.0)
        return F.struct(F.when(neutral, "neutral").when(p > n, "positive").otherwise("negative").alias("sentiment"),
                        F.when(neutral, F.lit(0.5)).otherwise(polar).cast("double").alias("score"),
                        F.when(c["short"], F.array().cast("array<string>")).otherwise(c["found"]).alias("topics"))

    return _let(_let(tokens(text), counts), judged)


def flatten_sentiment(result: Column) -> list[Column]:
    """``ai_sentiment, ai_sentiment_score, ai_topics`` from a sentiment struct.

    Topics are joined with ``', '``; null elements are skipped, an empty list
    gives empty text and a null list gives null.
    """
    return [
        result.getField("sentiment").alias("ai_sentiment"),
        result.getField("score").cast("double").alias("ai_sentiment_score"),
        F.array_join(result.getField("topics"), TOPIC_SEPARATOR).alias("ai_topics"),
    ]


def truncate_two_decimals(score: Column) -> Column:
    """Cut a non-negative score to two decimals (not rounded), in binary floating
    point: 0.579 becomes 0.57 and 0.57 itself becomes 0.56."""
    return F.floor(score * F.lit(100)) / F.lit(100.0)


def encode_json(result: Column) -> Column:
    """One JSON object text with keys sentiment, score and topics."""
    return F.to_json(result)


def parse_json(reply: Column) -> Column:
    """JSON text -> sentiment struct; malformed text or mistyped fields give nulls."""
    return F.from_json(reply, schemas.SENTIMENT)


# --- Python form of the same heuristic, for scorers that run in Python workers.

_WHITE_SPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def lexicon_score(comment: str | None, lexicon: Lexicon = DEFAULT_LEXICON) -> dict:
    """The keyword heuristic on one text, returning a plain dict."""
    import regex

    if comment is None or len(comment.strip(_WHITE_SPACE)) < textfn.SHORT_TEXT_LIMIT:
        return dict(NEUTRAL_DEFAULT)
    toks = [t.lower() for t in regex.findall(LETTER_RUN, comment)]
    p = sum(1 for t in toks if t in lexicon.positive)
    n = sum(1 for t in toks if t in lexicon.negative)
    if p > n:
        label = "positive"
    elif n > p:
        label = "negative"
    else:
        label = "neutral"
    score = 0.5 if label == "neutral" else (30 + (65 * abs(p - n)) // (p + n + 1)) / 100
    present = set(toks)
    topics = [w for w in lexicon.topics if w in present][: lexicon.max_topics]
    return {"sentiment": label, "score": score, "topics": topics}


def lexicon_json_scorer(comment: str | None) -> str:
    """A text -> JSON scorer built on the keyword heuristic (a stand-in for a model)."""
    return json.dumps(lexicon_score(comment), ensure_ascii=False)
