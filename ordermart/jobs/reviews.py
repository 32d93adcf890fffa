"""Review jobs: the review fact, scoring variants and review analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import sentiment as sent
from ordermart.functions import times
from ordermart.jobs.orders import PARSE_TIME_SQL
from ordermart.operators import reviews as ops
from ordermart.session import work_dir
from ordermart.sinks import files
from ordermart.sources.tables import read_raw

SCORING_CAP = 200
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "reviews")


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    files.overwrite_parquet(df, path)
    return files.read_parquet(spark, path, schemas.FACT_REVIEWS)


def usable_review_split(spark: SparkSession, root: str) -> DataFrame:
    """Every review row with its trimmed comment length and usable flag."""
    return ops.usable_split(_reviews(spark, root))


def review_lexicon_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Usable review rows scored by the keyword sentiment heuristic."""
    return ops.lexicon_scores(_reviews(spark, root))


def reviews_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Every review row scored or nulled, stored and read back (nothing capped)."""
    return _store(spark, ops.review_fact(_reviews(spark, root)), "fact_reviews")


def reviews_capped_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Only the first 200 usable rows scored; later usable rows left out."""
    fact = ops.capped_review_fact(_reviews(spark, root), cap=SCORING_CAP, overflow="drop")
    return _store(spark, fact, "fact_reviews_capped")


def reviews_capped_keep_overflow(spark: SparkSession, root: str) -> DataFrame:
    """The first 200 usable rows scored; later usable rows kept unscored."""
    fact = ops.capped_review_fact(_reviews(spark, root), cap=SCORING_CAP, overflow="keep")
    return _store(spark, fact, "fact_reviews_keep")


def short_text_default(spark: SparkSession, root: str) -> DataFrame:
    """Usable comments too short once all outer white space is stripped."""
    return ops.short_text_flags(_reviews(spark, root))


def review_prompt_build(spark: SparkSession, root: str) -> DataFrame:
    """The language-model prompt for each usable comment (first 500 characters)."""
    return ops.prompts(_reviews(spark, root))


def pluggable_scorer_batch(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows scored by a Python JSON scorer (here the keyword heuristic in Python)."""
    return ops.apply_scorer(_reviews(spark, root), sent.lexicon_json_scorer)


def sentiment_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """The heuristic result of each usable review as one JSON text."""
    return ops.sentiment_json(_reviews(spark, root))


def sampled_review_scoring(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 10% Bernoulli sample of usable reviews, scored, for a cheap quality read."""
    return ops.sampled_lexicon_scores(_reviews(spark, root), SAMPLE_FRACTION, SAMPLE_SEED)


def sentiment_score_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Keyword label against star rating: counts, mean score and share within each rating."""
    scored = ops.lexicon_scores(_reviews(spark, root))
    cells = scored.groupBy("review_score", "ai_sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("ai_sentiment_score").alias("avg_sentiment_score"))
    # One row per (rating, label): at most a few dozen rows, so a window over them is cheap.
    per_score = Window.partitionBy("review_score")
    return cells.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_score))


def topic_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows listing each topic word and their mean star rating."""
    usable = ops.usable_reviews(_reviews(spark, root))
    topics = sent.lexicon_struct(F.col(ops.COMMENT)).getField("topics")
    exploded = usable.select("review_score", F.explode(topics).alias("topic"))
    return exploded.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.avg("review_score").alias("avg_review_score"))


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours from review creation to the answer, summarized per star rating."""
    r = _reviews(spark, root)
    created = times.parse_local_time("review_creation_date")
    answered = times.parse_local_time("review_answer_timestamp")
    hours = F.timestamp_diff("MICROSECOND", created, answered) / F.lit(3.6e9)
    timed = (r.select("review_score", hours.alias("hours"))
             .where(F.col("hours").isNotNull()))
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
        F.count_if(F.col("hours") < 0).alias("negative_rows"))


# Reference SQL (DuckDB) for the review jobs.

USABLE_SQL = ("review_comment_message IS NOT NULL AND "
              "length(trim(review_comment_message, ' ')) > 20")
_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
STRIPPED_LENGTH_SQL = f"length(regexp_replace(review_comment_message, '^{_WS}+|{_WS}+$', '', 'g'))"

LEXICON_CTE = f"""
usable AS (SELECT * FROM order_reviews WHERE {USABLE_SQL}),
tok AS (
  SELECT *, list_transform(regexp_extract_all(review_comment_message, '\\p{{L}}+'), lambda x: lower(x)) AS toks,
         {STRIPPED_LENGTH_SQL} < 20 AS short
  FROM usable),
counted AS (
  SELECT *, len(list_filter(toks, lambda x: x IN ('excelente', 'bom'))) AS p,
            len(list_filter(toks, lambda x: x IN ('ruim', 'péssimo'))) AS n
  FROM tok),
labelled AS (
  SELECT *, CASE WHEN short THEN 'neutral' WHEN p > n THEN 'positive'
                 WHEN n > p THEN 'negative' ELSE 'neutral' END AS ai_sentiment
  FROM counted),
scored AS (
  SELECT review_id, order_id, review_score, review_comment_message, ai_sentiment,
    CASE WHEN ai_sentiment = 'neutral' THEN 0.5
         ELSE (30 + floor(65 * abs(p - n) / (p + n + 1))) / 100.0 END::DOUBLE AS ai_sentiment_score,
    CASE WHEN short THEN [] ELSE list_filter(
      ['entrega', 'qualidade', 'preço', 'atendimento', 'embalagem', 'produto', 'prazo'],
      lambda w: list_contains(toks, w))[1:3] END AS topic_list
  FROM labelled)"""

REVIEW_LEXICON_SCORING_SQL = ("WITH" + LEXICON_CTE +
                              " SELECT * EXCLUDE (topic_list), array_to_string(topic_list, ', ') AS ai_topics"
                              " FROM scored")

USABLE_REVIEW_SPLIT_SQL = f"""
SELECT review_id, order_id, CAST(length(trim(review_comment_message, ' ')) AS INTEGER) AS trimmed_length,
       coalesce({USABLE_SQL}, false) AS usable
FROM order_reviews"""

UNSCORED_SQL = f"""
SELECT review_id, order_id, review_score, NULL::VARCHAR AS review_comment_message,
       NULL::VARCHAR AS ai_sentiment, NULL::DOUBLE AS ai_sentiment_score, NULL::VARCHAR AS ai_topics
FROM order_reviews WHERE NOT coalesce({USABLE_SQL}, false)"""

REVIEWS_FACT_BUILD_SQL = REVIEW_LEXICON_SCORING_SQL + " UNION ALL " + UNSCORED_SQL

_CAP_ORDER = ("review_id NULLS LAST, order_id NULLS LAST, review_score NULLS LAST, "
              "review_comment_title NULLS LAST, review_comment_message NULLS LAST, "
              "review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST")

_RANKED_CTE = LEXICON_CTE.replace(
    "usable AS (SELECT * FROM order_reviews WHERE",
    f"usable AS (SELECT *, row_number() OVER (ORDER BY {_CAP_ORDER}) AS rk FROM order_reviews WHERE"
).replace("SELECT review_id, order_id, review_score, review_comment_message, ai_sentiment,",
          "SELECT rk, review_id, order_id, review_score, review_comment_message, ai_sentiment,")

REVIEWS_CAPPED_SCORING_SQL = ("WITH" + _RANKED_CTE + """
SELECT review_id, order_id, review_score, review_comment_message, ai_sentiment, ai_sentiment_score,
       array_to_string(topic_list, ', ') AS ai_topics FROM scored WHERE rk <= 200
UNION ALL """ + UNSCORED_SQL)

REVIEWS_CAPPED_KEEP_OVERFLOW_SQL = ("WITH" + _RANKED_CTE + """
SELECT review_id, order_id, review_score, review_comment_message,
       CASE WHEN rk <= 200 THEN ai_sentiment END AS ai_sentiment,
       CASE WHEN rk <= 200 THEN ai_sentiment_score END AS ai_sentiment_score,
       CASE WHEN rk <= 200 THEN array_to_string(topic_list, ', ') END AS ai_topics FROM scored
UNION ALL """ + UNSCORED_SQL)

SHORT_TEXT_DEFAULT_SQL = f"""
SELECT review_id, order_id, CAST({STRIPPED_LENGTH_SQL} AS INTEGER) AS stripped_length,
       {STRIPPED_LENGTH_SQL} < 20 AS is_short
FROM order_reviews WHERE {USABLE_SQL}"""

REVIEW_PROMPT_BUILD_SQL = (
    "SELECT review_id, order_id, $head$" + ops.PROMPT_HEAD + "$head$ || "
    "substring(review_comment_message, 1, 500) || $tail$" + ops.PROMPT_TAIL + "$tail$ AS prompt "
    f"FROM order_reviews WHERE {USABLE_SQL}")

PLUGGABLE_SCORER_BATCH_SQL = REVIEW_LEXICON_SCORING_SQL

SENTIMENT_SCORE_AGREEMENT_SQL = ("WITH" + LEXICON_CTE + """,
cells AS (SELECT review_score, ai_sentiment, count(*) AS reviews,
                 avg(ai_sentiment_score) AS avg_sentiment_score
          FROM scored GROUP BY review_score, ai_sentiment)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY review_score) AS share FROM cells""")

TOPIC_FREQUENCY_SQL = ("WITH" + LEXICON_CTE + """,
ex AS (SELECT review_score, unnest(topic_list) AS topic FROM scored)
SELECT topic, count(*) AS reviews, avg(review_score) AS avg_review_score FROM ex GROUP BY topic""")

_P = PARSE_TIME_SQL

REVIEW_RESPONSE_TIME_SQL = f"""
WITH t AS (
  SELECT review_score,
         epoch_us({_P.format(c='review_answer_timestamp')}) - epoch_us({_P.format(c='review_creation_date')}) AS us
  FROM order_reviews),
h AS (SELECT review_score, us / 3.6e9 AS hours FROM t WHERE us IS NOT NULL)
SELECT review_score, count(*) AS reviews, avg(hours) AS avg_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours < 0) AS negative_rows
FROM h GROUP BY review_score"""


def review_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Classifier learned from star ratings, labelling held-out usable reviews."""
    from ordermart.operators import learning
    return learning.review_sentiment_model(_reviews(spark, root))
