import json

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from ordermart import schemas
from ordermart.functions import sentiment as sent
from ordermart.functions import text as textfn
from ordermart.jobs import reviews as jobs
from ordermart.operators import reviews as ops

CASES = ["usable_review_split", "review_lexicon_scoring", "reviews_fact_build", "reviews_capped_scoring",
         "reviews_capped_keep_overflow", "short_text_default", "review_prompt_build",
         "pluggable_scorer_batch", "sentiment_score_agreement", "topic_frequency", "review_response_time"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


def _reviews(spark, comments):
    rows = [(f"r{i:04d}", f"o{i:04d}", 5, None, c, "2018-01-01 00:00:00", None)
            for i, c in enumerate(comments)]
    return spark.createDataFrame(rows, schemas.ORDER_REVIEWS)


def test_examples_of_the_keyword_heuristic(spark):
    df = _reviews(spark, ["produto excelente, entrega no prazo.", "embalagem ruim, atendimento péssimo.",
                          "ok" + "\t" * 25, "a" * 20, "b" * 21])
    got = {r.review_comment_message: (r.ai_sentiment, r.ai_sentiment_score, r.ai_topics)
           for r in ops.review_fact(df).collect()}
    assert got["produto excelente, entrega no prazo."] == ("positive", 0.62, "entrega, produto, prazo")
    assert got["embalagem ruim, atendimento péssimo."] == ("negative", 0.73, "atendimento, embalagem")
    assert got["ok" + "\t" * 25] == ("neutral", 0.5, "")
    assert got["b" * 21] == ("neutral", 0.5, "")
    assert got[None] == (None, None, None)  # the 20-letter comment is not usable


def test_python_heuristic_equals_native(spark, odd):
    reviews = spark.read.parquet(f"{odd}/order_reviews.parquet")
    native = {(r.review_id, r.order_id, r.review_comment_message): (r.ai_sentiment, r.ai_sentiment_score, r.ai_topics)
              for r in ops.lexicon_scores(reviews).collect()}
    for (_rid, _oid, text), want in native.items():
        s = sent.lexicon_score(text)
        assert (s["sentiment"], s["score"], ", ".join(s["topics"])) == want, text


def test_cap_variants(spark):
    comments = [f"comentario numero {i:04d} sobre a entrega" for i in range(205)] + [None, None, None]
    df = _reviews(spark, comments)
    assert ops.review_fact(df).count() == 208
    dropped = ops.capped_review_fact(df, cap=200, overflow="drop")
    assert dropped.count() == 203 and dropped.where("ai_sentiment is not null").count() == 200
    kept = ops.capped_review_fact(df, cap=200, overflow="keep")
    assert kept.count() == 208
    scored_ids = sorted(r.review_id for r in kept.where("ai_sentiment is not null").collect())
    assert scored_ids == [f"r{i:04d}" for i in range(200)]


def test_keep_overflow_splits_identical_copies_at_the_boundary(spark):
    row = ("r1", "o1", 4, None, "um comentario bem longo sobre a entrega", "2018-01-01", None)
    other = ("r0", "o0", 4, None, "outro comentario bem longo sobre o prazo", "2018-01-01", None)
    df = spark.createDataFrame([other] + [row] * 7, schemas.ORDER_REVIEWS)
    kept = ops.capped_review_fact(df, cap=3, overflow="keep")
    assert kept.count() == 8
    assert kept.where("ai_sentiment is not null").count() == 3
    assert kept.where("review_id = 'r1' and ai_sentiment is null").count() == 5


def test_no_usable_comment_gives_all_null_rows(spark):
    df = _reviews(spark, [None, "curto", "   muito   curto   "])
    fact = ops.review_fact(df)
    assert fact.columns == list(ops.FACT_COLUMNS)
    assert fact.where("review_comment_message is null and ai_sentiment is null").count() == 3


def test_usable_and_unusable_partition_the_input(spark, odd):
    reviews = spark.read.parquet(f"{odd}/order_reviews.parquet")
    n = reviews.count()
    assert ops.usable_reviews(reviews).count() + ops.unusable_reviews(reviews).count() == n


def test_score_truncation_is_floor(spark):
    df = spark.createDataFrame([(0.579,), (0.57,)], "x double")
    got = [r.y for r in df.select(sent.truncate_two_decimals(F.col("x")).alias("y")).collect()]
    assert got == [0.57, 0.56]


def test_reply_extraction_and_parsing(spark):
    df = spark.createDataFrame([("a", "o", 'x {"a":1} y'), ("b", "o", '{"a":{"b":1}}'), ("c", "o", "plain"),
                                ("d", "o", 'ok {"sentiment": "positive", "score": "high", "topics": ["prazo", null]}')],
                               "review_id string, order_id string, reply string")
    got = {r.review_id: (r.extracted, r.ai_sentiment, r.ai_sentiment_score, r.ai_topics)
           for r in ops.parse_replies(df).collect()}
    assert got["a"][0] == '{"a":1}'
    assert got["b"][0] == '{"b":1}'
    assert got["c"] == ("plain", None, None, None)
    assert got["d"][1] is None or got["d"][2] is None


@pytest.mark.parametrize("concurrency", [1, 4])
def test_failing_scorer_rows_become_error_rows(spark, concurrency):
    def scorer(text):
        # made-up scorer for the test: fails on one word, answers garbage on another
        if "falha" in text:
            raise RuntimeError("model unavailable")
        if "lixo" in text:
            return "not json"
        return json.dumps({"sentiment": "positive", "score": 0.9, "topics": ["prazo", None]})

    df = _reviews(spark, ["este comentario causa falha no modelo", "este comentario devolve lixo do modelo",
                          "este comentario funciona muito bem"])
    got = {r.review_comment_message: (r.ai_sentiment, r.ai_sentiment_score, r.ai_topics)
           for r in ops.apply_scorer(df, scorer, concurrency=concurrency).collect()}
    assert got["este comentario causa falha no modelo"] == ("error", 0.0, "")
    assert got["este comentario devolve lixo do modelo"] == (None, None, None)
    assert got["este comentario funciona muito bem"] == ("positive", 0.9, "prazo")


def test_sample_is_repeatable_and_within_bounds(spark, sf01):
    a = jobs.sampled_review_scoring(spark, sf01)
    b = jobs.sampled_review_scoring(spark, sf01)
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b
    usable = ops.usable_reviews(spark.read.parquet(f"{sf01}/order_reviews.parquet")).count()
    assert abs(len(rows_a) - 0.1 * usable) <= 3 * (0.09 * usable) ** 0.5 + 1


def test_sentiment_json_round_trip(spark, sf01):
    df = jobs.sentiment_json_encode(spark, sf01)
    scored = jobs.review_lexicon_scoring(spark, sf01)
    enc = {(r.review_id, r.order_id): json.loads(r.sentiment_json) for r in df.collect()}
    for r in scored.collect():
        obj = enc[(r.review_id, r.order_id)]
        assert (obj["sentiment"], obj["score"], ", ".join(obj["topics"])) == (
            r.ai_sentiment, r.ai_sentiment_score, r.ai_topics)


def test_white_space_strip_matches_python(spark):
    texts = ["  ok  ", "\x1c abc \x1f", "\t\r\n x 　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(textfn.stripped_length("t").alias("n")).collect()]
    assert got == [len(t.strip()) for t in texts]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_sentiment_model_accuracy_on_held_out_rows(spark, data_root, sf):
    out = jobs.review_sentiment_model(spark, f"{data_root}/{sf}").collect()
    assert out, "no held-out rows"
    assert all(r.review_id[-1] in "0123" for r in out)
    assert all(0.0 <= r.probability <= 1.0 for r in out)
    accuracy = sum(r.label == r.predicted for r in out) / len(out)
    assert accuracy >= 0.85, accuracy


def test_replies_that_are_no_storable_text_give_null_scores(spark):
    replies = {"dict": {"sentiment": "positive"}, "number": 5, "none": None, "surrogate": '{"sentiment": "\ud800"}', "bytes": b"{}",
               "good": '{"sentiment": "positive", "score": 1, "topics": []}'}
    comments = [(name, name, 5, f"{name} is a made-up comment of some length") for name in replies]
    table = spark.createDataFrame(comments, "review_id string, order_id string, review_score int, review_comment_message string")
    for scored in (ops.review_fact(table, scorer=lambda c: replies[c.split()[0]]), ops.apply_scorer(table, lambda c: replies[c.split()[0]])):
        assert {r["review_id"]: r["ai_sentiment"] for r in scored.collect()} == dict.fromkeys(replies) | {"good": "positive"}
