"""The corpus jobs: each applies one operator to a whole table of a folder.

Every function takes the session and the folder with the Parquet tables
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Tokenizer
files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (chat, decontaminate, licenses, mixing, quality_rules, ranking, secret_scan, simhash, token_alignment,
                           token_counts, url_filter, vector_clusters, warc)
from ordermart.session import work_dir
from ordermart.sinks.files import materialize

#: Address rules of the page selection.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight to 150% of all words."""
    return mixing.mix_report(_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2.0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of the training."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    described = ranking.describe_documents(documents, _table(spark, root, "labels").where(~held_out))
    return ranking.score_quality(described, ranking.train_ranker(described)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and all spans as ``kind:start:end``."""
    documents = _table(spark, root, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train_on_documents(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark."""
    found = decontaminate.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address rules allow each page."""
    return url_filter.filter_urls(_table(spark, root, "pages"), URL_RULES)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives without repeated payloads, and list the records read back."""
    path = work_dir(spark, "warc")
    warc.write_archives(_table(spark, root, "pages"), path, dt.datetime.now(dt.timezone.utc))
    records = materialize(warc.read_archives(spark, path), "warc-records")
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page_id").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", simhash.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def formatted_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations and digest what can be read back from the result."""
    text = F.col("text")
    formatted = chat.format_conversations(conversations, tokenizer_file)
    read = formatted.select("conv_id", F.length("text").cast("long").alias("formatted_chars"), chat.read_turns(text).alias("turns"),
                            F.array_join(chat.read_learned(text, F.col("loss_spans")), "").alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")


def document_tokens(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed the length a model reads at once."""
    counted = token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    aligned = token_alignment.align_tokenizers(_table(spark, root, "documents"), _tokenizer_file("byte_bpe_50k.json"),
                                               _tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every complete vector after three rounds, with the inertia of its cluster and of all."""
    clustered = vector_clusters.cluster_vectors(_table(spark, root, "embeddings"), clusters=16, rounds=3)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
