"""Count the tokens of texts without encoding the texts.

Most words of a text are vocabulary strings that encode alone as one token.
Which strings do is proven once, before the job starts; a pre-token among them
counts as one, and only the others are merged. This needs a tokenizer whose
tokens hold no white space, so that the words of a text can be counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Counts of so many words of up to so many bytes are remembered in a task.
REMEMBERED_WORDS, REMEMBERED_BYTES = 500_000, 64


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    joined, apart = (sum((tokenizer.encode(t, add_special_tokens=False).ids for t in texts), [])
                     for texts in (("a \tb\n",), ("a", "b")))
    if joined != apart:
        raise ValueError("the tokens of this tokenizer hold white space, so words cannot be counted apart")
    return tokenizer


def pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    """The strings that the tokenizer merges apart from each other, in the form of its vocabulary."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pre-tokens that are one token, proven by merging each string of the vocabulary."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = {entry.removesuffix(suffix) for entry in tokenizer.get_vocab(with_added_tokens=False)}
    return frozenset(s for s in strings if s and len(tokenizer.model.tokenize(s)) == 1)


class WordSizes(dict):
    """Number of tokens of each word (bytes without ASCII white space), found when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.tokenizer, self.whole = tokenizer, whole
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if any(token in text for token in self.added):
            size = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            size = sum(1 if part in self.whole else len(self.tokenizer.model.tokenize(part))
                       for part in pre_tokens(self.tokenizer, text))
        if len(word) <= REMEMBERED_BYTES and len(self) < REMEMBERED_WORDS:
            self[word] = size
        return size


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document; null and empty texts have none.

    ``tokenizer_file`` is the JSON file of a tokenizer that drops white space,
    read here and sent to the executors; others raise ``ValueError``. Counts are
    those of encoding the whole text without begin and end tokens. The strings of special
    tokens inside a text count as these tokens.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(load_tokenizer(definition))))

    @F.arrow_udf("long")
    def sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, whole = shared.value
        words = WordSizes(load_tokenizer(definition), whole)
        for texts in batches:
            yield pa.array([sum(map(words.__getitem__, (text.as_py() or b"").split())) for text in texts], pa.int64())

    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                            sizes(text.cast("binary")).alias("n_tokens"))
