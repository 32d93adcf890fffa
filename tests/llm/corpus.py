"""Small made-up documents with odd rows, for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `window` string"


def prose(seed, n, vocabulary=2000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark):
    """Null, empty and blank texts, nulls in every column, repeated rows and ids, a long text, clashing column names."""
    texts = [prose(i, 80) for i in range(30)] + [None, "", " \t\n", "one", prose(99, 30_000), "x" * 50_000, "é ß 漢字 \x0b a"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 5, 0.5, "w") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (3, "another text under a known id", None, "s1", None, None, None), (None, texts[4], "en", "s0", 1, 1.0, "w"),
             (None, None, None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
