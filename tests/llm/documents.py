"""Small document tables built by the tests, odd rows included."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


def table(spark, texts, first_id=0):
    rows = [(first_id + i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_table(spark):
    """Null and empty texts, repeated rows, a null id, a very long text, extra columns with clashing names."""
    long_text = sentence(random.Random(3), 30_000)
    rows = [
        (1, None, "en", "a", 0),
        (2, "", "en", None, 0),
        (3, " \n\t ", None, "b", 4),
        (4, "one two three", "en", "a", 13),
        (4, "one two three", "en", "a", 13),
        (None, "one two three", "en", "a", 13),
        (6, long_text, "en", "b", len(long_text)),
        (7, long_text + " end", "en", "b", len(long_text) + 4),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT)
    for name in ("size", "score", "ids", "part", "set_id", "kept"):
        docs = docs.withColumn(name, docs.doc_id)
    return docs
