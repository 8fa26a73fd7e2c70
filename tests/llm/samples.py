"""Documents made up for the tests, with the odd rows that every operator must take."""

import random

SYLLABLES = {"en": ["th", "er", "on", "an", "re", "he", "in", "ed"], "fr": ["eau", "oi", "ré", "que", "le", "ou", "ai", "è"]}


def prose(seed, words=60, lang="en"):
    rng = random.Random(seed)
    out = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


ODD_TEXTS = [None, "", " \n\t", "?!", "a", "É", "\n\n\n", "x" * 20_000, "日本語 текст 😀", "word " * 5_000]


def documents(spark, texts, first_id=1):
    """``documents`` rows, with columns whose names operators use themselves."""
    rows = [(i, t, "en", None, 0.5, [1], "x") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, spans array<int>, value string")


def odd_documents(spark):
    """Odd texts, repeated rows, a row of nulls, and enough prose to learn from."""
    docs = documents(spark, ODD_TEXTS + [prose(i) for i in range(20)])
    nulls = spark.createDataFrame([(None,) * 7], docs.schema)
    return docs.union(docs.filter("doc_id in (2, 8, 15)")).union(nulls)
