"""Small documents for the tests, made up here: plain ones and odd ones."""

import random

CLASHING = "digest hash line value node word member count start score group".split()
PARTS = ["the", " The", " fox", "'s", "'ll", " 'tis", "don't", " 12", "3.5", "  ", "\n", "\n\n", "\t", " ", " ", "é", " ñandú",
         " 北京", "😀", " ...", "!?", "<|endoftext|>", "\x1c", "\x85", "'", " '", "ſ", "́", "Ⅷ", "_", " a'b", "\r\n", " "]


def odd_texts(n=60, seed=1):
    """Texts glued from tricky pieces, after the plain odd cases; ``None`` stands for a missing text."""
    rng = random.Random(seed)
    return [None, "", " ", "\n", "a", "word " * 3000, "x" * 5000] + [
        "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def documents(spark, rows, source=False):
    """``doc_id, text`` (and ``source``) with more columns whose names an operator may use itself."""
    schema = "doc_id bigint, text string" + (", source string" if source else "")
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    for name in CLASHING:
        df = df.selectExpr("*", f"'other' AS {name}")
    return df
