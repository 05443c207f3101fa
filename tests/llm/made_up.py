"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3)))


def text(rng: random.Random, n: int, line: int = 12) -> str:
    words = [word(rng) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n, line))


def edited(rng: random.Random, original: str, edits: int) -> str:
    words = original.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def documents(spark, texts: list[str | None], **more):
    """A table of the texts with ids from 0; ``more`` gives constant values of further columns."""
    rows = [(i, t, "xx", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    from pyspark.sql import functions as F
    return df.withColumns({k: F.lit(v) for k, v in more.items()})


ODD = [None, "", " \n\t ", "one", "one", "Two words", "é ñ ß ça va  \r\n x", "a\x00b c\x0bd", "word " * 5000]
