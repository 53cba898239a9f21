"""Small tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, id string, key long, row string, component double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ra", "to", "mi", "lu", "né", "ska"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts, first: int = 0):
    """A documents table with columns that operators use as names of their own."""
    rows = [(first + k, t, ["a", "b", None][k % 3], "x", 1, "y", 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark, seed: int = 0):
    """Copies, near copies, shared passages, odd texts, a missing and a repeated id."""
    rng = random.Random(seed)
    base = sentence(rng, 90)
    passage = sentence(rng, 25)
    near = base.split()
    near[40] = "other"
    texts = [base, base, " ".join(near), base.upper(), sentence(rng, 40) + " " + passage, passage + "\n" + sentence(rng, 60),
             None, "", " \n\t", "one", "one", "two words", "a\x0bb\x1cc", "word " * 300, sentence(rng, 30_000),
             "line one here\nline two\nline one here\n\n\n", "## $$ <b> | # x*y"]
    rows = [(k, t, ["a", "b", None][k % 3], "x", 1, "y", 0.5) for k, t in enumerate(texts)]
    rows += [(None, base, "a", None, None, None, None), (4, texts[4], "b", "x", 1, "y", 0.5), (9, "another text of the same id", "a", "x", 1, "y", 0.5)]
    return spark.createDataFrame(rows, SCHEMA)
