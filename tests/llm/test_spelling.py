"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from aquaflow.llm import spelling
from tests.llm.rows import documents, odd_documents


def brute_counts(rows, dropped):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if dropped and h % dropped == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def brute_variants(counts):
    out, form = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        out[w] = (form[w], n, len(others), counts[form[w]] if form[w] else None)
    for w, (f, *rest) in out.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (f, root, *rest)
    return out


def variants(df):
    rows = df.collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("dropped", [None, 3])
def test_counts_match_plain_python(spark, dropped):
    docs = odd_documents(spark)
    counts = spelling.word_counts(docs, dropped)
    assert {r.word: r.n for r in counts.collect()} == brute_counts([(r.doc_id, r.text) for r in docs.collect()], dropped)


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice(["ra", "to", "é", "ÿs", "t", "a"]) for _ in range(rng.randint(3, 7))) for _ in range(900)}
    words |= {"a" * k for k in range(5, 40)} | {"b" * 70, "b" * 69 + "c", "b" * 35 + "d" + "b" * 35, "b" * 40 + "cd" + "b" * 28}
    words |= {"thing"[:k] + x + "thing"[k:] for k in range(6) for x in "xyz"} | {"thing", "thong", "think"}
    counts = {w: rng.choice([3, 3, 4, 7, 7, 20, 90]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    want = brute_variants(counts)
    assert variants(spelling.variants(table)) == want


def test_one_crowded_place_spreads_over_several_tries(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 10)
    rng = random.Random(4)
    counts = {"".join(rng.sample("aeimqu", 6)): rng.randint(3, 50) for _ in range(300)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert variants(spelling.variants(table)) == brute_variants(counts)


def test_forms_lead_to_the_most_usual_spelling(spark):
    text = "spellling " * 3 + "spelling " * 8 + "Spelling, spelling. " + "spewling " * 3 + "spewlong " * 3
    found = variants(spelling.variants(spelling.word_counts(documents(spark, [text]))))
    assert found["spellling"][:2] == ("spelling", "spelling") and found["spelling"][:3] == (None, "spelling", 10)
    assert found["spewling"][0] == "spelling" and found["spewlong"][:2] == (None, "spewlong")


def test_tables_without_words(spark):
    assert variants(spelling.variants(spelling.word_counts(documents(spark, [None, "", "1 2 3", "abcd " * 9])))) == {}
    assert variants(spelling.variants(spelling.word_counts(documents(spark, [])))) == {}
