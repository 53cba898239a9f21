"""Personal data against the plain patterns and exact probabilities; all
addresses and numbers are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from aquaflow.llm import personal_data
from tests.llm.rows import documents, odd_documents, sentence

CARD, PHONE, IP, MAIL = "4539578763621486", "+1 (202) 555-0143", "192.0.2.44", "ann.b_1@mail.example.org"


def plain_patterns(text):
    """The patterns as they are stated, without any shortcut."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(d)) % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def spans(df):
    return {r.doc_id: [(s.kind, s.start, s.stop, s.by_pattern) for s in r.spans] for r in df.collect()}


def test_patterns_match_their_plain_form():
    rng = random.Random(1)
    bits = [CARD, PHONE, IP, MAIL, "a@b", "@", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.08.1.1", " ", " ", "-", ".", "+", "é", "(5)", "x", "12", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 9)))
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.patterned(text)] == plain_patterns(text), text


@pytest.fixture(scope="module")
def told(spark):
    """Many documents with single finds, and a few that only the field can settle."""
    rng = random.Random(7)
    texts = [f"{sentence(rng, 9)} {rng.choice([CARD, PHONE, IP, MAIL])} {sentence(rng, 9)} {rng.randint(1, 9999)} {sentence(rng, 3)}"
             for _ in range(120)]
    texts += [f"{sentence(rng, 5)} 1234567812345678 in {rng.randint(1900, 2100)}" for _ in range(40)]
    texts += [f"call {PHONE} {CARD} now", f"first {PHONE}, and {sentence(rng, 50)} then 555-0143 again", "call 555-0143 then", "order 1234567812345678 " + IP]
    return texts, spans(personal_data.found(documents(spark, texts)))


def test_the_field_adds_what_patterns_miss(told):
    texts, found = told
    run_together = texts[-4]
    assert [(k, run_together[a:b]) for k, a, b, p in found[len(texts) - 4] if not p] == [("card", CARD), ("phone", PHONE)]


def test_a_repeated_number_has_one_label(told):
    texts, found = told
    with_first = texts[-3]
    assert [(k, with_first[a:b], p) for k, a, b, p in found[len(texts) - 3]] == [("phone", PHONE, True), ("phone", "555-0143", False)]
    assert found[len(texts) - 2] == []


def test_other_numbers_are_left_alone(told):
    texts, found = told
    assert not any(found[k] for k in range(120, 160))
    assert [s[0] for s in found[len(texts) - 1]] == ["ip"]
    assert all(p for k in range(120) for *_, p in found[k])


def test_messages_give_exact_probabilities_on_a_tree():
    words = personal_data.Words()
    words.form, words.label, words.neighbours, words.repeats = [4, 6, 8, 8], [4, 4, 4, 3], [(0, 1), (1, 2)], [(2, 3)]
    rng = np.random.default_rng(1)
    edge = rng.normal(size=(2, 5, 5)) / 2
    by = personal_data.Potentials(rng.normal(size=(personal_data.N_FORMS, 5)), edge[0] + edge[0].T, rng.normal(size=5), edge[1] + edge[1].T)
    exact = np.zeros((4, 5))
    for y in itertools.product(range(5), range(5), range(5), [3]):
        weight = sum(by.node[f, k] for f, k in zip(words.form[:3], y, strict=False)) + by.outside[y[0]] + by.outside[y[2]]
        weight += by.neighbour[y[0], y[1]] + by.neighbour[y[1], y[2]] + by.repeat[y[2], y[3]]
        exact[range(4), y] += np.exp(weight)
    assert np.allclose(personal_data.probabilities(words, by), exact / exact.sum(1, keepdims=True), atol=0.01)


def test_odd_texts_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert personal_data.found(docs).count() == docs.count()
    assert personal_data.found(documents(spark, [])).count() == 0
    long = ["7" * 200_000, "(" * 200_000 + "4", "a@" * 50_000, "1.2 " * 50_000, "+1 " * 50_000, None, ""]
    found = spans(personal_data.found(documents(spark, long)))
    assert len(found) == 7 and found[5] == found[6] == []
