"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Patterns find what stands alone.  A skip-chain conditional random field adds
what they miss, such as a phone number with another number right behind it.
Its nodes are the words with a digit or an @.  Neighbouring words share a
potential, and so do occurrences of the same word or number anywhere in the
document, each with the next one.  Messages pass along both kinds of link until
the labels of a document agree with each other.

The potentials are counts over all documents, with the patterns' finds as
labels; only these counts reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.session import importable_on_workers

KINDS = ("email", "ip", "card", "phone")
#: Label of words that are no personal data; the others are the places in KINDS.
NONE = len(KINDS)
#: Least probability of a span that the field adds, and rounds of messages.
SURE, ROUNDS = 0.9, 12
#: Digits that make a number distinctive enough to link its occurrences.
LINKED_DIGITS = 6

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words with a digit or an @, and the part of a word that can be personal data.
TELLING = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
BEFORE, BEHIND = re.compile(r"[^A-Za-z0-9+(]*+"), re.compile(r"[^A-Za-z0-9)]*+")

#: Forms of words; a word has the first one that fits it, one of more than LONGEST letters the last.
LONGEST = 64
FORMS = [re.compile(p) for p in (
    r"[^@]+@[^@]+\.[^@]+", r".*@.*", r"[0-9]{1,3}(\.[0-9]{1,3}){3}", r"[0-9.]+\.[0-9.]*", r"\+[0-9]{1,3}", r"\+[0-9().-]{8,}",
    r"\([0-9]{2,5}\)", r"\([0-9().-]+", r"[0-9]{3}-[0-9]{4}", r"[0-9]{2,4}(-[0-9]{2,4}){2,}", r"[0-9]+(-[0-9]+)+",
    r"[0-9]{1,2}", r"[0-9]{3}", r"[0-9]{4}", r"[0-9]{5,7}", r"[0-9]{8,15}", r"[0-9]{16,19}", r"[0-9]{20,}", r"[0-9]+[^0-9]+", r".*")]
#: Forms are counted apart for numbers that pass the card checksum.
N_FORMS = 2 * len(FORMS)
#: Forms that are whole spans of their own, and those that open one.
WHOLE, OPENING = {0, 2, 16}, {4, 5}


def passes_checksum(digits: str) -> bool:
    """Whether 16 to 19 digits have the check digit of a card number."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    """The ASCII digits of a text."""
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; looks only around each @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def patterned(text: str) -> list[tuple[int, int, int]]:
    """Spans (label, start, end) of the patterns, by kind and then by start."""
    found = [(0, a, b) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((1, *m.span()))
    found += [(2, *m.span()) for m in NUMBER.finditer(text) if m.end() - m.start() <= 37 and passes_checksum(digits_of(m[0]))]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


@dataclass
class Words:
    """The telling words of some documents as nodes of one graph."""

    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    form: list[int] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    neighbours: list[tuple[int, int]] = field(default_factory=list)
    repeats: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str, spans: list[tuple[int, int, int]]) -> range:
        """Add a document's words; returns their places."""
        first, seen, behind = len(self.start), {}, -1
        covered, k = sorted((a, b, label) for label, a, b in spans), 0
        for m in TELLING.finditer(text):
            node, a, b = len(self.start), m.start() + BEFORE.match(m[0]).end(), m.end() - BEHIND.match(m[0][::-1]).end()
            word = text[a:b]
            digits = digits_of(word)
            while k < len(covered) and covered[k][1] <= a:
                k += 1
            self.label.append(covered[k][2] if k < len(covered) and covered[k][0] < b else NONE)
            self.start.append(a)
            self.end.append(b)
            form = next((f for f, p in enumerate(FORMS) if len(word) <= LONGEST and p.fullmatch(word)), len(FORMS) - 1)
            self.form.append(form + len(FORMS) * passes_checksum(digits))
            if behind >= 0 and text[behind:m.start()].isspace():
                self.neighbours.append((node - 1, node))
            behind = m.end()
            if "@" in word or len(digits) >= LINKED_DIGITS:
                key = word.lower() if "@" in word else digits
                if key in seen:
                    self.repeats.append((seen[key], node))
                seen[key] = node
        return range(first, len(self.start))


def counted(words: Words) -> np.ndarray:
    """How often each form has each label, each label is followed by itself or
    not, and repeats of each label agree or not, as one row of numbers."""
    label, form = np.array(words.label, np.int64), np.array(words.form, np.int64)
    forms = np.bincount(form * (NONE + 1) + label, minlength=N_FORMS * (NONE + 1))
    follows = np.zeros((NONE + 1, 2), np.int64)
    a, b = np.array(words.neighbours, np.int64).reshape(-1, 2).T
    same = np.bincount(label[a][label[a] == label[b]], minlength=NONE + 1)
    follows[:, 1], follows[:, 0] = same, np.bincount(label, minlength=NONE + 1) - same
    a, b = label[np.array(words.repeats, np.int64).reshape(-1, 2)].T
    named = (a != NONE) | (b != NONE)
    return np.concatenate([forms, follows.ravel(), [(named & (a != b)).sum(), (named & (a == b)).sum()]])


@dataclass
class Potentials:
    """Logarithms of the field's potentials."""

    node: np.ndarray
    neighbour: np.ndarray
    outside: np.ndarray
    repeat: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Potentials:
        """Potentials from the counts of all documents."""
        forms = counts[:N_FORMS * (NONE + 1)].reshape(N_FORMS, NONE + 1) + np.array([0.01] * NONE + [1.0])
        follows = counts[forms.size:-2].reshape(-1, 2) + 0.5
        share = follows.sum(1) / follows.sum()
        stays = np.log(follows[:, 1] / follows.sum(1) / share)
        leaves = np.log(follows[:, 0] / follows.sum(1) / (1 - share))
        leaves[NONE] = stays[NONE] = 0
        neighbour = (leaves[:, None] + leaves) / 2
        np.fill_diagonal(neighbour, stays)
        differ, agree = counts[-2:] + np.array([1.0, 20.0])
        return cls(np.log(forms / forms.sum(1, keepdims=True)), neighbour, leaves / 2, np.eye(NONE + 1) * max(0.0, np.log(agree / differ)))


def probabilities(words: Words, by: Potentials) -> np.ndarray:
    """The label probabilities of every word after all rounds of messages."""
    label = np.array(words.label, np.int64)
    own = by.node[np.array(words.form, np.int64)]
    known = label != NONE
    own[known] = -30.0
    own[known, label[known]] = 0.0
    near, far = (np.array(v, np.int64).reshape(-1, 2) for v in (words.neighbours, words.repeats))
    # Words without a neighbour on a side stand next to plain text there.
    own = own + (2 - np.bincount(near.ravel(), minlength=len(label)))[:, None] * by.outside
    # Each link carries a message per direction; ``back`` is the one that goes the other way.
    source, target = (np.concatenate([near[:, x], near[:, y], far[:, x], far[:, y]]) for x, y in ((0, 1), (1, 0)))
    n, k = 2 * len(near), np.arange(2 * len(near) + 2 * len(far))
    back = np.concatenate([np.roll(k[:n], n // 2), np.roll(k[n:], len(far))])
    message = np.zeros((len(k), NONE + 1))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, message)
        sent = belief[source] - message[back]
        sent = np.exp(sent - sent.max(1, keepdims=True))
        sent = np.concatenate([sent[:n] @ np.exp(by.neighbour), sent[n:] @ np.exp(by.repeat)])
        message = (message + np.log(sent / sent.sum(1, keepdims=True))) / 2
    belief = own.copy()
    np.add.at(belief, target, message)
    return np.exp(belief - np.logaddexp.reduce(belief, 1, keepdims=True))


def added(words: Words, nodes: range, chance: np.ndarray, joined: set[int]) -> list[tuple[int, int, int]]:
    """Spans of a document's words that are surely personal data and that no
    pattern has found; ``joined`` holds the words right behind another one."""
    out = []
    for k in nodes:
        label = int(chance[k].argmax())
        if words.label[k] != NONE or label == NONE or chance[k, label] < SURE:
            continue
        form, before = words.form[k] % len(FORMS), out[-1] if out else None
        if (before and before[3] == k - 1 and before[0] == label and k in joined and form not in WHOLE | OPENING
                and words.form[k - 1] % len(FORMS) not in WHOLE):
            out[-1] = (label, before[1], words.end[k], k)
        else:
            out.append((label, words.start[k], words.end[k], k))
    return [(label, a, b) for label, a, b, _ in out]


def _graphs(texts: pa.Array, most: int = 50_000) -> Iterator[tuple[Words, list]]:
    """Documents as graphs of about ``most`` words, with each document's row, words and spans."""
    words, held = Words(), []
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        if "@" in text or re.search("[0-9]", text):
            spans = patterned(text)
            held.append((row, words.add(text, spans), spans))
        if len(words.start) >= most:
            yield words, held
            words, held = Words(), []
    yield words, held


def learned(docs: DataFrame) -> Potentials:
    """The field's potentials from all texts."""
    importable_on_workers(docs.sparkSession)

    def run(batches):
        total = np.zeros(N_FORMS * (NONE + 1) + 2 * (NONE + 1) + 2, np.int64)
        for batch in batches:
            for words, _ in _graphs(batch.column(0)):
                total += counted(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    found = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(N_FORMS * (NONE + 1) + 2 * (NONE + 1) + 2, np.int64)
    for place, n in found:
        counts[place] = n
    return Potentials.of(counts)


def found(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    A span has ``kind``, ``start``, ``stop`` (code points, stop exclusive) and
    ``by_pattern``, false for those that the field adds; spans are ordered by
    KINDS and start.  Null and empty texts have none.  Rows that repeat an id
    are judged one by one.
    """
    by = learned(docs)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("by_pattern", pa.bool_())]))

    def run(batches):
        for batch in batches:
            out = [[] for _ in range(batch.num_rows)]
            for words, held in _graphs(batch.column(1)):
                chance, joined = probabilities(words, by), {b for _, b in words.neighbours}
                for row, nodes, spans in held:
                    marked = [(*s, True) for s in spans] + [(*s, False) for s in added(words, nodes, chance, joined)]
                    out[row] = [{"kind": KINDS[k], "start": a, "stop": b, "by_pattern": p} for k, a, b, p in sorted(marked)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    of = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {of}, spans array<struct<kind:string,start:int,stop:int,by_pattern:boolean>>")
