"""Quality rules: fixed limits on word counts, then a calibrated n-gram model.

A logistic regression on hashed word and character n-grams learns from
labelled rows; its scores are turned into probabilities on rows that it has
not seen.  Texts are scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aquaflow.llm.features import feature_rows, labelled_sample
from aquaflow.llm.textbytes import byte_array, hash_of, mix, rolling, steps, words
from aquaflow.session import importable_on_workers

#: Labelled documents that the model learns from at most.
SAMPLE = 6_000
DIMS = 1024
#: Rules that need no model: fewest words, greatest percentage of words in repeated runs.
FEWEST_WORDS, MOST_REPEATED = 50, 50
#: Least probability of good quality of a kept text.
KEEP_FROM = 0.5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_INNER = (np.arange(256) & 0xC0) == 0x80
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Model(NamedTuple):
    """Weights of the n-gram shares and the scale and shift of the probability."""

    weights: np.ndarray
    scale: float
    shift: float


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _logistic(rows: np.ndarray, label: np.ndarray, rate: float, rounds: int, ridge: float) -> np.ndarray:
    w, m, v = (np.zeros(rows.shape[1]) for _ in range(3))
    for k in range(1, rounds + 1):
        error = _sigmoid(rows @ w.astype(rows.dtype)) - label
        g = rows.T @ error.astype(rows.dtype) / len(label) + ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, dims: int = DIMS) -> Model | None:
    """Learn from ``labels`` (``doc_id``, ``quality``); None without rows of both labels.

    Three quarters of the sample set the weights, the rest the probability.
    """
    label, texts = labelled_sample(docs, labels, "quality", sample)
    if len(set(label)) < 2:
        return None
    rows = np.concatenate(list(feature_rows(texts, dims)))
    held = np.arange(len(label)) % 4 == 3
    if len(set(label[~held])) < 2 or len(set(label[held])) < 2:
        held = np.zeros(len(label), bool)
    w = _logistic(rows[~held], label[~held], 0.1, 300, 1e-5)
    if not held.any():
        return Model(w, 1.0, 0.0)
    score = np.stack([rows[held] @ w, np.ones(held.sum())], 1)
    # Labels a little inside 0 and 1 keep the probabilities off the ends when the rows part cleanly.
    n1, n0 = label[held].sum(), (1 - label[held]).sum()
    soft = np.where(label[held] == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    scale, shift = _logistic(score, soft, 0.05, 500, 0.0)
    return Model(w, max(scale, 1e-3), shift)


def _repeated(values: np.ndarray) -> int:
    """Words that lie in a run of three words which the text has more than once."""
    runs = values[:-2] + mix(values[1:-1], 1) + mix(values[2:], 2)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(runs, again))
    covered = np.zeros(len(values), bool)
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` of every text.

    ``n_dup_lines`` are lines with a word that equal an earlier line.
    """
    data, offsets = byte_array(texts)
    out = np.zeros((5, len(offsets) - 1), np.int64)
    for a, b in steps(offsets):
        own, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        start, end, first = words(own, at)
        hashes = hash_of(rolling(own), start, end)
        inner, symbols = np.zeros((2, len(own) + 1), np.int64)
        np.cumsum(_INNER[own], out=inner[1:])
        np.cumsum(_SYMBOL[own], out=symbols[1:])
        chars = np.zeros(len(start) + 1, np.int64)
        np.cumsum(end - start, out=chars[1:])
        out[0, a:b] = np.diff(first)
        out[1, a:b] = np.diff(chars[first]) - np.diff(inner[at])
        out[2, a:b] = np.diff(symbols[at])
        raw = own.tobytes()
        for k in range(b - a):
            lines = [line for line in raw[at[k]:at[k + 1]].split(b"\n") if line and not line.isspace()]
            out[3, a + k] = len(lines) - len(set(lines))
            if first[k + 1] - first[k] > 3:
                out[4, a + k] = _repeated(hashes[first[k]:first[k + 1]])
    return dict(zip(COUNTS, out, strict=True))


def judge(texts: pa.Array, model: Model | None) -> dict[str, np.ndarray]:
    """Counts, the model's probability and the verdict for every text."""
    out = base_counts(texts)
    failed = (out["n_words"] < FEWEST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
    good = np.ones(len(texts))
    if model and len(texts):
        w = model.weights.astype(np.float32)
        score = np.concatenate([rows @ w for rows in feature_rows(texts, len(w))])
        good = _sigmoid(score * model.scale + model.shift)
    return out | {"base_failed": failed, "good": good, "kept": ~failed & (good >= KEEP_FROM)}


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per document of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no words, so they fail the base rules; repeated
    rows are judged alike.  Without labels of both kinds only the base rules
    decide and ``good`` is 1.
    """
    importable_on_workers(docs.sparkSession)
    model = fit(docs, labels)

    def run(batches):
        for batch in batches:
            found = judge(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, good double, kept boolean")


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that the rules keep."""
    importable_on_workers(docs.sparkSession)
    model = fit(docs, labels)
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at), model)["kept"]))

    return docs.mapInArrow(run, docs.schema)
