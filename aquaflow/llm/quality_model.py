"""A quality classifier from trusted positives and unlabelled text.

Negative labels are never used.  With ``p`` the class prior, the risk of a
score g is ``p E+[l(g, 1)] + max(0, Eu[l(g, -1)] - p E+[l(g, -1)])``: what the
unlabelled texts would cost as negatives, less the share that the positives
among them cost, and never below zero.  With squared loss on linear scores the
expectations need only second moments of the features, which Spark sums over
every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.features import feature_rows, labelled_sample
from aquaflow.session import importable_on_workers

#: Positives that the risk is estimated from at most.
POSITIVES = 5_000
DIMS = 512
#: Weight of the penalty on the scores' weights: a fixed part, and one that few positives raise.
RIDGE, RIDGE_FEW = 1e-3, 3.0
#: Rows of the moment matrix that travel together.
BAND = 64


def second_moments(docs: DataFrame, dims: int = DIMS) -> np.ndarray:
    """The mean outer product of the features of all texts.

    Each task sums its own texts; only ``dims`` squared numbers leave it.
    """
    def partial(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            for rows in feature_rows(batch.column(0), dims):
                total += rows.T @ rows
        bands = total.reshape(-1, BAND * dims)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(bands)), pa.int64()),
                                          pa.array([b.tobytes() for b in bands], pa.binary())], ["band", "sums"])

    def add(table):
        total = np.zeros(BAND * dims)
        for sums in table["sums"]:
            total += np.frombuffer(sums.as_buffer())
        return pa.table({"band": table["band"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "band long, sums binary"
    bands = docs.select("text").mapInArrow(partial, schema).groupBy("band").applyInArrow(add, schema).collect()
    total = np.zeros((dims // BAND, BAND * dims))
    for band in bands:
        total[band["band"]] = np.frombuffer(band["sums"])
    total = total.reshape(dims, dims)
    return total / max(total[-1, -1], 1)


def class_prior(positive: np.ndarray, everything: np.ndarray, ridge: float) -> float:
    """Share of positives in the unlabelled text, by matching moments: the share
    at which the scaled positives come closest to the whole."""
    mean = positive[-1]
    fit = mean @ np.linalg.solve(everything + ridge * np.eye(len(mean)), mean)
    return float(np.clip(1 / max(fit, 1e-9), 0.01, 0.99))


def fit_weights(positive: np.ndarray, everything: np.ndarray, prior: float, ridge: float,
                rounds: int = 500) -> np.ndarray:
    """Minimise the non-negative risk over linear scores.

    The last feature is 1, so the last row of a moment matrix is the mean.
    """
    p, u, eye = positive, everything, np.eye(len(positive))

    def parts(w):
        gain = prior * (w @ p @ w - 2 * w @ p[-1] + 1) / 4
        rest = (w @ u @ w + 2 * w @ u[-1] + 1) / 4 - prior * (w @ p @ w + 2 * w @ p[-1] + 1) / 4
        return gain, rest

    w = np.linalg.solve(u + ridge * eye, 2 * prior * p[-1] - u[-1])
    if parts(w)[1] >= 0:
        return w  # the least risk without the bound keeps to it, so it is the least with it
    best, least = w, np.inf
    step = 1 / (np.linalg.norm(u, 2) + np.linalg.norm(p, 2))
    for _ in range(rounds):
        gain, rest = parts(w)
        if (risk := gain + max(0.0, rest) + ridge * w @ w / 4) < least:
            best, least = w, risk
        rest_slope = (u @ w + u[-1] - prior * (p @ w + p[-1])) / 2
        slope = -rest_slope if rest < 0 else prior * (p @ w - p[-1]) / 2 + rest_slope + ridge * w / 2
        w = w - step * slope
    return best


def scored(docs: DataFrame, labels: DataFrame, most: int = POSITIVES, dims: int = DIMS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, above 0.5 for good) of every row of ``docs``.

    Only rows of ``labels`` with ``quality`` 1 are read.  Null and empty texts
    get the score of a text without n-grams; repeated rows score alike; with no
    positives at all every score is 0.5.
    """
    importable_on_workers(docs.sparkSession)
    texts = labelled_sample(docs, labels.where(F.col("quality") == 1), "quality", most)[1]
    weights = np.zeros(dims)
    if len(texts):
        positive = sum(rows.T.astype(float) @ rows for rows in feature_rows(texts, dims)) / len(texts)
        everything = second_moments(docs, dims)
        ridge = RIDGE + RIDGE_FEW / len(texts)
        weights = fit_weights(positive, everything, class_prior(positive, everything, ridge), ridge)
    weights = weights.astype(np.float32)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                score = np.concatenate([rows @ weights for rows in feature_rows(batch.column(1), dims)])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-4.0 * score)), pa.float64())],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
