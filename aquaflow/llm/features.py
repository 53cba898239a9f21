"""Hashed word and character n-grams of texts as dense rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.textbytes import byte_array, hash_of, mix, rolling, steps, words

#: Bytes of a character n-gram.
GRAM = 4
#: Added to a text's number of n-grams, so that a few n-grams weigh little.
FEW = 20


def gram_rows(data: np.ndarray, offsets: np.ndarray, dims: int) -> np.ndarray:
    """A row per text: square roots of the shares that its n-grams have in each bucket.

    The first quarter of the buckets counts words, the second word pairs and
    the rest character n-grams, all as written; any word right after itself is
    one and the same pair.  The last column is 1; a text without n-grams has
    only that.
    """
    n, part = len(offsets) - 1, dims // 4
    out = np.zeros((n, dims), np.float32)
    start, end, first = words(data, offsets)
    row = np.repeat(np.arange(n), np.diff(first))
    own = hash_of(rolling(data), start, end)
    out[:, :part] = _shares(row, own, n, part)
    pair = np.flatnonzero(row[1:] == row[:-1])
    twice = own[pair] == own[pair + 1]
    out[:, part:2 * part] = _shares(row[pair], np.where(twice, np.uint64(0), mix(own[pair], 1) + own[pair + 1]), n, part)
    if len(data) >= GRAM:
        grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)
        code = np.zeros(len(grams), np.uint64)
        for k in range(GRAM):
            code = code << np.uint64(8) | grams[:, k]
        row = np.repeat(np.arange(n), np.diff(offsets))
        whole = np.flatnonzero(row[:len(code)] == row[GRAM - 1:])
        out[:, 2 * part:-1] = _shares(row[whole], code[whole], n, dims - 2 * part - 1)
    out[:, -1] = 1
    return out


def _shares(row: np.ndarray, value: np.ndarray, rows: int, buckets: int) -> np.ndarray:
    bucket = ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % buckets
    counts = np.bincount(row * buckets + bucket, minlength=rows * buckets).reshape(rows, buckets)
    return np.sqrt(counts / (counts.sum(1, keepdims=True) + FEW))


def feature_rows(texts: pa.Array, dims: int):
    """The rows of a column, a step at a time."""
    data, offsets = byte_array(texts)
    for a, b in steps(offsets, 1 << 19):
        yield gram_rows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], dims)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[np.ndarray, pa.Array]:
    """Labels and texts of at most ``most`` labelled documents, drawn by a hash of
    the id, so that reruns draw the same.  Null labels and ids don't count; of
    an id with several labels the greatest holds, with several texts each does."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text", "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["label"].to_numpy().astype(np.float64), rows["text"].combine_chunks()


