"""Benchmark passages in documents, found within an edit distance.

An item that may have k edits is cut into k + 1 pieces, so a passage within the
limit holds some piece unchanged.  The same holds for every stretch of several
pieces: if a passage is within the limit, then around some unchanged piece the
stretches have fewer edits than pieces.  So documents are searched for the
pieces, each hit is checked on a short and a longer stretch around it, and the
exact edit distance of the whole item decides.  No passage is lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.shared import stored
from aquaflow.llm.textbytes import rolling, steps, window_hashes
from aquaflow.session import importable_on_workers

#: Edits per byte of an item up to which a window counts as the item.
MOST_EDITS = 0.1
#: Bytes of a piece that are looked up; a longer piece counts by its first ones.
SEED_BYTES = 16
#: Bytes of a stretch that are compared; one integer has a bit for each.
STRETCH_BYTES = 64
#: Hits that are checked at a time.
HITS = 1 << 14
#: Items of one pass over the documents, and about the bytes of their texts;
#: this bounds what Spark's driver and every task hold.
ITEMS_A_PASS = 20_000
BYTES_A_PASS = 2 << 20

def normal(text: str | None) -> bytes:
    """Lower case with single spaces, as UTF-8."""
    return " ".join((text or "").lower().split()).encode()


def distance_within(item: bytes, text: bytes) -> int:
    """Least number of edits that turns ``item`` into some part of ``text``.

    Bit-parallel: one integer holds a whole column of differences.
    """
    n, masks = len(item), {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << n) - 1, 1 << n - 1
    up, down, score = full, 0, n
    best = n
    for c in text:
        same = masks.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~((same | down) | rise)), rise & (same | down)
        best = min(best, score)
    return best


class Stretches(NamedTuple):
    """Parts of items: place in the item, size, edits allowed, and for each of
    32 classes of bytes the places that have it, as bits."""

    start: np.ndarray
    size: np.ndarray
    most: np.ndarray
    places: np.ndarray


class Items(NamedTuple):
    """Benchmark items ready for lookup.

    ``seeds`` has for each size the sorted hashes of pieces and the pieces'
    numbers.  ``item``, ``offset``, ``short`` and ``long`` have for each piece
    its item, its place there and the stretches around it.
    """

    ids: list
    texts: list[bytes]
    most: list[int]
    seeds: dict[int, tuple[np.ndarray, np.ndarray]]
    item: np.ndarray
    offset: np.ndarray
    short: np.ndarray
    long: np.ndarray
    stretches: Stretches


def _shares(first: int, last: int, parts: int) -> list[tuple[int, int]]:
    """The range [first, last) in ``parts`` nearly equal ranges."""
    return list(pairwise(first + (last - first) * k // parts for k in range(parts + 1)))


def prepared(ids: list, texts: list[bytes], edits: float = MOST_EDITS) -> Items:
    """Cut the items into pieces and index them; empty items are left out."""
    ids, texts = [i for i, t in zip(ids, texts, strict=True) if t], [t for t in texts if t]
    most = [int(edits * len(t)) for t in texts]
    pieces, stretches, parts, seeds = [], [], [], {}

    def stretch(text: bytes, cuts: list[tuple[int, int]]) -> int:
        start = cuts[0][0]
        parts.append(text[start:min(cuts[-1][1], start + STRETCH_BYTES)])
        stretches.append((start, len(parts[-1]), len(cuts) - 1))
        return len(parts) - 1

    for k, text in enumerate(texts):
        cuts = _shares(0, len(text), most[k] + 1)
        size = min(SEED_BYTES, len(text) // len(cuts))
        fit = max(1, STRETCH_BYTES // -(-len(text) // len(cuts)))
        for a, b in _shares(0, len(cuts), -(-len(cuts) // fit)):
            long = stretch(text, cuts[a:b])
            for c, d in _shares(a, b, max(1, (b - a) // 2)):
                short = stretch(text, cuts[c:d])
                for start, _ in cuts[c:d]:
                    seeds.setdefault(size, []).append((text[start:start + size], len(pieces)))
                    pieces.append((k, start, short, long))
    index = {}
    for size, found in seeds.items():
        joined = np.frombuffer(b"".join(seed for seed, _ in found), np.uint8)
        hashes = window_hashes(rolling(joined), size)[::size]
        order = np.argsort(hashes, kind="stable")
        index[size] = hashes[order], np.array([piece for _, piece in found])[order]
    start, size, allowed = np.array(stretches, np.int64).reshape(-1, 3).T
    places = np.zeros((len(parts), 32), np.uint64)
    owner = np.repeat(np.arange(len(parts)), size)
    bit = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    np.bitwise_or.at(places, (owner, np.frombuffer(b"".join(parts), np.uint8) & 31), np.uint64(1) << bit.astype(np.uint64))
    return Items(ids, texts, most, index, *np.array(pieces, np.int64).reshape(-1, 4).T, Stretches(start, size, allowed, places))


def _holds(data: np.ndarray, at: np.ndarray, which: np.ndarray, stretches: Stretches) -> np.ndarray:
    """Whether ``data`` may hold a stretch of the item that starts about ``at``.

    :func:`distance_within` for many stretches at once.  Bytes of one class
    count as equal, so a stretch within its edits is never turned down.
    """
    size, most = stretches.size[which], stretches.most[which]
    first, top, one = at + stretches.start[which] - most, (size - 1).astype(np.uint64), np.uint64(1)
    up, down = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
    score, best = size.copy(), size.copy()
    for step in range(int((size + 2 * most).max(initial=0))):
        same = stretches.places[which, data[np.clip(first + step, 0, len(data) - 1)] & 31]
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up), up & level
        score += ((rise >> top) & one).astype(np.int64) - ((fall >> top) & one).astype(np.int64)
        rise, fall = rise << one, fall << one
        up, down = fall | ~(same | down | rise), rise & (same | down)
        np.minimum(best, score, out=best)
    return best <= most


def _hits(data: np.ndarray, items: Items, known: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``data`` that have a piece's bytes, and the pieces."""
    sums = rolling(data)
    for size, (hashes, pieces) in items.seeds.items():
        found = window_hashes(sums, size)
        at = np.flatnonzero(known[size][(found >> np.uint64(42)).astype(np.int64)])
        first, last = (np.searchsorted(hashes, found[at], side) for side in ("left", "right"))
        ends = np.cumsum(last - first)
        for k in range(0, int(ends[-1]) if len(ends) else 0, HITS):
            hit = np.arange(k, min(k + HITS, int(ends[-1])))
            row = np.searchsorted(ends, hit, "right")
            yield at[row], pieces[last[row] - ends[row] + hit]


def passages(texts: list[bytes], items: Items) -> list[tuple[int, int, int]]:
    """Text, item and edit distance of every passage; of several the nearest."""
    known = {}
    for size, (hashes, _) in items.seeds.items():
        known[size] = np.zeros(1 << 22, bool)
        known[size][(hashes >> np.uint64(42)).astype(np.int64)] = True
    offsets, windows = np.cumsum([0] + [len(t) + 1 for t in texts]), [np.zeros((0, 3), np.int64)]
    for a, b in steps(offsets):
        data = np.frombuffer(b"\n".join(texts[a:b]), np.uint8)
        for at, piece in _hits(data, items, known):
            for around in (items.short, items.long):
                near = _holds(data, at - items.offset[piece], around[piece], items.stretches)
                at, piece = at[near], piece[near]
            doc = np.searchsorted(offsets, at + offsets[a], "right") - 1
            start = at + offsets[a] - offsets[doc] - items.offset[piece]
            windows.append(np.stack([doc, items.item[piece], start], 1))
    return _nearest(texts, np.concatenate(windows), items)


def _nearest(texts: list[bytes], windows: np.ndarray, items: Items) -> list[tuple[int, int, int]]:
    """Document, item and least edit distance around the windows, where the item allows it.

    ``windows`` has document, item and start.  Windows that overlap are read as one.
    """
    spans: list[list[int]] = []
    for doc, i, at in windows[np.lexsort(windows.T[::-1])].tolist():
        low, high = max(0, at - items.most[i]), at + len(items.texts[i]) + items.most[i]
        if spans and spans[-1][:2] == [doc, i] and low <= spans[-1][3]:
            spans[-1][3] = high
        else:
            spans.append([doc, i, low, high])
    best: dict[tuple[int, int], int] = {}
    for doc, i, low, high in spans:
        if best.get((doc, i)) != 0:
            item, near = items.texts[i], texts[doc][low:high]
            d = 0 if item in near else distance_within(item, near)
            if d <= min(items.most[i], best.get((doc, i), d)):
                best[doc, i] = d
    return [(doc, i, d) for (doc, i), d in best.items()]


def _passes(benchmark: DataFrame, edits: float) -> Iterator[tuple[Items, bool]]:
    """The items in groups of bounded size, each collected when its turn comes,
    and whether there is only one group."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-count // ITEMS_A_PASS), -(-size // BYTES_A_PASS))
    items = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    for k in range(groups):
        rows = sorted(items.where(F.col("pass") == k).collect(), key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"]))
        yield prepared([r["item_id"] for r in rows], [normal(r["text"]) for r in rows], edits), groups == 1


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = MOST_EDITS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` of every benchmark item in a document.

    Case and white space don't count.  An item too short for an edit counts
    wherever its bytes occur, also inside a word.  Null and empty texts on
    either side are left out.  Repeated documents each get their rows.  With
    more than one pass, the hits of each are stored before the next begins.
    """
    importable_on_workers(docs.sparkSession)
    schema, out = "doc_id long, item_id long, edits long", None
    for items, alone in _passes(benchmark, edits):
        def run(batches, items=items):
            for batch in batches:
                found = passages([normal(t) for t in batch.column(1).to_pylist()], items)
                ids = batch.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[d] for d, _, _ in found], pa.int64()), pa.array([items.ids[i] for _, i, _ in found], pa.int64()),
                    pa.array([e for _, _, e in found], pa.int64())], ["doc_id", "item_id", "edits"])

        hits = docs.select("doc_id", "text").mapInArrow(run, schema)
        hits = hits if alone else stored(hits, "benchmark-hits")
        out = hits if out is None else out.unionByName(hits)
    return out


def clean_documents(docs: DataFrame, benchmark: DataFrame, edits: float = MOST_EDITS) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no benchmark item.

    With more than one pass, each stores digests of the texts that hold an item.
    """
    importable_on_workers(docs.sparkSession)
    held = None
    for items, alone in _passes(benchmark, edits):
        read = docs if alone else docs.select("text")

        def run(batches, items=items, alone=alone, at=read.columns.index("text")):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[d for d, _, _ in passages([normal(t) for t in batch.column(at).to_pylist()], items)]] = False
                yield batch.filter(pa.array(clean if alone else ~clean))

        found = read.mapInArrow(run, read.schema)
        if alone:
            return found
        found = stored(found.select(F.sha2("text", 256).alias("_held")).distinct(), "benchmark-texts")
        held = found if held is None else held.unionByName(found)
    return docs.join(held, F.sha2("text", 256) == F.col("_held"), "left_anti")
