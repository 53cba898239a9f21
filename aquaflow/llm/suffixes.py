"""Passages that an earlier document has too, removed byte by byte.

A byte goes when a string of ``SPAN`` bytes over it also starts in a document
with a smaller id.  No suffix of the whole corpus is shuffled: each window of
``SPAN`` bytes has an anchor, the run of ``ANCHOR`` bytes with the least hash,
so equal windows have equal anchors and meet in one place.

Neighbouring windows with the same anchor form a piece.  A piece that an
earlier document has as a whole is settled by its digest.  Of the rest, the
texts on both sides of each anchor are put in suffix order by deep-shallow
sorting: a multikey sort to a shallow depth, then blind tries for the groups
with longer common prefixes.  The lengths of common prefixes then tell which
windows are the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.shared import stored
from aquaflow.llm.textbytes import byte_array, hash_of, mix, ragged, rolling, steps, window_hashes
from aquaflow.session import importable_on_workers

SPAN = 50
ANCHOR = 20
#: Bytes that the multikey sort looks at.
SHALLOW = 8
#: Stands for a missing document id: no other document comes later.
NO_ID = (1 << 63) - 1

_PLACE = np.uint64(0xFFFFFFFF)
_FORTY = np.uint64((1 << 40) - 1)


def _named(anchor: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """A piece's name: 40 bits of its digest and 24 of its anchor's."""
    return digest | anchor << np.uint64(40)


class Pieces:
    """Runs of windows with the same anchor in some texts.

    ``text``: index of the text; ``first`` and ``last``: the run's windows;
    ``place`` and ``anchor``: place of the anchor and 40 bits of its hash;
    ``name``: digest of all bytes of the run.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        sums = rolling(data)
        grams = window_hashes(sums, ANCHOR)
        # The high half orders the grams; of equal ones the first wins, by its place.
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        wide, size = SPAN - ANCHOR + 1, 1
        while 2 * size <= wide:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < wide:
            least = np.minimum(least[:size - wide], least[wide - size:])
        place = (least & _PLACE).astype(np.int64)
        long = np.diff(offsets) >= SPAN
        opens, closes = offsets[:-1][long], offsets[1:][long] - SPAN
        inside = np.zeros(len(place) + 1, np.int8)
        inside[opens] = 1
        np.subtract.at(inside, closes + 1, 1)
        new = np.ones(len(place), bool)
        new[1:] = place[1:] != place[:-1]
        new[opens] = True
        self.first = np.flatnonzero(new & (np.cumsum(inside[:-1]) > 0))
        self.text = np.searchsorted(offsets, self.first, "right") - 1
        self.last = np.minimum(np.append(self.first[1:], len(data)) - 1, offsets[self.text + 1] - SPAN)
        self.place = place[self.first]
        self.anchor = grams[self.place] >> np.uint64(24)
        self.name = _named(self.anchor, hash_of(sums, self.first, self.last + SPAN) & _FORTY)


def pieces_of(data: np.ndarray, offsets: np.ndarray) -> Pieces | None:
    """The pieces of some texts; None when no text has ``SPAN`` bytes."""
    return Pieces(data, offsets) if (np.diff(offsets) >= SPAN).any() else None


def trie_order(strings: list[bytes]) -> list[int]:
    """Order of distinct strings of one length, by a blind trie.

    An inner node knows only the place where its strings part and a child for
    each byte there.  A new string is led down blindly to some leaf; comparing
    it with that leaf alone shows where it parts.
    """
    root = 0  # a leaf is the string's index, an inner node is [place, {byte: child}]
    for k in range(1, len(strings)):
        new, node = strings[k], root
        while not isinstance(node, int):
            node = node[1].get(new[node[0]]) if new[node[0]] in node[1] else next(iter(node[1].values()))
        old = strings[node]
        part = next(i for i in range(len(new)) if new[i] != old[i])
        above, node = None, root
        while not isinstance(node, int) and node[0] < part:
            above, node = node, node[1][new[node[0]]]
        if not isinstance(node, int) and node[0] == part:
            node[1][new[part]] = k
        else:
            fresh = [part, {old[part]: node, new[part]: k}]
            if above is None:
                root = fresh
            else:
                above[1][new[above[0]]] = fresh
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, int):
            out.append(node)
        else:
            stack += [node[1][c] for c in sorted(node[1], reverse=True)]
    return out


def deep_shallow(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the rows of bytes within each group.

    Returns the order and, for each row in it but the first, how many bytes it
    has in common with the row before (-1 across groups).
    """
    head = np.ascontiguousarray(rows[:, :SHALLOW]).view(">u8").ravel().astype(np.uint64)
    order = np.lexsort((head, group))
    same = (group[order][1:] == group[order][:-1]) & (head[order][1:] == head[order][:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.astype(np.int8), [0]])))
    for a, b in edges.reshape(-1, 2).tolist():
        members = order[a:b + 1]
        at: dict[bytes, list[int]] = {}
        for m in members.tolist():
            at.setdefault(rows[m].tobytes(), []).append(m)
        if len(at) > 1:
            texts = list(at)
            order[a:b + 1] = [m for k in trie_order(texts) for m in at[texts[k]]]
    same = rows[order][1:] == rows[order][:-1]
    common = np.where(same.all(1), rows.shape[1], same.argmin(1))
    return order, np.where(group[order][1:] == group[order][:-1], common, -1)


def shared_windows(anchor: np.ndarray, doc: np.ndarray, before: np.ndarray, n_before: np.ndarray,
                   after: np.ndarray, n_after: np.ndarray) -> np.ndarray:
    """Which windows of each piece occur in a piece of an earlier document.

    ``before`` has the bytes left of the anchor, nearest first, and ``after``
    those right of it.  Bit k of the result stands for the window that starts k
    bytes before the anchor.
    """
    found = np.zeros(len(anchor), np.int64)
    ranks = []
    for rows in (before, after):
        order, common = deep_shallow(anchor, rows)
        ranks.append((order, common))
    width = SPAN - ANCHOR
    for k in range(width + 1):
        key = []
        for (order, common), depth in zip(ranks, (k, width - k), strict=True):
            rank = np.zeros(len(anchor), np.int64)
            rank[order[1:]] = np.cumsum(common < depth)
            key.append(rank)
        has = np.flatnonzero((n_before >= k) & (n_after >= width - k))
        if not len(has):
            continue
        both = key[0][has] * len(anchor) + key[1][has]
        order = np.lexsort((doc[has], both))
        both, owner = both[order], doc[has][order]
        start = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
        least = np.repeat(owner[start], np.diff(np.append(start, len(both))))
        found[has[order[least < owner]]] |= 1 << k
    return found


def _dealt(docs: DataFrame, buckets: int) -> DataFrame:
    """Digests of all pieces, packed by anchor.

    Of copies that a task sees only the earliest goes on; the others are known
    to be covered and pass through.
    """
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = byte_array(batch.column(1))
            anchor, name, doc = [], [], []
            for a, b in steps(offsets):
                p = pieces_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if p:
                    anchor.append(p.anchor)
                    name.append(p.name)
                    doc.append(ids[a:b][p.text])
            if not anchor:
                continue
            anchor, name, doc = map(np.concatenate, (anchor, name, doc))
            order = np.lexsort((doc, name))
            anchor, name, doc = anchor[order], name[order], doc[order]
            start = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
            least = np.repeat(doc[start], np.diff(np.append(start, len(name))))
            go, late = np.zeros(len(name), bool), least < doc
            go[start] = True
            bucket = (mix(anchor) % np.uint64(buckets)).astype(np.int64)
            for late_ones, chosen in ((False, np.flatnonzero(go)), (True, np.flatnonzero(late))):
                chosen = chosen[np.lexsort((doc[chosen], bucket[chosen]))]
                cut = np.searchsorted(bucket[chosen], np.arange(buckets + 1))
                rows = [(k, late_ones, _packed(anchor[c]), _packed(name[c]), _planes(doc[c]))
                        for k in range(buckets) if len(c := chosen[cut[k]:cut[k + 1]])]
                if rows:
                    kinds = pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     ["bucket", "late", "anchors", "names", "docs"])

    return docs.mapInArrow(run, "bucket long, late boolean, anchors binary, names binary, docs binary")


def _packed(values: np.ndarray) -> bytes:
    """The low 40 bits of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _planes(values: np.ndarray) -> bytes:
    """Ascending ids by byte plane, which the shuffle's compression all but removes."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _settled(dealt: DataFrame) -> DataFrame:
    """Per document and bucket the pieces that are ``covered`` as a whole and
    those that are ``open``: first of their kind, but not alone with their anchor."""
    def settle(table):
        parts = [[np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]], []
        for late, *packed in zip(*(table[c].to_pylist() for c in ("late", "anchors", "names", "docs")), strict=True):
            parts[late].append([_unpacked(packed[0]), _unpacked(packed[1]), _from_planes(packed[2])])
        anchor, digest, doc = map(np.concatenate, zip(*parts[0], strict=True))
        order = np.lexsort((doc, digest, anchor))
        anchor, digest, doc = anchor[order], digest[order], doc[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
        start = np.flatnonzero(new_anchor | np.concatenate([[True], digest[1:] != digest[:-1]])[:len(anchor)])
        covered = np.repeat(doc[start], np.diff(np.append(start, len(doc)))) < doc
        group = np.cumsum(new_anchor[start])
        alone = np.bincount(group)[group] == 1
        name, open_ = _named(anchor, digest), start[~alone]
        names = np.concatenate([name[covered], *(_named(a, d) for a, d, _ in parts[1]), name[open_]])
        docs = np.concatenate([doc[covered], *(d for _, _, d in parts[1]), doc[open_]])
        kind = np.arange(len(names)) >= len(names) - len(open_)
        order = np.lexsort((kind, docs))
        names, docs, kind = names[order], docs[order], kind[order]
        own = np.unique(docs)
        first, last = np.searchsorted(docs, own), np.searchsorted(docs, own, "right")
        split = first + np.add.reduceat(~kind, first) if len(own) else first
        return pa.table({"id": pa.array(own, pa.int64()),
                         "covered": ragged([names[a:b] for a, b in zip(first.tolist(), split.tolist(), strict=True)], pa.int64()),
                         "open": ragged([names[a:b] for a, b in zip(split.tolist(), last.tolist(), strict=True)], pa.int64())})

    return dealt.groupBy("bucket").applyInArrow(settle, "id long, covered array<long>, open array<long>")


def _compared(texts: DataFrame, buckets: int) -> DataFrame:
    """``id``, ``name`` and ``windows`` (bits as in :func:`shared_windows`) of open pieces."""
    width = SPAN - ANCHOR

    def cut(batches):
        for batch in batches:
            data, offsets = byte_array(batch.column(1))
            for a, b in steps(offsets):
                own = data[offsets[a]:offsets[b]]
                p = pieces_of(own, offsets[a:b + 1] - offsets[a])
                if not p:
                    continue
                wanted = batch.column(2)[a:b]
                names = wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                k = np.flatnonzero(np.isin(p.name, names))
                n_before, n_after = p.place[k] - p.first[k], p.last[k] + SPAN - p.place[k] - ANCHOR
                reach = np.arange(width)
                before = np.where(reach < n_before[:, None], own[np.maximum(p.place[k, None] - 1 - reach, 0)], 0)
                after = np.where(reach < n_after[:, None], own[np.minimum(p.place[k, None] + ANCHOR + reach, len(own) - 1)], 0)
                sides = np.concatenate([n_before[:, None], n_after[:, None], before, after], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    pa.array((mix(p.anchor[k]) % np.uint64(buckets)).astype(np.int64)), pa.array(p.anchor[k].view(np.int64)),
                    pa.array(batch.column(0).to_numpy()[a:b][p.text[k]]), pa.array(p.name[k].view(np.int64)),
                    pa.array([row.tobytes() for row in sides], pa.binary())], ["bucket", "anchor", "id", "name", "sides"])

    def compare(table):
        sides = np.frombuffer(b"".join(table["sides"].to_pylist()), np.uint8).reshape(-1, 2 + 2 * width)
        windows = shared_windows(table["anchor"].to_numpy(), table["id"].to_numpy(), sides[:, 2:2 + width], sides[:, 0],
                                 sides[:, 2 + width:], sides[:, 1])
        return pa.table({"id": table["id"], "name": table["name"], "windows": pa.array(windows)}).filter(pa.array(windows != 0))

    return (texts.mapInArrow(cut, "bucket long, anchor long, id long, name long, sides binary")
            .groupBy("bucket").applyInArrow(compare, "id long, name long, windows long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document's UTF-8 bytes, and what was removed.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and stop of each removed
    run) and ``kept`` (the remaining bytes; a cut may part a character).
    Strings are judged on the input, overlaps count, and matches never cross
    documents.  Null texts are empty.  Rows that share a ``doc_id`` don't
    remove each other; rows without one count as later than all others.
    """
    importable_on_workers(docs.sparkSession)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    settled = _settled(_dealt(texts, buckets)).groupBy("id").agg(
        F.flatten(F.collect_list("covered")).alias("covered"), F.flatten(F.collect_list("open")).alias("open"))
    settled = stored(settled, "settled-pieces")
    wanted = settled.where(F.size("open") > 0).select("id", "open")
    partly = _compared(texts.join(wanted, "id").select("id", "text", "open"), buckets)
    partly = partly.groupBy("id").agg(F.collect_set(F.struct("name", "windows")).alias("partly"))
    partly = stored(partly, "shared-windows")
    found = settled.select("id", "covered").join(partly, "id", "full")
    marked = texts.join(found, "id", "left").select(
        "id", "text", F.coalesce("covered", F.expr("cast(array() as array<bigint>)")).alias("covered"),
        F.coalesce(F.col("partly.name"), F.expr("cast(array() as array<bigint>)")).alias("names"),
        F.coalesce(F.col("partly.windows"), F.expr("cast(array() as array<bigint>)")).alias("windows"))

    def run(batches):
        for batch in batches:
            data, offsets = byte_array(batch.column(1))
            lists = [c.to_pylist() for c in batch.columns[2:]]
            rows = [_cut(data[a:b], *found) for a, b, *found in
                    zip(offsets[:-1].tolist(), offsets[1:].tolist(), *lists, strict=True)]
            spans = pa.array([s for s, _ in rows], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            ids = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([None if i == NO_ID else i for i in ids], pa.int64()), pa.array(np.diff(offsets)), spans,
                pa.array([k for _, k in rows], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return marked.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def _cut(data: np.ndarray, covered: list[int], names: list[int], windows: list[int]) -> tuple[list[dict], bytes]:
    """Removed runs and remaining bytes of one text."""
    if not covered and not names:
        return [], data.tobytes()
    p = Pieces(data, np.array([0, len(data)]))
    name = p.name.view(np.int64)
    edge = np.zeros(len(data) + 1, np.int64)
    whole = np.isin(name, covered)
    np.add.at(edge, p.first[whole], 1)
    np.subtract.at(edge, p.last[whole] + SPAN, 1)
    if names:
        order = np.argsort(names)
        at = order[np.minimum(np.searchsorted(names, name, sorter=order), len(names) - 1)]
        bits = np.where(np.array(names)[at] == name, np.array(windows)[at], 0)
        for k in range(SPAN - ANCHOR + 1):
            start = p.place[bits >> k & 1 == 1] - k
            np.add.at(edge, start, 1)
            np.subtract.at(edge, start + SPAN, 1)
    gone = np.cumsum(edge)[:-1] > 0
    ends = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    return [{"start": a, "stop": b} for a, b in ends.reshape(-1, 2).tolist()], data[~gone].tobytes()
