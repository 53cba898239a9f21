"""Short codes for vectors: each of their equal parts becomes the number of the
nearest entry of that part's codebook.

The codebooks are learned over all vectors by rounds of k-means in whole
numbers.  Each task arranges its vectors' parts in trees of balls: it spreads
anchors over the points, makes a subtree of each anchor's points and then joins
the closest balls up to the root.  A ball knows the sum and the number of its
points.  A round walks down from the root with a list of codebook entries that
only gets shorter; a ball with one entry left is added to it as a whole.
"""

from __future__ import annotations

import hashlib
import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.shared import stored

#: Components are stored as whole numbers of 1/SCALE.
SCALE = 4096
#: Greatest whole number of a component, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors of one tree, and points that a ball keeps without dividing them.
CHUNK, LEAF = 4096, 32


@dataclass
class Ball:
    """Points by row number, in the order of the balls that it consists of."""

    rows: np.ndarray
    inner: tuple[Ball, ...] = ()


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components rounded down to whole numbers of 1/SCALE."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _distances(points: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - place) ** 2).sum(-1))


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor of every point: each new anchor is the point farthest from its
    own one and takes over the points that it is nearer to."""
    owner, near = np.zeros(len(points), np.int64), _distances(points, points[0])
    anchors = [0]
    for anchor in range(1, count):
        far = int(near.argmax())
        if near[far] == 0:
            break
        # A point at most half the way to the new anchor from its own one stays there.
        half = _distances(points[anchors], points[far]) / 2
        open_ = np.flatnonzero(near > half[owner])
        between = _distances(points[open_], points[far])
        nearer = between < near[open_]
        owner[open_[nearer]], near[open_[nearer]] = anchor, between[nearer]
        anchors.append(far)
    return owner


def _joined(points: np.ndarray, balls: list[Ball]) -> Ball:
    """Join the two balls with the smallest common ball until one is left."""
    centre = np.array([points[b.rows].mean(0) for b in balls])
    radius = np.array([_distances(points[b.rows], c).max() for b, c in zip(balls, centre, strict=True)])
    size = np.array([float(len(b.rows)) for b in balls])
    width = np.sqrt(((centre[:, None] - centre) ** 2).sum(-1)) + radius[:, None] + radius
    np.fill_diagonal(width, np.inf)
    for _ in range(len(balls) - 1):
        a, b = np.unravel_index(int(width.argmin()), width.shape)
        balls[a] = Ball(np.concatenate([balls[a].rows, balls[b].rows]), (balls[a], balls[b]))
        middle = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        radius[a] = max(_distances(centre[a], middle) + radius[a], _distances(centre[b], middle) + radius[b])
        centre[a], size[a] = middle, size[a] + size[b]
        row = _distances(centre, middle) + radius + radius[a]
        row[np.isinf(width[a]) | (np.arange(len(row)) == b)] = np.inf
        width[a], width[:, a] = row, row
        width[b], width[:, b] = np.inf, np.inf
        last = balls[a]
    return last


def _grown(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The tree over some of the points, from the middle outwards."""
    if len(rows) <= LEAF:
        return Ball(rows)
    owner = _spread(points[rows], int(np.ceil(np.sqrt(len(rows)))))
    order = np.argsort(owner, kind="stable")
    groups = np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)
    return Ball(rows) if len(groups) == 1 else _joined(points, [_grown(points, g) for g in groups])


@dataclass
class Tree:
    """A tree of balls as arrays; the points of ball k are ``points[start[k]:stop[k]]``."""

    rows: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    inner: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> Tree:
        """The tree over all points of one part."""
        root = _grown(points.astype(np.float64), np.arange(len(points)))
        points = points[root.rows]
        balls, start, inner, k = [root], [0], [], 0
        while k < len(balls):
            first = len(balls) if balls[k].inner else -1
            inner.append((first, first + 1 if first > 0 else -1))
            place = start[k]
            for ball in balls[k].inner:
                balls.append(ball)
                start.append(place)
                place += len(ball.rows)
            k += 1
        start = np.array(start)
        stop = start + [len(b.rows) for b in balls]
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
        sums = running[stop] - running[start]
        centre = sums / (stop - start)[:, None]
        radius = np.array([_distances(points[a:b], c).max() for a, b, c in zip(start, stop, centre, strict=True)])
        return cls(root.rows, points, start, stop, np.array(inner), centre, radius, sums)

    def packed(self) -> bytes:
        """The tree as bytes."""
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Tree:
        """The tree from its bytes."""
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def owned(self, entries: np.ndarray):
        """Yield balls that belong to one entry as a whole, as ``(balls, entries)``,
        and then the other points, as ``(None, (places, entries))``; ties go to
        the lower entry."""
        apart = _distances(entries[:, None].astype(np.float64), entries)
        ball, left = np.array([0]), np.ones((1, len(entries)), bool)
        while len(ball):
            squares = ((self.centre[ball][:, None] - entries) ** 2).sum(-1)
            squares_left = np.where(left, squares, np.inf)
            best = squares_left.argmin(1)
            least = squares_left[np.arange(len(ball)), best]
            # Every point of the ball is nearer to the best entry; the margin covers rounding.
            reach = 2 * self.radius[ball][:, None] * apart[best] + 1e-9 * (squares + least[:, None] + 1)
            left &= ~(squares - least[:, None] > reach)
            one, leaf = left.sum(1) == 1, self.inner[ball, 0] < 0
            yield ball[one], best[one]
            open_ = np.flatnonzero(~one & leaf)
            if len(open_):
                size = self.stop[ball[open_]] - self.start[ball[open_]]
                place = np.repeat(self.start[ball[open_]] - np.cumsum(size) + size, size) + np.arange(size.sum())
                exact = ((self.points[place][:, None] - entries) ** 2).sum(-1)
                exact[~np.repeat(left[open_], size, 0)] = np.iinfo(np.int64).max
                yield None, (place, exact.argmin(1))
            down = np.flatnonzero(~one & ~leaf)
            ball, left = self.inner[ball[down]].ravel(), np.repeat(left[down], 2, 0)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        for balls, found in self.owned(entries):
            if balls is None:
                place, found = found
                np.add.at(sums, found, self.points[place])
                np.add.at(counts, found, 1)
            else:
                np.add.at(sums, found, self.sums[balls])
                np.add.at(counts, found, self.stop[balls] - self.start[balls])
        return sums, counts

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every point, in the points' first order."""
        code = np.zeros(len(self.points), np.int64)
        for balls, found in self.owned(entries):
            if balls is None:
                code[found[0]] = found[1]
            else:
                for a, b, entry in zip(self.start[balls], self.stop[balls], found, strict=True):
                    code[a:b] = entry
        error = ((self.points - entries[code]) ** 2).sum(-1)
        back = np.argsort(self.rows)
        return code[back], error[back]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    size = lists.value_lengths().to_numpy()
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _trees(kept: DataFrame, width: int, parts: int) -> DataFrame:
    """One row per chunk of vectors: their ids and labels, and a tree per part."""
    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK):
                ids, labels, vectors = batch.slice(a, CHUNK).columns
                points = np.split(whole_numbers(_matrix(vectors, width)), parts, 1)
                trees = [Tree.over(p).packed() for p in points]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.to_pylist()], pa.list_(c.type)) for c in (ids, labels)] + [pa.array([trees], pa.list_(pa.binary()))],
                    ["ids", "labels", "trees"])

    kind = {c: kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return kept.select("vec_id", "label", "embedding").mapInArrow(
        run, f"ids array<{kind['vec_id']}>, labels array<{kind['label']}>, trees array<binary>")


def _moved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean, rounded down, of the
    parts nearest to it; entries without parts stay."""
    def run(batches):
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.column(0):
                for part, tree in enumerate(row):
                    more, n = Tree.unpacked(tree.as_py()).totals(books[part])
                    sums[part] += more
                    counts[part] += n
        place = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (*place, sums.ravel(), np.repeat(counts.ravel(), books.shape[2]))],
            ["part", "entry", "component", "total", "n"])

    found = (trees.select("trees").mapInArrow(run, "part long, entry long, component long, total long, n long")
             .groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    books = books.copy()
    for part, entry, component, total, n in found.collect():
        books[part, entry, component] = total // n
    return books


def learned(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; the result has
    ``vec_id``, ``label``, ``code`` (entry number per part, two hex digits each)
    and ``error`` (squared distance to the coded vector in whole numbers).
    Vectors that are null or hold a null, NaN or infinite component are left
    out.  A codebook starts with the parts of the vectors with the smallest ids,
    rows with a null id last; fewer vectors than ``entries`` make it shorter.
    Vectors count as filled up with zeros to the longest one's length, rounded
    up to a multiple of ``parts``.  Rows that repeat an id are coded one by one.
    An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    start = _matrix(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width)
    books = np.stack(np.split(whole_numbers(start), parts, 1))
    trees = stored(_trees(kept, width, parts), "ball-trees")
    for _ in range(rounds if first else 0):
        books = _moved(trees, books)

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                found = [Tree.unpacked(t.as_py()).nearest(books[part]) for part, t in enumerate(batch.column(2)[k])]
                codes = ["".join(f"{c:02x}" for c in row) for row in np.stack([code for code, _ in found], 1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[k].values, batch.column(1)[k].values, pa.array(codes, pa.string()),
                     pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])

    kind = {c: kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    coded = trees.mapInArrow(run, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long")
    return coded, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error of all vectors with the same label, nulls together."""
    coded = stored(coded, "vector-codes")
    whole = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(whole, coded["label"].eqNullSafe(whole["of"])).drop("of")
