"""Vector codes against k-means that compares every point with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aquaflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error int"


def brute(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks in plain Python numbers."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    if not kept:
        return {}, []
    width = -(-max(1, *(len(r[1]) for r in kept)) // parts)
    cut = {r[0]: [[math.floor(4096 * x) for x in [*r[1], *[0.0] * (parts * width - len(r[1]))]][p * width:(p + 1) * width]
                  for p in range(parts)] for r in kept}

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), k) for k, e in enumerate(book))

    books = [[cut[r[0]][p] for r in kept[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = [[] for _ in book]
            for v in cut.values():
                mine[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(mine, book, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, books


def made_up_vectors(n, length, seed=3):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(9, length))
    rows = [(i, (middle[i % 9] + rng.normal(size=length) / 4).round(2).tolist(), [0, 1, None][i % 3], "x", 1) for i in range(n)]
    copies = [(n + i, rows[0][1], 7, "x", 1) for i in range(n // 3)]
    odd = [(-1, None, 1, None, None), (-2, [0.5, None], 1, None, None), (-3, [math.nan] * length, 1, None, None),
           (-4, [-math.inf] * length, 1, None, None), (-5, [], None, None, None), (-6, [0.25, -0.25], 1, None, None)]
    return rows + copies + odd


@pytest.mark.parametrize("n, length", [(300, 24), (700, 13), (5, 8), (0, 8)])
def test_codes_match_plain_k_means(spark, n, length):
    rows = made_up_vectors(n, length)
    coded, books = vector_codes.learned(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, want_books = brute(rows)
    assert books.tolist() == want_books
    found = vector_codes.with_label_errors(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == len(want)
    label = {r[0]: r[2] for r in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in want.items() if label[i] == r.label)


def test_tables_without_usable_vectors(spark):
    rows = [(1, None, 1, None, None), (2, [math.nan], None, None, None)]
    assert vector_codes.learned(spark.createDataFrame(rows, SCHEMA))[0].count() == 0
    assert vector_codes.learned(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_repeated_and_missing_ids_are_coded_one_by_one(spark):
    rows = [(1, [0.5] * 8, 1, None, None)] * 3 + [(None, [0.75] * 8, None, None, None)]
    coded = vector_codes.learned(spark.createDataFrame(rows, SCHEMA))[0].collect()
    assert sorted((r.vec_id or 0, r.error) for r in coded) == [(0, 0), (1, 0), (1, 0), (1, 0)]


def test_a_ball_goes_to_one_entry_only_when_all_its_points_do():
    points = np.random.default_rng(1).integers(-50, 50, (2000, 3))
    tree, entries = vector_codes.Tree.over(points), points[:16]
    assert len(tree.start) > 100
    squares = ((points[:, None] - entries) ** 2).sum(-1)
    code, error = tree.nearest(entries)
    assert (code == squares.argmin(1)).all() and (error == squares.min(1)).all()
    sums, counts = tree.totals(entries)
    assert counts.sum() == len(points) and (sums.sum(0) == points.sum(0)).all()
