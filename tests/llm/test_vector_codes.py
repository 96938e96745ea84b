"""Vector codes against plain rounds that compare every vector with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paddock.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def brute_force(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """{vec_id: (codes, error)} and the codebooks, in Python's whole numbers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in sorted(rows, key=lambda r: r[0])}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(point: list, book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, points in members.items():
                book[k] = [sum(x) // len(points) for x in zip(*points)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(e for e, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("scale,entries", [(0.2, 70), (40_000.0, 40), (0.002, 40)])
def test_codes_equal_brute_force(spark, scale, entries):
    """Invented clusters; the wide ones exceed a double's digits, the narrow ones are full of ties."""
    pick = np.random.default_rng(8)
    points = (pick.normal(size=(9, 8))[pick.integers(0, 9, 500)] + 0.4 * pick.normal(size=(500, 8))) * scale
    rows = [(int(i), [float(x) for x in v], 1, "x") for i, v in zip(pick.permutation(500), points.astype(np.float32))]
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA), 4, entries, 4)
    expected, expected_books = brute_force(rows, 4, entries, 4)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected


def test_codes_of_odd_rows(spark):
    """Unusable vectors are left out; ids may be missing or repeated; few vectors make few entries."""
    rows = [(1, [0.5, 1.0, 2.0], None, None), (1, [0.5, 1.0, 2.0], 2, "x"), (None, [-0.5, 0.0, 0.0], 1, "x"), (2, None, 1, "x"),
            (3, [], 1, "x"), (4, [None, 1.0, 1.0], 1, "x"), (5, [float("nan")] * 3, 1, "x"), (6, [float("inf")] * 3, 1, "x"),
            (7, [1.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    coded, books = vector_codes(table)
    assert books.shape == (4, 3, 1) and books[0].ravel().tolist() == [512, 512, -512]
    assert sorted((r.vec_id or 0, r.label or 0, r.codes, r.error) for r in coded.collect()) == [
        (0, 1, [2, 2, 2, 0], 0), (1, 0, [0, 0, 0, 0], 0), (1, 2, [0, 0, 0, 0], 0)]
    coded, books = vector_codes(table.where("vec_id = 2"))
    assert coded.count() == 0 and books.size == 0
