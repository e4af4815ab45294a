"""Vector codes against k-means by plain comparison with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tillcast.llm import vector_codes


def plain_codes(rows, entries, rounds, parts=4):
    """Codes, errors and codebooks of (key, vector) rows."""
    whole = [(key, [math.floor(1024 * x) for x in v]) for key, v in sorted(rows)]
    width = len(whole[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in whole[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v, p: min((apart(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            chosen = [nearest(v, p)[1] for _, v in whole]
            for i in set(chosen):
                mine = [cut(v, p) for (_, v), c in zip(whole, chosen, strict=True) if c == i]
                books[p][i] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = {key: [nearest(v, p) for p in range(parts)] for key, v in whole}
    return {k: ([i for _, i in f], sum(d for d, _ in f)) for k, f in found.items()}, books


def test_codes_equal_plain_k_means(spark):
    draw = random.Random(3)
    rows = [(k, [draw.choice([-0.5, 0.25, 1.0]) + draw.gauss(0, 0.05) * (k % 3) for _ in range(8)]) for k in range(300)]
    rows += [(k, rows[k - 300][1]) for k in range(300, 340)]
    odd = [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf] + [0.0] * 7), (904, []), (905, [1.0])]
    vectors = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "vec_id long, embedding array<double>, codes string")
    found = vector_codes.compress_vectors(vectors.repartition(3), entries=20)
    expected, books = plain_codes(rows, 20, 4)
    assert {r["key"]: (r["code"], r["error"]) for r in found.vectors.collect()} == expected
    assert found.codebooks.tolist() == books
    assert found.digest() == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_rings_hold_the_nearest_entry():
    """From any centre, also with repeated entries and points on the border between two."""
    draw = np.random.default_rng(1)
    entries = draw.integers(-4, 5, (40, 2))
    points = draw.integers(-6, 7, (500, 2))
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    for centre in (draw.integers(0, 40, 500), vector_codes.first_guess(points, entries)):
        code, error = vector_codes.nearest_entries(points, entries, centre)
        assert (code == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()


def test_no_vectors_and_uneven_parts(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>")
    assert vector_codes.compress_vectors(rows.where("false")).vectors.count() == 0
    with pytest.raises(ValueError, match="cannot be cut"):
        vector_codes.compress_vectors(rows)
    one = vector_codes.compress_vectors(rows, parts=3).vectors.first()
    assert (one["code"], one["error"]) == ([0, 0, 0], 0)
