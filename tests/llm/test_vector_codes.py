"""Vector codes against a plain k-means over whole numbers, on vectors that are made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np

from panier.llm.vector_codes import EntryTree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id int"


def test_the_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 16, 60):
        entries, points = rng.integers(-3, 4, (n, 3)), rng.integers(-5, 6, (200, 3))
        squares = ((points[:, None] - entries) ** 2).sum(axis=2)
        entry, best = EntryTree(entries).nearest(points)
        assert (entry == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def _plain_codes(rows, n_parts, n_entries, rounds):
    vectors = [[math.floor(4096 * x) for x in v] for _, v in rows]
    size = len(vectors[0]) // n_parts
    codes, error = [[] for _ in rows], [0] * len(rows)
    for p in range(n_parts):
        parts = [v[p * size:(p + 1) * size] for v in vectors]
        entries = [list(x) for x in parts[:n_entries]]
        for step in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(entries)) for x in parts]
            for k in range(len(entries)) if step < rounds else ():
                own = [x for x, (_, at) in zip(parts, near) if at == k]
                if own:
                    entries[k] = [sum(c) // len(own) for c in zip(*own)]
        for i, (square, k) in enumerate(near):
            codes[i].append(k)
            error[i] += square
    return {i: (bytes(c), e) for (i, _), c, e in zip(rows, codes, error)}


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(3)
    good = [(i, [float(np.float32(rng.gauss(i % 4, 0.2))) for _ in range(8)]) for i in range(90)]
    good += [(100 + i, good[7][1]) for i in range(30)]  # copies
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [1.0] * 7 + [float("inf")]), (-5, [1.0] * 4), (-6, [])]
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in [*good, *odd]], SCHEMA)
    coded, codebooks = compress_vectors(table, n_parts=4, n_entries=6, rounds=3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == _plain_codes(good, 4, 6, 3)
    assert len(codebooks) == 4 and codebooks[0].shape == (6, 2) and coded.columns == ["vec_id", "label", "id", "code", "error"]


def test_no_vectors_give_no_codes(spark):
    coded, codebooks = compress_vectors(spark.createDataFrame([(1, None, 1, "x", 2)], SCHEMA))
    assert coded.count() == 0 and codebooks == []
