import hashlib
import random

import numpy as np
import pytest
from newsignal.llm.vector_codes import build_tree, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, size int, codes string, kept string"


def plain_codes(rows, n_parts, n_entries, rounds):
    """Codes and errors by id, and the codebooks, from comparing all parts with all entries."""
    ids = [i for i, _ in rows]
    parts = np.floor(np.array([v for _, v in rows], float) * 1024).astype(np.int64).reshape(len(rows), n_parts, -1)
    books = [parts[:n_entries, p].copy() for p in range(n_parts)]
    for step in range(rounds + 1):
        apart = [((parts[:, p, None] - books[p]) ** 2).sum(2) for p in range(n_parts)]
        codes = [a.argmin(1) for a in apart]
        if step < rounds:
            for p, k in ((p, k) for p in range(n_parts) for k in range(len(books[p]))):
                mine = parts[codes[p] == k, p]
                if len(mine):
                    books[p][k] = mine.sum(0) // len(mine)
    errors = sum(a.min(1) for a in apart)
    return {i: ([int(c[r]) for c in codes], int(errors[r])) for r, i in enumerate(ids)}, books


def test_trees_find_the_nearest_entries():
    r = np.random.default_rng(2)
    for spread, size in ((2, 900), (300, 900), (40, 1), (1, 300)):
        middles = r.integers(-900, 900, (7, 5))
        points = (middles[r.integers(0, 7, size)] + r.integers(-spread, spread + 1, (size, 5))).astype(float)
        entries = points[r.integers(0, size, 60)].astype(np.int64)
        tree = build_tree(points)
        codes, counts, sums = nearest_entries(tree, entries)
        want = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (codes == want[tree.order]).all() and (counts == np.bincount(want, minlength=60)).all()
        assert all((sums[k] == points[want == k].sum(0)).all() for k in range(60))


def test_codes_equal_a_plain_search(spark):
    r = random.Random(4)
    near = [[r.uniform(-0.5, 0.5) for _ in range(8)] for _ in range(9)]
    rows = [(i * 3, [x + r.gauss(0, 0.02) * r.choice([0, 1]) for x in r.choice(near)]) for i in range(600)]
    rows = [(i, np.float32(v).tolist()) for i, v in rows]
    table = spark.createDataFrame([(i, v, None, None, None, None) for i, v in rows], SCHEMA).repartition(5)
    found = compress_vectors(table, n_entries=20, rounds=3)
    codes, books = plain_codes(rows, 4, 20, 3)
    assert {x.vec_id: (list(x.codes), x.error) for x in found.rows.collect()} == codes
    assert (found.codebooks[8] == np.stack(books)).all()
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    assert {x[0] for x in found.rows.select(found.digest()).collect()} == {digest}


def test_odd_vectors(spark):
    sound = [0.5, -0.25, 0.125, 1.0]
    rows = [(1, sound), (2, None), (3, [0.1, None, 0.2, 0.3]), (4, [float("nan")] * 4), (5, [float("inf")] * 4), (6, [0.0] * 4), (7, sound), (7, sound), (None, sound), (8, [1.0] * 6), (9, []), (10, [1e9] * 4)]
    table = spark.createDataFrame([(i, v, 3, 0, "x", "y") for i, v in rows], SCHEMA)
    found = compress_vectors(table, keep=("label", "kept")).rows.collect()
    assert sorted((x.vec_id or 0, x.n_components, x.error) for x in found) == [(0, 4, 0), (1, 4, 0), (6, 4, 0), (7, 4, 0), (7, 4, 0), (8, 6, 0), (9, 0, 0)]
    assert {(x.label, x.kept) for x in found} == {(3, "y")}
    assert compress_vectors(table.limit(0)).rows.count() == 0
    assert next(x.codes for x in found if x.vec_id == 7) == pytest.approx([0, 0, 0, 0])
