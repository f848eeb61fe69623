"""Vector codes against plain k-means on every part."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import vector_codes


def expected(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[math.floor(256 * x) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = points[:entries].copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[None, :, p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in set(codes[:, p]):
                own = points[codes[:, p] == e, p]
                books[e, p] = own.sum(0) // len(own)
    codes = nearest()
    errors = sum(((points[:, p] - books[codes[:, p], p]) ** 2).sum(1) for p in range(parts))
    return {r[0]: (bytes(c.tolist()).hex(), e) for r, c, e in zip(rows, codes, errors.tolist())}, books.transpose(1, 0, 2)


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_codes_equal_plain_search(spark, spread):
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(12, 8))
    vectors = [(middles[i % 12] + spread * draw.normal(size=8)).tolist() for i in range(6000)]
    vectors[3] = vectors[2]  # equal starting entries
    vectors[4:8] = [None, [1.0] * 7 + [None], [math.inf] * 8, [math.nan] * 8]
    vectors += [vectors[0]] * 500
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress(table.repartition(2), parts=4, entries=20)
    want, want_books = expected(rows, 4, 20, 2)
    got = vector_codes.with_label_error(codes).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert (books == want_books).all()
    for label in (None, 1, 2):
        total = sum(want[i][1] for i, _, own in rows if own == label and i in want)
        assert {r.label_error for r in got if r.label == label} == {total}


def test_no_vectors_and_uneven_ones(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema))
    assert codes.count() == 0 and books.size == 0
    codes, books = vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (1, [1.0], 2), (None, [], 2)], schema), parts=2)
    assert books.shape == (2, 3, 2)
    assert all(r.error == 0 for r in codes.collect())


def test_balls_with_one_entry_left_are_not_opened():
    points = np.floor(np.concatenate([np.random.default_rng(i).normal(1000 * i, 5, (1000, 3)) for i in range(4)]))
    runs = list(vector_codes.owned(vector_codes.metric_tree(points), points[::1000]))
    assert sum(len(start) for start, *_ in runs) < 50
    assert sum((stop - start).sum() for start, stop, *_ in runs) == len(points)
