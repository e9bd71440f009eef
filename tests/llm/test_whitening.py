"""Whitened vectors against exact whole-number sums and numpy's own eigenvectors."""

import math
from fractions import Fraction

import numpy as np

from linkrank.llm import whitening


def test_factor_and_rotation_give_the_eigenvectors():
    make = np.random.default_rng(2)
    for size, rank in ((1, 1), (2, 2), (7, 7), (7, 3), (20, 20)):
        data = make.normal(size=(rank, size)) * 10.0 ** make.integers(-4, 4, (rank, 1))
        matrix = data.T @ data
        factor = whitening.pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, rtol=1e-9, atol=1e-9 * matrix.max())
        columns = whitening.orthogonal_columns(factor)
        want = np.linalg.eigvalsh(matrix)[::-1][: columns.shape[1]]
        assert np.allclose((columns**2).sum(0), want, rtol=1e-6, atol=1e-9 * want[0])
        unit = columns / np.linalg.norm(columns, axis=0)
        assert np.allclose(unit.T @ unit, np.eye(columns.shape[1]), atol=1e-9)
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_vectors_match_plain_numpy(spark):
    make = np.random.default_rng(7)
    data = make.normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5]) + 40
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [(900 + i, data[0].tolist(), "x") for i in range(50)] + [(900, data[1].tolist(), "x")]
    bad = [None, [], [None] * 6, [1.0] * 5 + [float("nan")], [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    rows += [(2000 + i, v, "x") for i, v in enumerate(bad)] + [(None, data[2].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = whitening.whiten(frame).collect()
    whole = np.floor(256 * data).astype(np.int64)
    n, sums = len(whole), whole.sum(0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (whole - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 4 * (300 + 51 + 1)
    source = {i: i for i in range(300)} | {900 + i: 0 for i in range(1, 50)} | {None: 2}
    sign = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(np.cov(whole.T, bias=True)), rel_tol=1e-9)
        if r.vec_id in source:
            at = source[r.vec_id]
            assert math.isclose(r.whitened, sign[r.component] * want[at, r.component - 1], abs_tol=1e-8)
            assert r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[at], sums))


def test_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 6.0]), (3, [-2.0, -4.0])], schema)
    assert sorted((r.vec_id, r.component) for r in whitening.whiten(line).collect()) == [(1, 1), (2, 1), (3, 1)]
    # Numbers beyond a long: the deviation has no room, the rest stays finite.
    huge = spark.createDataFrame([(1, [1e300, 1.0]), (2, [-5.0, 3.0]), (3, [2e9, -1.0])], schema)
    assert all(r.deviation is None and math.isfinite(r.whitened) for r in whitening.whiten(huge).collect() if r.vec_id == 1)


def test_sums_of_large_numbers_are_exact(spark):
    data = [[2.0**40 + i, -(2.0**41) - i] for i in range(50)]
    frame = spark.createDataFrame([(v,) for v in data], "embedding array<double>")
    model = whitening.fit(frame, 2)
    assert model.sums == [int(sum(Fraction(256 * v[k]) for v in data)) for k in range(2)]
