"""Whitening against numpy and plain integer arithmetic. All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tillwatch.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component int, n string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 7, "x") for i, v in vectors], SCHEMA).repartition(3)


def _leverrier(matrix) -> list[int]:
    """Characteristic polynomial by the traces of products, lowest power first."""
    size, coefficients, product = len(matrix), [1], np.identity(len(matrix), int).astype(object)
    for k in range(1, size + 1):
        product = matrix @ product
        coefficients.append(-product.trace() // k)
        product = product + coefficients[-1] * np.identity(size, int).astype(object)
    return coefficients[::-1]


def test_polynomial_and_roots_are_exact(spark):
    r = np.random.default_rng(5)
    rows = r.integers(-50, 50, (6, 8)).astype(object)
    matrix = rows.T @ rows * 10**12  # of rank 6 in 8 dimensions
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == _leverrier(matrix)
    roots = largest_roots(polynomial, 8)
    assert [count for _, count in roots] == [1] * 6
    want = np.linalg.eigvalsh(matrix.astype(float))[::-1][:6]
    assert np.allclose([float(v) for v, _ in roots], want, rtol=1e-12)


def test_equal_roots_have_orthogonal_vectors():
    # (x - 2)**3 * (x - 7) * x, whose triple root leaves the vectors open within a space.
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))[0]
    assert largest_roots([0, 56, -92, 54, -13, 1], 5)[1][1] == 3
    matrix = np.diag([2, 7, 2, 0, 2]).astype(object)
    found = null_vectors(matrix, Fraction(2 * 2**100 + 1, 2**100), 3)
    assert np.allclose(found @ found.T, np.identity(3), atol=1e-14)
    assert np.allclose(found[:, [1, 3]], 0, atol=1e-14)
    near = np.rint(turn @ np.diag([9e9, 5e9, 3e9, 2e9, 1e9]) @ turn.T).astype(int).astype(object)
    near = near + near.T
    (root, _), *_ = largest_roots(_leverrier(near), 1)
    (vector,) = null_vectors(near, root, 1)
    assert np.allclose(near.astype(float) @ vector, float(root) * vector, rtol=1e-10)


def test_equals_numpy_and_leaves_unusable_vectors_out(spark):
    r = np.random.default_rng(1)
    rows = r.normal(size=(400, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]
    rows = rows.astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(rows)] + [(3, rows[3].tolist()), (None, rows[9].tolist())]
    bad = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 4), (903, [math.nan] + [0.0] * 5), (904, [0.0] * 5 + [-math.inf])]
    got = defaultdict(list)
    for row in whiten(_table(spark, vectors + bad), components=4).orderBy("component").collect():
        got[row.vec_id].append(row)
    assert got.keys() == {i for i, _ in vectors}

    x = np.floor(64 * np.array([v for _, v in vectors], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    signs = [np.sign(got[0][c].whitened * want[0, c]) for c in range(4)]
    for (i, _), line, away in zip(vectors, want, ((n * x - sums) ** 2).sum(1)):
        found = got[i][::2] if i == 3 else got[i]
        assert [f.component for f in found] == [1, 2, 3, 4]
        assert np.allclose([f.whitened for f in found], line[:4] * signs, atol=1e-9)
        assert {int(f.deviation) for f in found} == {away} and {f.n for f in found} == {n}
        assert np.allclose([f.explained for f in found], values[::-1][:4] / values.sum(), rtol=1e-9)
        assert all(f.identity_error < 1e-9 for f in found)


def test_no_variance_gives_no_components(spark):
    assert whiten(_table(spark, [])).count() == 0
    assert whiten(_table(spark, [(1, None)])).count() == 0
    assert whiten(_table(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    assert whiten(_table(spark, [(i, [float(i), 2.0]) for i in range(5)])).count() == 5
    with pytest.raises(Exception, match="differ in their number of dimensions"):
        whiten(_table(spark, [(1, [1.0, 2.0]), (2, [1.0])]))
