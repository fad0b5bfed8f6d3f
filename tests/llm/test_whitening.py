"""Exact sums, spectrum and whitening of made-up vectors against exact fractions and numpy."""

from fractions import Fraction

import numpy as np

from roomledger.llm.exact_spectrum import characteristic_polynomial, largest_roots, leading_components
from roomledger.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def whitened(spark, vectors, components=4):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return sorted(whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components).collect(), key=lambda r: r.vec_id)


def exact_determinant(matrix):
    rows, result = [[Fraction(int(x)) for x in row] for row in matrix], Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], result = rows[pivot], rows[k], -result
        result *= rows[k][k]
        for i in range(k + 1, len(rows)):
            factor = rows[i][k] / rows[k][k]
            rows[i] = [a - factor * b for a, b in zip(rows[i], rows[k], strict=True)]
    return result


def test_polynomial_equals_the_determinant(spark):
    x = np.random.default_rng(1).integers(-50, 50, (20, 7)).astype(object)
    matrix = x.T @ x
    polynomial = characteristic_polynomial(spark, matrix)
    for at in range(-4, 5):
        assert sum(c * at**i for i, c in enumerate(polynomial)) == exact_determinant(at * np.eye(7, dtype=int) - matrix)


def test_repeated_and_missing_directions(spark):
    shares, axes = leading_components(spark, np.diag(np.array([4, 4, 1, 9, 0], object)), 5)
    np.testing.assert_allclose(shares, [9 / 18, 4 / 18, 4 / 18, 1 / 18], rtol=1e-15)
    np.testing.assert_allclose(axes.T @ axes, np.eye(4), atol=1e-15)
    assert [round(n / 2**bits, 12) for n, bits, _ in largest_roots([0, 24, -50, 35, -10, 1], 3)] == [4, 3, 2]


def test_tiny_directions_are_found_beside_large_ones(spark):
    rng = np.random.default_rng(2)
    large = rng.integers(-10**7, 10**7, 400)
    vectors = np.stack([large, large + rng.integers(0, 2, 400), rng.integers(0, 3, 400)], axis=1) + 10**9
    rows = whitened(spark, vectors.tolist(), 3)
    z = np.array([r.whitened for r in rows])
    np.testing.assert_allclose(np.cov(z.T, bias=True), np.eye(3), atol=1e-6)
    assert rows[0].identity_error < 1e-6 and len(rows) == 400


def test_agrees_with_plain_whitening(spark):
    vectors = np.random.default_rng(3).integers(-99, 99, (200, 6)) * [9, 7, 5, 3, 2, 1] + 10**6
    rows = whitened(spark, vectors.tolist())
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (vectors - vectors.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    np.testing.assert_allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-8)
    np.testing.assert_allclose(rows[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    sums = vectors.sum(axis=0)
    assert [int(r.deviation) for r in rows] == [sum((200 * int(x) - int(s)) ** 2 for x, s in zip(v, sums, strict=True)) for v in vectors]


def test_odd_rows(spark):
    rows = whitened(spark, [[1, 2], [3, 1], [3, 1], None, [5, None], [], [7]])
    assert [r.vec_id for r in rows] == [0, 1, 2, 5, 6] and {r.n for r in rows} == {5}
    assert {len(r.whitened) for r in rows} == {2}
    assert [r.whitened for r in whitened(spark, [[4, 4], [4, 4]])] == [[], []]
    assert [(r.n, r.whitened) for r in whitened(spark, [[], []])] == [(2, []), (2, [])]
    assert whitened(spark, []) == whitened(spark, [None]) == []
