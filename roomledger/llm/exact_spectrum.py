"""Eigenvalues and eigenvectors of an integer scatter matrix, without rounding until the end.

The characteristic polynomial is computed modulo many primes, each by reduction to Hessenberg form, and put together by
the Chinese remainder theorem.  All its roots are real and none is negative, so the number of roots above a value is
the number of sign changes of the polynomial shifted to it.  Counting isolates the roots, and signs refine them.  A
component is what the matrix less its root sends to zero; inverse iteration in fixed-point numbers finds it.

Primes and roots are shared out to tasks.  The driver holds the matrix, the polynomial and the roots, whose size depends
on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_PRIMES_BELOW = 2**31
_ROOT_BITS = 100
_VECTOR_BITS = 256


def primes(product_over: int) -> list[int]:
    """The largest primes below 2**31, as many as it takes for their product to exceed the given number."""
    sieve = np.ones(46_342, bool)
    sieve[:2] = False
    for i in range(2, 216):
        sieve[i * i::i] &= not sieve[i]
    small, found, product, candidate = np.flatnonzero(sieve), [], 1, _PRIMES_BELOW - 1
    while product <= product_over:
        if (candidate % small).all():
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, the constant first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        pivot = k + 1 + pivots[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    below = np.ones(size, np.int64)
    for m in range(1, size + 1):
        if m > 1:
            below[:m - 1] = below[:m - 1] * h[m - 1, m - 2] % prime
        factors = h[:m, m - 1] * below[:m] % prime
        leading[m, 1:] = leading[m - 1, :-1]
        leading[m] = (leading[m] - (factors[:, None] * leading[:m] % prime).sum(axis=0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), the constant first, for a symmetric matrix of integers without negative roots."""
    size, trace = len(matrix), int(matrix.trace())
    largest = max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))  # of roots with this sum
    moduli = primes(2 * largest)
    entries = [int(x) for x in matrix.ravel()]

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array(entries, object).reshape(size, size)
        for batch in batches:
            found = [polynomial_modulo(own, moduli[i]) for i in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "residues"])

    tasks = min(len(moduli), 2 * spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(moduli), 1, tasks).mapInArrow(residues, "id long, residues array<long>").collect()
    product, coefficients = 1, np.zeros(size + 1, object)
    for row in rows:
        prime = moduli[row.id]
        inverse = pow(product % prime, -1, prime)
        coefficients += product * ((np.array(row.residues, object) - coefficients) * inverse % prime)
        product *= prime
    return [int(c) - product if 2 * c > product else int(c) for c in coefficients]


def _roots_above(polynomial: np.ndarray, value: int) -> int:
    """How many roots exceed a positive value, all roots being real."""
    scaled = polynomial * np.array([value**i for i in range(len(polynomial))], object)
    for i in range(len(scaled) - 1):  # replaces x by x + 1
        scaled[i:] = np.cumsum(scaled[i:][::-1])[::-1]
    signs = [c > 0 for c in scaled if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int, int]]:
    """``(numerator, bits, multiplicity)`` of the ``count`` largest positive roots: numerator / 2**bits, falling.

    The last root may bring the sum of multiplicities above ``count``.  Roots that agree to 100 bits are one.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    degree = len(polynomial) - 1
    if not degree:
        return []
    # The smallest root is at least the ratio of the two lowest coefficients, which tells how finely to look.
    bits = max(0, _ROOT_BITS + 2 + abs(polynomial[1]).bit_length() - abs(polynomial[0]).bit_length())
    scaled = np.array([c << bits * (degree - i) for i, c in enumerate(polynomial)], object)

    def sign(value: int) -> int:
        total = 0
        for c in scaled[::-1]:
            total = total * value + c
        return (total > 0) - (total < 0)

    top = abs(int(scaled[-2])) + 1  # the sum of all roots
    found, open_ = [], [(0, top, degree, 0)]
    while open_:
        low, high, above_low, above_high = open_.pop()
        roots = above_low - above_high
        if not roots or above_high >= count:
            continue
        if (high - low) << _ROOT_BITS <= high:
            found.append(((low + high) // 2, bits, roots))
        elif roots == 1:
            while (high - low) << _ROOT_BITS > high and high - low > 1:
                middle = (low + high) // 2
                if sign(middle) == (-1) ** above_low:
                    low = middle
                else:
                    high = middle
            found.append((high, bits, 1))
        else:
            middle = (low + high) // 2 if high < 4 * low else 1 << (low.bit_length() + high.bit_length() - 1) // 2
            above = _roots_above(scaled, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return sorted(found, reverse=True)


def null_space(matrix: np.ndarray, root: int, bits: int, multiplicity: int) -> np.ndarray:
    """Orthonormal eigenvectors of an integer matrix for the root ``root / 2**bits``, one per column."""
    size, one = len(matrix), 1 << _VECTOR_BITS
    shifted = matrix * (1 << bits) - np.diag(np.full(size, root, object))
    unit = max(1, int(np.abs(shifted).max()))
    shifted = shifted * one // unit
    vectors = np.random.default_rng(1).integers(1, 1 << 30, (size, multiplicity)).astype(object) << (_VECTOR_BITS - 30)
    for _ in range(2):
        left, right = shifted.copy(), vectors
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, pivot]], right[[k, pivot]] = left[[pivot, k]], right[[pivot, k]]
            left[k, k] = left[k, k] or 1  # an exact root leaves nothing: the smallest number stands in
            factors = (left[k + 1:, k, None] << _VECTOR_BITS) // left[k, k]
            left[k + 1:, k:] -= factors * left[k, k:] >> _VECTOR_BITS
            right[k + 1:] -= factors * right[k] >> _VECTOR_BITS
        vectors = right.copy()
        for k in reversed(range(size)):
            known = (left[k, k + 1:, None] * vectors[k + 1:] >> _VECTOR_BITS).sum(axis=0) if k + 1 < size else 0
            vectors[k] = ((right[k] - known) << _VECTOR_BITS) // left[k, k]
        for i in range(multiplicity):  # orthogonal to those before, of length one
            for j in range(i):
                vectors[:, i] -= vectors[:, j] * int((vectors[:, i] * vectors[:, j]).sum() >> _VECTOR_BITS) >> _VECTOR_BITS
            vectors[:, i] = vectors[:, i] * one // max(1, int(np.abs(vectors[:, i]).max()))
            length = max(1, isqrt(int((vectors[:, i] ** 2).sum())))
            vectors[:, i] = vectors[:, i] * one // length
    return np.array([[x / one for x in row] for row in vectors], np.float64)


def leading_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest positive eigenvalues as shares of the trace, falling, and their unit eigenvectors as columns.

    ``matrix`` is a symmetric integer matrix (of Python integers) without negative eigenvalues; there are fewer than
    ``count`` components if its rank is smaller.
    """
    if not matrix.size or not matrix.trace():
        return [], np.empty((len(matrix), 0))
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    size, trace, entries = len(matrix), int(matrix.trace()), [int(x) for x in matrix.ravel()]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array(entries, object).reshape(size, size)
        for batch in batches:
            found = [null_space(own, *roots[i]).T.tolist() for i in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.list_(pa.float64())))], ["id", "vectors"])

    rows = spark.range(0, len(roots), 1, len(roots)).mapInArrow(vectors, "id long, vectors array<array<double>>").collect()
    rows.sort(key=lambda r: r.id)
    shares = [numerator / (trace << bits) for (numerator, bits, n) in roots for _ in range(n)]
    return shares[:count], np.array([v for r in rows for v in r.vectors][:count]).T
