"""Whitening of integer vectors: principal components scaled to unit variance.

One pass adds up the vectors and their products exactly, so the scatter matrix has no rounding error however far the
data lie from zero.  Its components come from ``exact_spectrum``.  A second pass projects each vector, and the
covariance of what it wrote is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.exact_spectrum import leading_components
from roomledger.llm.scratch import Scratch

_EXACT = 2**53
_LONG = 2**62


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    """Lists of integers as rows of ``size`` entries; shorter ones are filled with zeros."""
    out, lengths = np.zeros((len(column), size), np.int64), np.diff(column.offsets.to_numpy())
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum over all rows of each product of two entries, as Python integers."""
    bound = len(rows) * int(max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))) ** 2)
    if bound < _EXACT:
        return (rows.astype(np.float64).T @ rows.astype(np.float64)).astype(np.int64).astype(object)
    return ((rows.T @ rows) if bound < _LONG else rows.astype(object).T @ rows.astype(object)).astype(object)


def _sums(size: int):
    """Count, sums and products of a task's vectors, taken around its first vector to keep numbers small."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin, n, sums, products = None, 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(batch.column(0), size)
                origin = rows[0].copy() if origin is None else origin
                rows -= origin
                n, sums, products = n + len(rows), sums + rows.sum(axis=0).astype(object), products + exact_products(rows)
        if n:
            origin = origin.astype(object)
            products = products + np.outer(origin, sums) + np.outer(sums, origin) + n * np.outer(origin, origin)
            values = [n, *(sums + n * origin), *products[np.triu_indices(size)]]
            yield pa.record_batch([pa.array([values], pa.list_(pa.decimal128(38, 0)))], ["sums"])
    return add


def _total(partial: DataFrame, kind: str) -> list:
    """The element-wise sum of one array column."""
    parts = partial.select(F.posexplode(partial.columns[0]).alias("at", "value")).groupBy("at").agg(F.sum("value").cast(kind).alias("value"))
    return [r.value for r in sorted(parts.collect(), key=lambda r: r.at)]  # as many as the dimensions have pairs


def _symmetric(upper: list, size: int, kind: type) -> np.ndarray:
    out = np.zeros((size, size), kind)
    out[np.triu_indices(size)] = upper
    return np.where(np.tri(size, k=-1, dtype=bool), out.T, out)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for each row of ``vectors(vec_id, vector)``.

    ``vector`` is an array of integers.  ``whitened`` holds the row's coordinates on the principal components, by falling
    variance, each divided by its standard deviation; ``explained`` the components' shares of the whole variance.
    ``deviation`` is the squared distance of n times the vector from the sum of all n vectors, exactly.
    ``identity_error`` tells how far the covariance of ``whitened`` is from the identity.

    Rows whose vector is null or misses an entry are left out.  Shorter vectors count as filled with zeros.  Repeated
    rows count each.  Directions without variance have no component, so ``whitened`` may be shorter than asked, and is
    empty where all vectors are equal.  An empty table gives an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"
    vectors = (vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
               .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")))
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not size:
        none = F.array().cast("array<double>")
        return vectors.select("vec_id", F.lit(vectors.count()).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
                              none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))
    n, *rest = map(int, _total(vectors.select("vector").mapInArrow(_sums(size), "sums array<decimal(38,0)>"), "decimal(38,0)"))
    sums = np.array(rest[:size], object)
    scatter = n * _symmetric(rest[size:], size, object) - np.outer(sums, sums)  # n * n times the covariance
    shares, axes = leading_components(spark, scatter, components)
    # A coordinate of n * vector - sums, divided by the root of the scatter's eigenvalue, has variance one.
    scale = axes / np.sqrt(np.array(shares) * float(scatter.trace())) if shares else axes

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rows_of(batch.column(1), size)
            largest = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
            away = n * (rows if largest < _LONG else rows.astype(object)) - sums.astype(np.int64 if largest < _LONG else object)
            small = size * int(np.abs(away).max(initial=0)) ** 2 < _LONG
            deviation = ((away if small else away.astype(object)) ** 2).sum(axis=1)
            whitened = away.astype(np.float64) @ scale
            yield pa.record_batch([batch.column(0), pa.array(np.full(len(rows), n)), pa.array([int(x) for x in deviation], pa.decimal128(38, 0)),
                                   pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "n", "deviation", "whitened"])

    written = scratch.write(vectors.mapInArrow(project, schema), "whitened")
    return written.withColumns({"explained": F.array(*map(F.lit, shares)).cast("array<double>"),
                                "identity_error": F.lit(_identity_error(written, len(shares), n))})


def _identity_error(written: DataFrame, size: int, n: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total = total + np.concatenate([rows.sum(axis=0), (rows.T @ rows)[np.triu_indices(size)]])
        if not np.isscalar(total):
            yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    if not size:
        return 0.0
    total = np.array(_total(written.select("whitened").mapInArrow(add, "sums array<double>"), "double")) / n
    covariance = _symmetric(total[size:], size, float) - np.outer(total[:size], total[:size])
    return float(np.abs(covariance - np.eye(size)).max())
