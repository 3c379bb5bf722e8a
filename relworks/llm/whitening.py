"""Whitening of embeddings by exact principal components.

Components become whole numbers, so the scatter matrix of the distinct vectors is summed exactly, in
any order and partitioning. Its characteristic polynomial is found modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem. All its roots are
real, so the changes of sign after a shift count the roots beyond a point exactly, and halving finds
each root as precisely as wanted. Components are the vectors that inverse iteration finds for
these roots. Nothing but that one matrix, as wide as a vector, leaves the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.llm.common import written
from relworks.llm.top_k import scaled
from relworks.sources.tables import read_table

#: Binary digits to which roots are found, and more than that for the vectors that belong to them.
ROOT_BITS, VECTOR_BITS = 192, 256


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sums of the products of each two columns."""
    largest = float(np.abs(x.astype(np.float64)).max(initial=0))
    if largest**2 * len(x) < 2**52:
        whole = x.astype(np.float64)
        return (whole.T @ whole).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def moments(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of rows of ``vectors`` (column x, an array of long), sums of their components and sums
    of products of each two components, all exact up to 38 digits."""
    def add_up(batches):
        total = None
        for batch in batches:
            if len(batch):
                x = _rows(batch["x"])
                found = _products(np.hstack([np.ones((len(x), 1), np.int64), x]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "v"])

    found = vectors.select("x").mapInArrow(add_up, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    wide = math.isqrt(2 * len(found))
    sums = np.zeros((wide, wide), object)
    for i, j, v in found:
        sums[i, j] = sums[j, i] = int(v)
    return (int(sums[0, 0]), sums[0, 1:].tolist(), sums[1:, 1:]) if found else (0, [], sums)


def _primes(bits: int) -> list[int]:
    """Primes below 2**31, largest first, whose product has more than ``bits`` binary digits."""
    small = [p for p in range(2, 46_341) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    below, start = [], 2**31
    while 30 * len(below) <= bits:
        start -= 1 << 16
        prime = np.ones(1 << 16, bool)
        for p in small:
            prime[-start % p::p] = False
        below += (start + np.flatnonzero(prime))[::-1].tolist()
    return below[:bits // 30 + 1]


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Matrices similar to ``a`` modulo each of ``p`` that are zero below the first subdiagonal."""
    h = np.stack([(a % q).astype(np.int64) for q in p.tolist()])
    each, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(len(a) - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1]
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(h[:, k + 1, k], p)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p2).sum(axis=2)) % p1
    return h


def characteristic_polynomial(a: np.ndarray) -> list[int]:
    """The coefficients, lowest first, of det(x - a) for a matrix of whole numbers without negative
    eigenvalues."""
    size = len(a)
    most = (1 + -(-int(np.trace(a)) // max(1, size)))**size  # no coefficient exceeds the product of 1 + eigenvalue
    primes = _primes(most.bit_length() + 1)
    p = np.array(primes, np.int64)
    h, p1, p2 = _hessenberg(a, p), p[:, None], p[:, None, None]
    # Polynomial k is that of the first k rows and columns; each follows from all before it.
    poly = np.zeros((len(p), size + 1, size + 1), np.int64)
    poly[:, 0, 0] = 1
    for k in range(size):
        down, weight = np.ones(len(p), np.int64), np.empty((len(p), k + 1), np.int64)
        for i in range(k, -1, -1):
            weight[:, i] = h[:, i, k] * down % p
            down = down * (h[:, i, i - 1] if i else 0) % p
        poly[:, k + 1, 1:] = poly[:, k, :-1]
        poly[:, k + 1] = (poly[:, k + 1] - (weight[:, :, None] * poly[:, :k + 1] % p2).sum(axis=1)) % p1
    values, modulus = [0] * (size + 1), 1
    for row, q in zip(poly[:, size].tolist(), primes):
        inverse = pow(modulus, -1, q)
        values = [v + modulus * ((r - v) * inverse % q) for v, r in zip(values, row)]
        modulus *= q
    return [v - modulus if 2 * v > modulus else v for v in values]


def roots_beyond(poly: list[int], at: int) -> int:
    """How many roots of ``poly``, all of them real, are larger than ``at``."""
    moved = list(poly)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [v > 0 for v in moved if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, most: int, shift: int) -> list[int]:
    """The ``count`` largest roots, none negative and none above ``most``, times 2**``shift``, rounded up."""
    fine = [c << shift * (len(poly) - 1 - i) for i, c in enumerate(poly)]
    roots, high = [], most << shift
    for k in range(1, count + 1):
        low = -1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_beyond(fine, middle) >= k else (low, middle)
        roots.append(high)
    return roots


def _unit(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``v`` without its part along ``others``, with length 2**VECTOR_BITS."""
    for _ in range(2):
        v = np.array([(int(c) << VECTOR_BITS + 64) // (math.isqrt(int(v @ v)) or 1) for c in v], object) >> 64
        for o in others:
            v = v - (o * (int(v @ o) >> VECTOR_BITS) >> VECTOR_BITS)
    return np.array([(int(c) << VECTOR_BITS) // (math.isqrt(int(v @ v)) or 1) for c in v], object)


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x with a @ x = b, up to a factor, for whole numbers of any size."""
    m = np.hstack([a << VECTOR_BITS, b[:, None] << VECTOR_BITS])
    for k in range(len(m)):
        pivot = k + int(np.argmax(np.abs(m[k:, k])))
        m[[k, pivot]] = m[[pivot, k]]
        m[k, k] = m[k, k] or 1
        factor = (m[k + 1:, k] << VECTOR_BITS) // m[k, k]
        m[k + 1:, k:] -= factor[:, None] * m[None, k, k:] >> VECTOR_BITS
    x = np.zeros(len(m), object)
    for k in reversed(range(len(m))):
        x[k] = ((m[k, -1] << 2 * VECTOR_BITS) - int(m[k, k + 1:-1] @ x[k + 1:])) // m[k, k]
    return x


@dataclass(frozen=True)
class Axes:
    """Principal components of ``n`` vectors with component sums ``sums``: one row of ``directions``, a
    variance and its part of all variance for each."""
    n: int
    sums: list[int]
    directions: np.ndarray
    variances: list[float]
    explained: list[float]


def principal_axes(vectors: DataFrame, count: int = 4) -> Axes:
    """The ``count`` components of ``vectors`` (column x) with the largest variances, those without
    variance left out. Each points to where its largest part is positive."""
    n, sums, products = moments(vectors)
    if not n:
        return Axes(0, [], np.zeros((0, 0)), [], [])
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))  # n squared times the covariance
    trace, size = int(np.trace(scatter)), len(sums)
    shift = max(0, ROOT_BITS - trace.bit_length())
    roots = largest_roots(characteristic_polynomial(scatter), min(count, size), trace, shift)
    found, start = [], np.random.default_rng(5).integers(1, 1 << 30, (size, 1 + count)).astype(object)
    roots = [r for r in roots if r > 0]
    for k, root in enumerate(roots):
        v = _unit(start[:, k], found)
        for _ in range(3):
            v = _unit(_solve((scatter << shift) - root * np.eye(size, dtype=int).astype(object), v), found)
        found.append(v * (1 if v[np.argmax(np.abs(v))] > 0 else -1))
    return Axes(n, sums, np.array([[float(Fraction(int(c), 1 << VECTOR_BITS)) for c in v] for v in found]).reshape(len(found), size),
                [float(Fraction(r, n * n << shift)) for r in roots], [float(Fraction(r, trace << shift)) for r in roots])


def _whitened(x: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """``x`` along the axes at unit variance, and the exact squared lengths of n * x - sums."""
    largest = (float(np.abs(x.astype(np.float64)).max(initial=0)) * axes.n + max(map(abs, axes.sums), default=0))**2 * x.shape[1]
    kind = np.int64 if largest < 2**62 else object
    centred = axes.n * x.astype(kind) - np.array(axes.sums, kind)
    return centred.astype(np.float64) @ axes.directions.T / (axes.n * np.sqrt(axes.variances)), (centred * centred).sum(axis=1)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 4) -> DataFrame:
    """Every vector along the ``count`` components with the largest variances, scaled to variance 1.

    Components c become floor(256 * c). The covariance is that of the distinct vectors, each once. One row
    for each row and component: ``id_col``, component (from 1), n (distinct vectors), deviation
    (exact squared length of n * x - sum of x), whitened, explained (the component's part of all
    variance) and identity_error (how far the covariance of what is returned, over the distinct
    vectors, is from 1 on and 0 off the diagonal, at most).

    Rows whose vector is null or has a null or non-finite component are left out; all others must
    be equally long. There are no rows for components without variance. Null and repeated ids are
    rows like any other, other columns are ignored, and an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    unique = written(rows.select("x").distinct(), "whitening")
    axes = principal_axes(unique, count)
    k = len(axes.variances)

    def project(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(_whitened(_rows(batch["x"]), axes)[0]), pa.list_(pa.float64()))], ["w"])

    error = None
    if k:
        pairs = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i in range(k) for j in range(i, k)]
        error = unique.mapInArrow(project, "w array<double>").agg(F.array_max(F.array(*pairs))).first()[0]

    def spread(batches):
        for batch in batches:
            if k and len(batch):
                whitened, deviation = _whitened(_rows(batch["x"]), axes)
                row = np.repeat(np.arange(len(batch)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                     pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0)).take(pa.array(row)), pa.array(whitened.ravel()),
                     pa.array(np.tile(axes.explained, len(batch)))], ["id", "component", "deviation", "whitened", "explained"])

    done = rows.mapInArrow(spread, f"id {dict(rows.dtypes)['id']}, component int, deviation decimal(38,0), whitened double, explained double")
    return done.select(F.col("id").alias(id_col), "component", F.lit(axes.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                       F.lit(error).cast("double").alias("identity_error"))


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the four components with the largest variances."""
    return whiten(read_table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").cast("bigint"))
