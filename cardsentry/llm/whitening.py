"""Whitening of embeddings by exact principal components.

Vectors become whole numbers, so their scatter matrix is exact whatever the
order in which executors add it up.  Its eigenvalues are the roots of its
characteristic polynomial, which is found exactly too: modulo one prime at a
time, by reduction to Hessenberg form, and put together by Chinese remaindering.
All roots are real, so Descartes' rule counts those above a number exactly,
and halving intervals isolates each root to any precision.  Components span
the null spaces of the matrix less its eigenvalues, found by inverse iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cardsentry.session import materialize

LIMB, ROWS = 20, 1 << 14  # numbers of 20 bits; the products of so many rows add up exactly in doubles
PART, PARTS = 40, 5  # sums travel as five numbers of 40 bits
MOST = 2.0**62


def whole_vectors(column: pa.Array, scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, rows, floor(scale * vector)`` for each length among the complete, finite vectors of a list column."""
    size = np.asarray(pc.fill_null(pc.list_value_length(column), 0)).astype(np.int64)
    flat = column.flatten()
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)
    start = np.cumsum(size) - size
    for length in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == length)
        with np.errstate(invalid="ignore", over="ignore"):
            found = np.floor(scale * values[start[rows][:, None] + np.arange(length)])
        fine = (np.abs(found) < MOST).all(1)  # false for NaN, which nulls are here
        if fine.any():
            yield length, rows[fine], found[fine].astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in whole numbers of any size."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), ROWS):
        rest, limbs = x[at : at + ROWS], []
        while rest.any():
            low = ((rest + (1 << LIMB - 1)) & ((1 << LIMB) - 1)) - (1 << LIMB - 1)
            limbs.append(low.astype(np.float64))
            rest = (rest - low) >> LIMB
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def _sums(embeddings: DataFrame, vector: str, scale: float) -> DataFrame:
    """``size, cell`` and the parts of a sum: the products of all pairs of dimensions, then each dimension, then the count."""

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in whole_vectors(batch.column(0), scale):
                found = exact_products(np.column_stack([x, np.ones(len(x), np.int64)]))
                totals[size] = totals.get(size, 0) + found
        for size, found in totals.items():
            cells = found[np.triu_indices(size + 1)]
            parts = [pa.array([int(v) >> PART * k & (1 << PART) - 1 for v in cells], pa.int64()) for k in range(PARTS - 1)]
            parts.append(pa.array([int(v) >> PART * (PARTS - 1) for v in cells], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(cells)), pa.array(range(len(cells))), *parts], names=names)

    names = ["size", "cell", *(f"p{k}" for k in range(PARTS))]
    found = embeddings.select(F.col(f"`{vector}`").alias("v")).mapInArrow(run, ", ".join(f"{n} long" for n in names))
    return found.groupBy("size", "cell").agg(*[F.sum(n).alias(n) for n in names[2:]])


def exact_scatter(embeddings: DataFrame, vector: str, scale: float) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count ``n``, sums ``S`` and scatter ``n * sum(x x') - S S'`` of the whole-number vectors, all exact.

    Vectors of the commonest length count (of the longer on ties); None
    without any.  What reaches the driver grows with the length only.
    """
    sums = materialize(_sums(embeddings, vector, scale), "scatter")
    last = (F.col("size") + 1) * (F.col("size") + 2) / 2 - 1
    best = sums.filter(F.col("cell") == last).orderBy(F.desc("p1"), F.desc("p0"), F.desc("size")).first()
    if best is None:
        return None
    size, full = best["size"], np.zeros((best["size"] + 1,) * 2, object)
    rows = sums.filter(F.col("size") == size).collect()
    i, j = np.triu_indices(size + 1)
    for r in rows:
        full[i[r["cell"]], j[r["cell"]]] = full[j[r["cell"]], i[r["cell"]]] = sum(r[f"p{k}"] << PART * k for k in range(PARTS))
    n, total = full[-1, -1], full[:-1, -1]
    return n, total, n * full[:-1, :-1] - np.outer(total, total)


def primes_below(limit: int) -> Iterator[int]:
    """Primes below ``limit`` (at most 2 ** 31), falling."""
    root = math.isqrt(limit)
    sieve = np.ones(root + 1, bool)
    sieve[:2] = False
    for k in range(2, math.isqrt(root) + 1):
        sieve[k * k :: k] = False
    few = np.flatnonzero(sieve)
    for k in range(limit - 1, 1, -1):
        if (k % few[few < k]).all():
            yield k


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of a matrix of whole numbers modulo each prime, highest power first."""
    d, many = len(matrix), np.arange(len(primes))
    p = primes.astype(np.int64)
    q, r = p[:, None], p[:, None, None]
    h = np.stack([(matrix % int(k)).astype(np.int64) for k in primes])
    for k in range(1, d - 1):  # clear column k - 1 below its subdiagonal
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        rows = h[many, pivot].copy()
        h[many, pivot], h[:, k] = h[:, k].copy(), rows
        columns = h[many, :, pivot].copy()
        h[many, :, pivot], h[:, :, k] = h[:, :, k].copy(), columns
        inverse = np.array([pow(int(x), -1, int(m)) if x else 0 for x, m in zip(h[:, k, k - 1], p)], np.int64)
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % q
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None, :] % r) % r
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None, :] % r).sum(2)) % q
    found = np.zeros((len(p), d + 1, d + 1), np.int64)  # of each leading block; lowest power first
    found[:, 0, 0] = 1
    for k in range(1, d + 1):
        new = np.zeros((len(p), d + 1), np.int64)
        new[:, 1:] = found[:, k - 1, :-1]
        chain, factors = np.ones(len(p), np.int64), np.empty((len(p), k), np.int64)
        for i in range(k - 1, -1, -1):
            factors[:, i] = h[:, i, k - 1] * chain % p
            if i:
                chain = chain * h[:, i, i - 1] % p
        found[:, k] = (new - (factors[:, :, None] * found[:, :k] % r).sum(1)) % q
    return found[:, d, ::-1]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, of a positive semidefinite matrix; each task takes some primes."""
    d, trace = len(scatter), int(np.trace(scatter))
    bound = 2 * (1 + -(-trace // d)) ** d  # the coefficients' sizes add up to the product of all 1 + eigenvalue
    primes, product = [], 1
    for p in primes_below(1 << 31):
        primes.append(p)
        product *= p
        if product > 2 * bound:
            break

    def run(frames):
        for frame in frames:
            for at in range(0, len(frame), 16):
                part = frame[at : at + 16]
                yield part.assign(residues=list(polynomial_modulo(scatter, part["prime"].to_numpy())))

    import pandas as pd

    table = spark.createDataFrame(pd.DataFrame({"prime": primes}), "prime long").repartition(max(1, min(len(primes) // 16, d // 8)))
    total = [0] * (d + 1)
    for row in table.mapInPandas(run, "prime long, residues array<long>").collect():
        rest = product // row["prime"]
        unit = rest * pow(rest, -1, row["prime"])
        total = [(t + unit * x) % product for t, x in zip(total, row["residues"])]
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with real roots only are larger than ``x``, repeated ones counted each time."""
    c = list(polynomial)
    for end in range(len(c), 1, -1):  # shift by x, then Descartes' rule of signs
        for j in range(1, end):
            c[j] += x * c[j - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, bound: int, bits: int = 110) -> tuple[list[int], int]:
    """The ``most`` largest roots rounded up, times 2 ** shift, and that shift: ``bound``, above all roots, gets ``bits`` bits."""
    shift = max(0, bits - bound.bit_length())
    scaled = [c << shift * i for i, c in enumerate(polynomial)]
    known = {-1: len(polynomial) - 1, bound << shift: 0}
    found = []
    for k in range(1, most + 1):
        low = max(x for x, n in known.items() if n >= k)
        high = min(x for x, n in known.items() if n < k)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] >= k else (low, middle)
        found.append(high)
    return found, shift


def null_space(matrix: np.ndarray, size: int, bits: int = 256) -> np.ndarray:
    """``size`` orthonormal vectors that a nearly singular matrix of whole numbers all but removes, by inverse iteration."""
    d = len(matrix)
    a, order = matrix.astype(object).copy(), np.arange(d)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        if k + 1 < d:
            a[k + 1 :, k] = (a[k + 1 :, k] << bits) // a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :]) >> bits
    start = np.random.default_rng(1).normal(size=(d, size))
    for _ in range(3):
        x = np.array([[int(v * 2**53) << bits for v in row] for row in start], object)[order]
        for k in range(d):
            x[k] -= sum((a[k, i] * x[i] >> bits for i in range(k)), 0 * x[k])
        for k in range(d - 1, -1, -1):
            x[k] = ((x[k] - sum((a[k, i] * x[i] >> bits for i in range(k + 1, d)), 0 * x[k])) << bits) // a[k, k]
        top = [max(1, *(abs(v) for v in column)) for column in x.T]
        start = np.linalg.qr(np.array([[float(Fraction(v, t)) for v, t in zip(row, top)] for row in x]))[0]
    return start


@dataclass
class Whitening:
    """Principal components of whole-number vectors, the strongest first.

    ``components`` has one column each, already divided by the root of its
    variance; ``explained`` is its share of all variance.
    """

    n: int
    total: list[int]
    components: np.ndarray
    explained: list[float]
    identity_error: float


def fit(embeddings: DataFrame, vector: str, components: int, scale: float = 1024) -> Whitening | None:
    """Fit on all vectors that are complete and finite; None if there are none.

    Components without variance are left out, so equal vectors have none.
    """
    found = exact_scatter(embeddings, vector, scale)
    if found is None:
        return None
    n, total, scatter = found
    d, trace = len(total), int(np.trace(scatter))
    if not trace:
        return Whitening(n, total.tolist(), np.zeros((d, 0)), [], 0.0)
    polynomial = characteristic_polynomial(embeddings.sparkSession, scatter)
    rank = d - next(i for i, c in enumerate(reversed(polynomial)) if c)
    roots, shift = largest_roots(polynomial, min(components, rank), trace + 1)
    unit, vectors, at = np.eye(d, dtype=int).astype(object), [], 0
    while at < len(roots):
        same = sum(abs(r - roots[at]) <= 1 for r in roots[at:])
        scaled = [c << shift * i for i, c in enumerate(polynomial)]
        alike = roots_above(scaled, roots[at] - 2) - roots_above(scaled, roots[at] + 1)
        vectors.append(null_space((scatter << shift) - roots[at] * unit, max(same, alike))[:, :same])
        at += same
    variance = [float(Fraction(r, n * n << shift)) for r in roots]
    whitener = np.column_stack(vectors) / np.sqrt(variance)
    covariance = np.array([[float(Fraction(v, n * n)) for v in row] for row in scatter])
    error = np.abs(whitener.T @ covariance @ whitener - np.eye(len(roots))).max()
    return Whitening(n, total.tolist(), whitener, [float(Fraction(r, trace << shift)) for r in roots], float(error))


def apply(embeddings: DataFrame, vector: str, whitening: Whitening | None, scale: float = 1024) -> DataFrame:
    """``whitened`` (one number per component) and ``deviation`` in place of ``vector``, for vectors that took part in the fit.

    ``deviation`` is the sum of squares of ``n * x - S``, exact, and null where
    it exceeds a long.  Other columns pass through, except those named like the results.
    """
    new = T.StructType.fromDDL("deviation long, whitened array<double>")
    kept = [c for c in embeddings.columns if c != vector and c.lower() not in new.names]
    out = T.StructType([embeddings.schema[c] for c in kept] + new.fields)
    if whitening is None:
        return embeddings.sparkSession.createDataFrame([], out)
    n, total = whitening.n, whitening.total

    def run(batches):
        for batch in batches:
            for size, rows, x in whole_vectors(batch.column("_vector"), scale):
                if size != len(total):
                    continue
                fits = 2 * max(n * int(np.abs(x).max(initial=0)), *map(abs, total), 1) < math.isqrt((1 << 63) // size)
                away = x * n - np.array(total) if fits else x.astype(object) * n - np.array(total, object)
                square = (away * away).sum(1)
                white = (away / n).astype(np.float64) @ whitening.components
                arrays = [batch.column(c).take(pa.array(rows)) for c in kept]
                arrays.append(pa.array([v if v < 1 << 63 else None for v in square.tolist()], pa.int64()))
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())))
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return embeddings.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{vector}`").alias("_vector")).mapInArrow(run, out)
