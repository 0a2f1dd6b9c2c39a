"""Whiten integer vectors on their leading principal components, exactly where numbers decide.

Spark adds up the scatter matrix of the centred vectors in whole numbers.  Its
characteristic polynomial is found modulo many primes, one group of primes a
task, by reduction to Hessenberg form, and put together by Chinese
remaindering.  All roots of that polynomial are real, so Descartes' rule
counts those above any point exactly: that isolates the largest roots, and
bisection refines them far beyond double precision.  Inverse iteration on the
shifted matrix gives the vectors that it maps to zero: the components.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary digits to which roots are refined, relative to the sum of all roots, and decimal digits of inverse iteration.
ROOT_BITS, DIGITS = 160, 90
#: Primes that one task works on together.
TOGETHER = 16
_WHOLE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Components:
    """Leading principal components of ``n`` integer vectors."""

    n: int
    sums: list[int]              # of each dimension
    variances: np.ndarray        # falling
    explained: np.ndarray        # share of the total variance
    vectors: np.ndarray          # one unit vector a column


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, dims)


def _products(y: np.ndarray) -> np.ndarray:
    """Exact ``y' y`` of whole numbers."""
    top = int(np.abs(y).max(initial=0))
    if top * top * len(y) < 1 << 53:  # every partial sum is exact in doubles
        real = y.astype(np.float64)
        return (real.T @ real).astype(np.int64).astype(object)
    return y.astype(object).T @ y.astype(object)


def scatter(vectors: DataFrame, vector: str, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Count, sums by dimension, and ``n^2`` times the covariance matrix, all exact.

    The second pass subtracts the whole part of the mean before it multiplies;
    what the fraction adds is corrected in the end.
    """
    x = vectors.select(F.col(vector).alias("x"))
    first = x.agg(F.count("*"), *[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(dims)]).first()
    n, sums = first[0], [int(s or 0) for s in first[1:]]
    if not n:
        return 0, sums, np.zeros((dims, dims), object)
    whole, upper = np.array([s // n for s in sums], np.int64), np.triu_indices(dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims), object)
        for batch in batches:
            total = total + _products(_matrix(batch.column(0), dims) - whole)
        yield pa.record_batch([pa.array(np.arange(len(upper[0])), pa.int32()), pa.array([Decimal(int(v)) for v in total[upper]], _WHOLE)], ["at", "s"])

    found = x.mapInArrow(add, "at int, s decimal(38,0)").groupBy("at").agg(F.sum("s").alias("s")).collect()  # dims^2 / 2 numbers
    out = np.zeros((dims, dims), object)
    for r in found:
        i, j = upper[0][r["at"]], upper[1][r["at"]]
        out[i, j] = out[j, i] = n * int(r["s"])
    rest = np.array([s - n * int(w) for s, w in zip(sums, whole, strict=True)], object)
    return n, sums, out - np.outer(rest, rest)


def _is_prime(n: int) -> bool:
    """Exact below 3.2 * 10^9 (Miller-Rabin with four bases)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) == 1 or any(pow(b, odd << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7))


def primes_below(top: int, bits: int) -> list[int]:
    """The largest primes below ``top`` whose product has more than ``bits`` binary digits."""
    out, product, n = [], 1, top - 1 - top % 2
    while product.bit_length() <= bits + 1:
        if _is_prime(n):
            out.append(n)
            product *= n
        n -= 2
    return out


def characteristic_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of ``det(x I - matrix)`` from the leading one down, modulo each prime below 2^31.

    All primes are worked on at once.  Similarity steps clear each column below
    its subdiagonal entry; the polynomials of the leading blocks of the
    Hessenberg matrix then follow from each other.
    """
    d, count = len(matrix), len(primes)
    p, each = primes.astype(np.int64), np.arange(count)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])

    def inverse(a: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(a, p, strict=True)], np.int64)

    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        rows, other = h[each, pivot], h[:, k + 1].copy()
        h[:, k + 1], h[each, pivot] = rows, other
        columns, other = h[each, :, pivot], h[:, :, k + 1].copy()
        h[:, :, k + 1], h[each, :, pivot] = columns, other
        factor = h[:, k + 2:, k] * inverse(h[:, k + 1, k])[:, None] % p[:, None]
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None, :]) % p[:, None, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None, :] % p[:, None, None]).sum(axis=2)) % p[:, None]
    blocks = np.zeros((d + 1, count, d + 1), np.int64)  # of x^0, x^1, ...
    blocks[0, :, 0] = 1
    for k in range(d):
        new = np.zeros((count, d + 1), np.int64)
        new[:, 1:] = blocks[k, :, :-1]
        below = np.ones(count, np.int64)
        for i in range(k, -1, -1):
            new -= (h[:, i, k] * below % p)[:, None] * blocks[i] % p[:, None]
            if i:
                below = below * h[:, i, i - 1] % p
        blocks[k + 1] = new % p[:, None]
    return blocks[d, :, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x I - matrix)``, leading one first, for a matrix without negative eigenvalues."""
    d = len(matrix)
    trace = sum(int(matrix[i, i]) for i in range(d))
    bits = math.ceil(d * math.log2(2 + trace // d)) + 1  # Maclaurin: the k-th coefficient is at most (d over k) (trace / d)^k
    primes = primes_below(1 << 31, bits)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.column(0).to_numpy()[at:at + TOGETHER]
                yield pa.record_batch([pa.array(some), pa.array(list(characteristic_modulo(matrix, some)), pa.list_(pa.int64()))], ["prime", "r"])

    tasks = -(-len(primes) // TOGETHER)
    spread = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
    found = spread.mapInArrow(residues, "prime long, r array<long>").collect()
    product = math.prod(primes)
    out = [0] * (d + 1)
    for r in found:
        others = product // r["prime"]
        unit = others * pow(others, -1, r["prime"])
        out = [(a + unit * b) % product for a, b in zip(out, r["r"], strict=True)]
    return [a - product if 2 * a > product else a for a in out]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger, counted with multiplicity; exact as all roots are real (Descartes' rule after a shift)."""
    c = list(polynomial)
    for upto in range(len(c), 1, -1):
        for i in range(1, upto):
            c[i] += point * c[i - 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], point: int) -> int:
    out = 0
    for c in polynomial:
        out = out * point + c
    return out


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest roots, repeated by multiplicity, of a polynomial whose roots are all real and not negative."""
    total = max(-polynomial[1], 1)
    shift = max(ROOT_BITS - total.bit_length(), 0)
    scaled = [c << (shift * i) for i, c in enumerate(polynomial)]  # roots times 2^shift
    out: list[Fraction] = []

    def search(low: int, high: int, above_low: int, above_high: int) -> None:
        """Roots in (low, high], largest first."""
        while high - low > 1 and above_low > above_high:
            if len(out) >= count:
                return
            if above_low - above_high == 1 and _value(scaled, high):  # isolated: the sign tells the side
                right = _value(scaled, high) > 0
                while high - low > 1:
                    middle = (low + high) // 2
                    value = _value(scaled, middle)
                    if value == 0:
                        low, high = middle - 1, middle
                    elif (value > 0) == right:
                        high = middle
                    else:
                        low = middle
                break
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            search(middle, high, above, above_high)
            high, above_high = middle, above
        out.extend([Fraction(high, 1 << shift)] * (above_low - above_high))

    top = (total << shift) + 1
    search(-1, top, len(polynomial) - 1, 0)
    return out[:count]


def null_vectors(matrix: np.ndarray, values: list[Fraction]) -> np.ndarray:
    """A unit eigenvector a column for each of the eigenvalues, orthogonal also where values repeat."""
    d, found = len(matrix), []
    with decimal.localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(d, d)
        tiny = max([Decimal(1), *abs(exact).diagonal()]) * Decimal(10) ** (10 - DIGITS)
        for at, value in enumerate(values):
            a = exact.copy()
            a[np.arange(d), np.arange(d)] -= Decimal(value.numerator) / Decimal(value.denominator)
            order = np.arange(d)
            for k in range(d):
                best = k + int(np.argmax(abs(a[k:, k])))
                a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
                a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny  # singular, as it should be
                a[k + 1:, k] /= a[k, k]
                a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
            x = np.array([Decimal((7 * i + 3 * at) % 11 + 1) for i in range(d)], object)
            for _ in range(4):
                x = x[order]
                for k in range(1, d):
                    x[k] -= a[k, :k] @ x[:k]
                for k in range(d - 1, -1, -1):
                    x[k] = (x[k] - (a[k, k + 1:] @ x[k + 1:] if k + 1 < d else 0)) / a[k, k]
                x = x / max(abs(x))
                for _ in range(2):
                    for other in found:
                        x = x - (other @ x) * other
                x = x / (x @ x).sqrt()
            found.append(x)
    return np.array([[float(v) for v in x] for x in found]).reshape(len(found), d).T


def fit(vectors: DataFrame, vector: str = "vector", components: int = 8) -> Components:
    """The leading components of the covariance matrix (divisor n) of a column of whole-number vectors.

    The vectors must be of equal length, without NULL entries.  Repeated rows
    each count.  With fewer dimensions than ``components`` there are as many as
    dimensions; no vectors at all give none.
    """
    dims = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    n, sums, matrix = scatter(vectors, vector, dims)
    if not n or not dims:
        return Components(n, sums, np.zeros(0), np.zeros(0), np.zeros((dims, 0)))
    values = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), min(components, dims))
    trace = sum(int(matrix[i, i]) for i in range(dims))
    return Components(n, sums, np.array([float(v / n ** 2) for v in values]),
                      np.array([float(v / trace) if trace else 0.0 for v in values]), null_vectors(matrix, values))


def whiten(vectors: DataFrame, model: Components, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(id, deviation, whitened)`` per row.

    ``whitened`` holds the centred vector's share on each component, scaled to
    variance 1; NULL where a component has no variance.  ``deviation`` is the
    exact squared length of ``n`` times the centred vector.
    """
    n, dims = model.n, len(model.sums)
    whole = np.array([s // max(n, 1) for s in model.sums], np.int64)
    rest = np.array([s - n * int(w) for s, w in zip(model.sums, whole, strict=True)], object)
    spread = np.sqrt(model.variances)
    flat = spread <= 0
    scaled = model.vectors / np.where(flat, 1, spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _matrix(batch.column("x"), dims) - whole
            out = (y - (rest / max(n, 1)).astype(np.float64)) @ scaled
            wide = y.astype(object)
            far = n * n * (wide * wide).sum(axis=1) - 2 * n * (wide @ rest) + int(rest @ rest)
            w = pa.array([[None if f else v for v, f in zip(r, flat, strict=True)] for r in out.tolist()] if flat.any() else out.tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("id"), pa.array([Decimal(int(v)) for v in far], _WHOLE), w], ["id", "deviation", "whitened"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("x"))
    return rows.where(F.lit(bool(n and dims))).mapInArrow(project, "id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float:
    """How far the covariance matrix of whitened vectors is from the identity: the largest difference of an entry.

    Components without variance are left out; 0 if nothing remains.
    """
    at = [F.col(column)[i] for i in range(components)]
    if not at:
        return 0.0
    means = whitened.agg(*[F.avg(x) for x in at]).first()
    used = [(x - m) for x, m in zip(at, means, strict=True) if m is not None]
    pairs = [(i, j) for i in range(len(used)) for j in range(i + 1)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.avg(used[i] * used[j]) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))
