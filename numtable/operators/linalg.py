"""Dense numeric kernels and fixed-matrix transforms for matrix tables.

* Inverses and determinants of many small matrices: the cells of each
  matrix are packed into one row-major array (bounded by the declared shape,
  which is checked), and a vectorised pandas UDF works through Arrow batches
  of such rows, so thousands of matrices go through one Python call.
* A fixed small matrix (a basis or a triangular factor) is model-sized: it
  is read once and applied to every row vector as literal coefficients,
  inside generated code.
* Covariances of tall matrices are single-pass grouped aggregates.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numtable.operators.matrix import KEY

SINGULAR_RTOL = 1e-10
MAX_DENSE_CELLS = 1_048_576  # a packed matrix holds at most 1024 x 1024 doubles

DENSE_SCHEMA = "singular boolean, det double, sign int, log_abs_det double, inverse array<double>"


def _dense_one(n: int, flat) -> tuple:
    a = np.asarray(flat, dtype=float).reshape(n, n)
    s = np.linalg.svd(a, compute_uv=False) if n and np.all(np.isfinite(a)) else np.array([0.0])
    if s.max() == 0 or s.min() <= SINGULAR_RTOL * s.max():
        return True, 0.0, 0, None, None
    sign, logdet = np.linalg.slogdet(a)
    det = float(np.linalg.det(a))
    inv = np.linalg.inv(a)
    return False, det, int(sign), float(logdet), inv.reshape(-1).tolist()


def _dense_batch(n: pd.Series, flat: pd.Series) -> pd.DataFrame:
    """Per row: singular flag, determinant, its sign and log magnitude, and the inverse.

    A matrix is singular when its smallest singular value is at most 1e-10
    times the largest (or it is all zero); then det and sign are 0 and the
    log magnitude and inverse are NULL.
    """
    out = [_dense_one(int(k), f) for k, f in zip(n, flat)]
    return pd.DataFrame(out, columns=["singular", "det", "sign", "log_abs_det", "inverse"])


def dense_inverse_det(n: Column, flat: Column) -> Column:
    """The dense kernel as an Arrow-batched pandas UDF over (n, row-major array)."""
    return F.pandas_udf(_dense_batch, DENSE_SCHEMA)(n, flat)


def pack_square(cells: DataFrame, size: str = "n_rows", key: str = KEY,
                extra: Sequence[str] = ()) -> DataFrame:
    """One row per complete square matrix: its size and the row-major array of x."""
    big = F.col(size).cast("long") * F.col(size).cast("long") > MAX_DENSE_CELLS
    cells = cells.withColumn("x", F.when(big, F.raise_error(F.lit(
        "matrix larger than 1024 x 1024 cannot be packed for a dense solve"))).otherwise(F.col("x")))
    return cells.groupBy(key, *extra).agg(
        F.first(size).alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("i", "j", "x"))), lambda s: s["x"]).alias("flat"))


def dense_solve(packed: DataFrame, key: str = KEY, extra: Sequence[str] = ()) -> DataFrame:
    """Apply the dense kernel to packed square matrices (``n``, ``flat``)."""
    res = packed.select(key, *extra, "n", dense_inverse_det(F.col("n"), F.col("flat")).alias("_r"))
    return res.select(key, *extra, "n", "_r.*")


def inverse_cells(solved: DataFrame, key: str = KEY, extra: Sequence[str] = ()) -> DataFrame:
    """Cells (i, j, x) of the inverse from ``dense_solve`` output."""
    ok = solved.filter(~F.col("singular"))
    return ok.select(key, *extra, "n", F.posexplode("inverse").alias("_f", "x")).select(
        key, *extra, (F.col("_f") / F.col("n")).cast("bigint").alias("i"),
        (F.col("_f") % F.col("n")).cast("bigint").alias("j"), "x")


def read_dense(cells: DataFrame, size: int | None = None) -> np.ndarray:
    """A small fixed matrix (cells i, j, x) read to the driver as a NumPy array."""
    limit = 65_536
    rows = cells.select("i", "j", "x").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("fixed matrices are limited to 256 x 256 cells")
    if size is None:
        size = max([max(r["i"], r["j"]) for r in rows] or [-1]) + 1
    if size * size > limit:
        raise ValueError("fixed matrices are limited to 256 x 256")
    m = np.zeros((size, size))
    for r in rows:
        m[int(r["i"]), int(r["j"])] = float(r["x"])
    return m


def from_upper(m: np.ndarray) -> np.ndarray:
    """The symmetric matrix with the upper triangle of ``m``."""
    return np.triu(m) + np.triu(m, 1).T


def linear_map(v: Column, m: np.ndarray, alpha: float = 1.0, beta: float = 0.0, y: Column | None = None) -> Column:
    """The array alpha M v + beta y for a fixed matrix M, with M's entries as literals; no ``y`` adds nothing."""
    out = []
    m = alpha * m
    for r in range(m.shape[0]):
        acc = None
        for k in range(m.shape[1]):
            term = F.lit(float(m[r, k])) * v[k]
            acc = term if acc is None else acc + term
        out.append(acc if y is None else acc + F.lit(float(beta)) * y[r])
    return F.array(*out)


def forward_substitution_inverse(lower: np.ndarray) -> np.ndarray:
    """Inverse of a lower-triangular matrix by forward substitution; a zero diagonal raises."""
    n = lower.shape[0]
    lo = np.tril(lower)
    if np.any(np.diag(lo) == 0):
        raise ZeroDivisionError("the triangular factor has a zero on its diagonal")
    inv = np.zeros((n, n))
    for c in range(n):
        e = np.zeros(n)
        e[c] = 1.0
        y = np.zeros(n)
        for i in range(n):
            y[i] = (e[i] - lo[i, :i] @ y[:i]) / lo[i, i]
        inv[:, c] = y
    return inv


def column_covariance(rows: DataFrame, width: int, key: str = KEY) -> DataFrame:
    """Sample covariance of every column pair of row vectors, per matrix, in one pass.

    ``covar_samp`` is a streaming (co-moment) aggregate, so the pass is
    numerically stable and Spark merges partial results across tasks.
    """
    exprs = []
    for j in range(width):
        for k in range(j, width):
            exprs.append(F.coalesce(F.covar_samp(F.col("v")[j], F.col("v")[k]), F.lit(0.0))
                         .alias(f"c_{j}_{k}"))
    wide = rows.groupBy(key).agg(*exprs)
    cells = [F.struct(F.lit(j).alias("j"), F.lit(k).alias("k"),
                      F.col(f"c_{min(j, k)}_{max(j, k)}").alias("cov"))
             for j in range(width) for k in range(width)]
    return wide.select(key, F.inline(F.array(*cells)))


def covariance_cells(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: n and the sample covariance matrix of ``cols`` packed row-major."""
    p = len(cols)
    exprs = [F.count(F.lit(1)).alias("n_obs")]
    for a in range(p):
        for b in range(a, p):
            exprs.append(F.coalesce(F.covar_samp(cols[a], cols[b]), F.lit(0.0)).alias(f"c_{a}_{b}"))
    wide = df.groupBy(*by).agg(*exprs)
    flat = F.array(*[F.col(f"c_{min(a, b)}_{max(a, b)}") for a in range(p) for b in range(p)])
    return wide.select(*by, "n_obs", F.lit(p).alias("n"), flat.alias("flat"))


def triangular_inverse(matrix: np.ndarray, upper: bool = False, transposed: bool = False) -> np.ndarray:
    """Inverse of one triangle of ``matrix``, or of that triangle transposed; what lies outside it is not read."""
    if upper:
        inverse = forward_substitution_inverse(np.triu(matrix).T).T
    else:
        inverse = forward_substitution_inverse(np.tril(matrix))
    return inverse.T if transposed else inverse


def triangular_solve(v: Column, matrix: np.ndarray, upper: bool = False, transposed: bool = False, alpha: float = 1.0) -> Column:
    """The array y with T y = alpha v, T being one triangle of a fixed matrix or its transpose."""
    return linear_map(v, alpha * triangular_inverse(matrix, upper, transposed))


def _principal_batch(n: pd.Series, flat: pd.Series) -> pd.DataFrame:
    """Eigenvalues from the largest down and their unit vectors, for a batch of symmetric matrices."""
    out: list = [None] * len(n)
    for p in n.unique():
        at = np.flatnonzero(n.to_numpy() == p)
        values, vectors = np.linalg.eigh(np.stack(flat.iloc[at].tolist()).reshape(-1, p, p))
        values, vectors = values[:, ::-1], np.swapaxes(vectors[:, :, ::-1], 1, 2)
        values = np.where(values > SINGULAR_RTOL * values[:, :1], values, 0.0)
        largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=2)[:, :, None], axis=2)
        vectors = vectors * np.where(largest < 0, -1.0, 1.0)
        for i, a, b in zip(at, values.tolist(), vectors.tolist()):
            out[i] = (a, b)
    return pd.DataFrame(out, columns=["variances", "loadings"])


def principal_components(packed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per packed covariance matrix (``n``, ``flat``) and component from 1: variance, share of the total, and loadings.

    Loadings are unit vectors whose element of largest magnitude is positive.
    Variances up to 1e-10 times the largest are 0; shares are NULL if all are.
    """
    kind = "variances array<double>, loadings array<array<double>>"
    found = packed.withColumn("_p", F.pandas_udf(_principal_batch, kind)("n", "flat"))
    total = F.aggregate("_p.variances", F.lit(0.0), lambda a, b: a + b)
    each = found.select(*by, "n_obs", total.alias("_total"), F.posexplode(F.arrays_zip("_p.variances", "_p.loadings")).alias("_i", "_c"))
    return each.select(*by, (F.col("_i") + 1).cast("int").alias("component"), F.col("n_obs").alias("n"), F.col("_c.variances").alias("variance"),
                       F.when(F.col("_total") > 0, F.col("_c.variances") / F.col("_total")).alias("share"), F.col("_c.loadings").alias("loadings"))


def group_distances(df: DataFrame, cols: Sequence[str], by: str, out: str = "distance") -> DataFrame:
    """``df`` with each row's distance from its group's mean under the group's covariance matrix.

    NULL in groups of one row and in those whose covariance matrix is singular.
    Rows must have no missing value in ``cols``.
    """
    cov = covariance_cells(df, cols, [by]).filter(F.col("n_obs") >= 2)
    inverse = dense_solve(cov, key=by).select(F.col(by).alias("_g"), "inverse")
    means = df.groupBy(F.col(by).alias("_m")).agg(F.array(*[F.avg(c) for c in cols]).alias("_mean"))
    shape = means.join(inverse, F.col("_m").eqNullSafe(F.col("_g")), "left").drop("_g")
    joined = df.join(shape, F.col(by).eqNullSafe(F.col("_m")))
    away = [F.col(c) - F.col("_mean")[i] for i, c in enumerate(cols)]
    square = sum((away[i] * away[j] * F.col("inverse")[i * len(cols) + j] for i in range(len(cols)) for j in range(len(cols))), F.lit(0.0))
    return joined.withColumn(out, F.sqrt(F.greatest(square, F.when(square.isNotNull(), 0.0)))).drop("_m", "_mean", "inverse")
