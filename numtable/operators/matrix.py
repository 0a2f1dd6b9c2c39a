"""Matrices stored as tables, many matrices per table.

Cell form is ``(matrix_id, i, j, x)`` with 0-based indices, and the shape
comes from a catalog ``(matrix_id, n_rows, n_cols)``.  Row form is
``(matrix_id, i, v array<double>)``.  Every operator works on all matrices
of a table at once: element-wise work is a projection, reductions are
grouped aggregates, and products are equi-joins on the inner index
followed by a grouped sum, so no matrix is ever gathered into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "matrix_id"


def dedupe_cells(cells: DataFrame, key: str = KEY) -> DataFrame:
    """One row per (matrix, i, j); repeated cells are whole-row copies."""
    return cells.dropDuplicates([key, "i", "j"])


def validate_cells(cells: DataFrame, catalog: DataFrame, key: str = KEY) -> DataFrame:
    """Check every catalog matrix against its declared shape.

    n_cells counts stored rows (repeats included); n_missing the declared
    cells with no row; n_repeated the rows beyond the first per cell;
    n_outside the distinct cells outside the shape.  ``complete`` means no
    missing and no outside cell.
    """
    per_cell = cells.groupBy(key, "i", "j").agg(F.count(F.lit(1)).alias("_c"))
    shape = catalog.select(key, "n_rows", "n_cols")
    inside = ((F.col("i") >= 0) & (F.col("i") < F.col("n_rows")) &
              (F.col("j") >= 0) & (F.col("j") < F.col("n_cols")))
    stats = per_cell.join(shape, key).groupBy(key).agg(
        F.sum("_c").alias("n_cells"), F.sum(F.col("_c") - 1).alias("n_repeated"),
        F.sum(inside.cast("long")).alias("_inside"), F.sum((~inside).cast("long")).alias("n_outside"))
    out = shape.join(stats, key, "left")
    n_missing = (F.col("n_rows").cast("long") * F.col("n_cols").cast("long")
                 - F.coalesce(F.col("_inside"), F.lit(0)))
    return out.select(
        key, F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        n_missing.cast("bigint").alias("n_missing"),
        F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce("n_outside", F.lit(0)).cast("bigint").alias("n_outside"),
        ((n_missing == 0) & (F.coalesce(F.col("n_outside"), F.lit(0)) == 0)).alias("complete"))


def complete_cells(cells: DataFrame, catalog: DataFrame, key: str = KEY,
                   report: DataFrame | None = None) -> DataFrame:
    """Distinct cells of complete matrices, with n_rows and n_cols attached."""
    report = validate_cells(cells, catalog, key) if report is None else report
    ok = report.filter("complete").select(key)
    shape = catalog.select(key, "n_rows", "n_cols").join(ok, key, "left_semi")
    return dedupe_cells(cells, key).join(shape, key)


def transpose(cells: DataFrame, key: str = KEY) -> DataFrame:
    return cells.select(key, F.col("j").alias("i"), F.col("i").alias("j"), "x")


def reshape(cells: DataFrame, new_cols: Column, old_cols: Column, key: str = KEY) -> DataFrame:
    """Row-major reshape: flat index f = i * old_cols + j goes to (f div new_cols, f mod new_cols)."""
    f = F.col("i") * old_cols + F.col("j")
    return cells.select(key, (f / new_cols).cast("bigint").alias("i"), (f % new_cols).alias("j"), "x")


def lower(cells: DataFrame) -> DataFrame:
    """Cells on or below the diagonal (the stored lower triangle)."""
    return cells.filter(F.col("i") >= F.col("j"))


def mirror_lower(cells: DataFrame, key: str = KEY) -> DataFrame:
    """The symmetric matrix read from the lower triangle: off-diagonal cells are mirrored."""
    lo = lower(cells).select(key, "i", "j", "x")
    return lo.unionByName(transpose(lo.filter(F.col("i") > F.col("j")), key))


def upper(cells: DataFrame) -> DataFrame:
    """Cells on or above the diagonal (the stored upper triangle)."""
    return cells.filter(F.col("i") <= F.col("j"))


def mirror_upper(cells: DataFrame, key: str = KEY) -> DataFrame:
    """The symmetric matrix read from the upper triangle."""
    return mirror_lower(transpose(cells, key), key)


def matmul(a: DataFrame, b: DataFrame, key: str = KEY, b_key: str | None = None,
           alpha: float = 1.0, beta: float = 0.0, c: DataFrame | None = None) -> DataFrame:
    """alpha A B + beta C for every pair (a.key, b_key); (A B)(i, j) = sum over k of A(i, k) B(k, j).

    ``c`` holds the added matrix under the pair's key, in the product's shape;
    its cells join the same grouped sum, so they cost no further shuffle.

    ``b`` carries the pairing column ``b_key`` (default: the same key), so one
    matrix may be the right factor of several pairs.  The product is a join
    on (pair, k) and a grouped sum; Spark combines partial sums before the
    shuffle.
    """
    b_key = b_key or key
    left = a.select(F.col(key).alias("_pair"), "i", F.col("j").alias("_k"), F.col("x").alias("_a"))
    right = b.select(F.col(b_key).alias("_pair"), F.col("i").alias("_k"), "j", F.col("x").alias("_b"))
    terms = left.join(right, ["_pair", "_k"]).select("_pair", "i", "j", (F.col("_a") * F.col("_b")).alias("x"))
    if alpha != 1.0:
        terms = terms.withColumn("x", alpha * F.col("x"))
    if c is not None:
        terms = terms.unionByName(c.select(F.col(key).alias("_pair"), "i", "j", (beta * F.col("x")).alias("x")))
    return terms.groupBy("_pair", "i", "j").agg(F.sum("x").alias("x")).withColumnRenamed("_pair", key)


def gram_lower(cells: DataFrame, shape: DataFrame, key: str = KEY) -> DataFrame:
    """Lower triangle of A A' with explicit zeros above the diagonal.

    Pairs of rows meet through a join on (matrix, k) restricted to
    i >= i'; the result has n_rows^2 cells per matrix.
    """
    a = cells.select(key, F.col("i").alias("_r"), F.col("j").alias("_k"), F.col("x").alias("_a"))
    b = cells.select(key, F.col("i").alias("_s"), F.col("j").alias("_k"), F.col("x").alias("_b"))
    low = a.join(b, [key, "_k"]).filter(F.col("_r") >= F.col("_s")).groupBy(
        key, F.col("_r").alias("i"), F.col("_s").alias("j")).agg(F.sum(F.col("_a") * F.col("_b")).alias("x"))
    grid = square_grid(shape, "n_rows", key).filter(F.col("i") < F.col("j")).withColumn("x", F.lit(0.0))
    return low.unionByName(grid)


def square_grid(shape: DataFrame, size: str, key: str = KEY) -> DataFrame:
    """All (i, j) of a size-by-size matrix per row of ``shape``."""
    n = F.col(size).cast("bigint")
    return shape.where(n > 0).select(key, F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("i"), size) \
        .select(key, "i", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("j"))


def grid(shape: DataFrame, rows: Column, cols: Column, key: str = KEY,
         extra: Sequence[str] = ()) -> DataFrame:
    """All (i, j) of a rows-by-cols matrix per row of ``shape``."""
    zero = F.lit(0).cast("bigint")
    return (shape.where((rows > 0) & (cols > 0)).select(key, *extra, F.explode(F.sequence(zero, rows.cast("bigint") - 1)).alias("i"),
                         cols.cast("bigint").alias("_nc"))
            .select(key, *extra, "i", F.explode(F.sequence(zero, F.col("_nc") - 1)).alias("j")))


def axis_reductions(cells: DataFrame, key: str = KEY) -> DataFrame:
    """Column (axis 0) and row (axis 1) sums and maxima."""
    cols = cells.groupBy(key, F.col("j").alias("idx")).agg(
        F.sum("x").alias("sum_x"), F.max("x").alias("max_x")).withColumn("axis", F.lit(0))
    rows = cells.groupBy(key, F.col("i").alias("idx")).agg(
        F.sum("x").alias("sum_x"), F.max("x").alias("max_x")).withColumn("axis", F.lit(1))
    return cols.unionByName(rows).select(key, "axis", "idx", "sum_x", "max_x")


def reductions(cells: DataFrame, key: str = KEY) -> DataFrame:
    """Total, extremes and the flat row-major index of the first maximum and minimum."""
    flat = F.col("i") * F.col("n_cols") + F.col("j")
    c = cells.withColumn("_f", flat)
    return c.groupBy(key).agg(
        F.sum("x").alias("total"), F.max("x").alias("max_x"), F.min("x").alias("min_x"),
        F.min_by("_f", F.struct(-F.col("x"), F.col("_f"))).cast("bigint").alias("argmax"),
        F.min_by("_f", F.struct(F.col("x"), F.col("_f"))).cast("bigint").alias("argmin"))


def to_rows(cells: DataFrame, key: str = KEY) -> DataFrame:
    """Cell form to row form: one array of x in increasing j per (matrix, i)."""
    return cells.groupBy(key, "i").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "x"))), lambda s: s["x"]).alias("v"))


def to_cells(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Row form to cell form: one row per element, j from 0."""
    return rows.select(key, "i", F.posexplode("v").alias("j", "x")).withColumn(
        "j", F.col("j").cast("bigint"))


def valid_row(v: Column, width: int) -> Column:
    """True when the array has ``width`` elements and none is NULL or NaN."""
    return (F.size(v) == width) & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e))
