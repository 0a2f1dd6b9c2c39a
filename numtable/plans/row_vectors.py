"""Jobs over tall matrices in row form: shape checks, vector math and fixed-matrix transforms.

A row is valid when its vector has the matrix's 8 elements and none is NULL
or NaN; invalid rows give NULL results rather than failing the job.  The
fixed 8-by-8 basis is read once and applied as literal coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.operators import linalg
from numtable.operators import matrix as mx
from numtable.plans.common import load

K = mx.KEY
WIDTH = 8
VALID_SQL = "len(v) = 8 and list_bool_and(list_transform(v, lambda e: e is not null and not isnan(e)))"


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "mat_rows").dropDuplicates([K, "i"])


def _basis(spark: SparkSession, base: str) -> np.ndarray:
    return linalg.read_dense(load(spark, base, "basis_cells").dropDuplicates(["i", "j"]), WIDTH)


def matrix_shape_check(spark: SparkSession, base: str) -> DataFrame:
    """Per row-form matrix: rows, most common width, width range and bad rows."""
    rows = _rows(spark, base).withColumn("_w", F.size("v"))
    widths = rows.groupBy(K, "_w").agg(F.count(F.lit(1)).alias("_c"))
    mode = widths.groupBy(K).agg(F.min_by("_w", F.struct(-F.col("_c"), F.col("_w"))).alias("width"))
    bad = (F.col("_w") != F.col("width")) | F.exists("v", lambda e: e.isNull() | F.isnan(e))
    return rows.join(mode, K).groupBy(K).agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("width").cast("int").alias("width"),
        F.min("_w").cast("int").alias("min_width"), F.max("_w").cast("int").alias("max_width"),
        F.sum(bad.cast("long")).alias("n_bad"))


MATRIX_SHAPE_CHECK_SQL = """
with r as (select distinct * from mat_rows),
w as (select matrix_id, len(v) w, count(*) c from r group by all),
m as (select matrix_id, arg_min(w, (-c, w)) width from w group by matrix_id)
select matrix_id, count(*) n_rows, any_value(width)::integer width, min(len(v))::integer min_width,
  max(len(v))::integer max_width,
  count(*) filter (where len(v) <> width or list_bool_or(list_transform(v, lambda e: e is null or isnan(e))))::bigint n_bad
from r join m using (matrix_id) group by matrix_id
"""


def row_vector_ops(spark: SparkSession, base: str) -> DataFrame:
    """Per valid row: norms, index of largest magnitude, dot and axpy with u, and a rotation."""
    u = _basis(spark, base)[0]
    rows = _rows(spark, base)
    v = F.col("v")
    ok = mx.valid_row(v, WIDTH)
    abs_v = F.transform(v, lambda e: F.abs(e))
    c, s = 0.6, 0.8
    rot = F.array(*[c * v[k] + s * v[k + 4] for k in range(4)],
                  *[-s * v[k] + c * v[k + 4] for k in range(4)])
    cols = {
        "norm2": F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, e: acc + e * e)),
        "norm1": F.aggregate(abs_v, F.lit(0.0), lambda acc, e: acc + e),
        "iamax": (F.array_position(abs_v, F.array_max(abs_v)) - 1).cast("int"),
        "dot_u": sum((F.lit(float(u[k])) * v[k] for k in range(WIDTH)), F.lit(0.0)),
        "axpy": F.array(*[v[k] + F.lit(0.5 * float(u[k])) for k in range(WIDTH)]),
        "rotated": rot,
    }
    return rows.select(K, "i", *[F.when(ok, e).alias(n) for n, e in cols.items()])


ROW_VECTOR_OPS_SQL = f"""
with u as (select list(x order by j) u from basis_cells where i = 0),
r as (select * from (select distinct * from mat_rows) where {VALID_SQL}),
bad as (select * from (select distinct * from mat_rows) where not ({VALID_SQL}))
select matrix_id, i, sqrt(list_sum(list_transform(v, lambda e: e * e))) norm2,
  list_sum(list_transform(v, lambda e: abs(e))) norm1,
  (list_position(list_transform(v, lambda e: abs(e)), list_max(list_transform(v, lambda e: abs(e)))) - 1)::integer iamax,
  list_sum(list_transform(range(1, 9), lambda k: v[k] * u[k])) dot_u,
  list_transform(range(1, 9), lambda k: v[k] + 0.5 * u[k]) axpy,
  list_concat(list_transform(range(1, 5), lambda k: 0.6 * v[k] + 0.8 * v[k + 4]),
              list_transform(range(1, 5), lambda k: -0.8 * v[k] + 0.6 * v[k + 4])) rotated
from r, u
union all
select matrix_id, i, null, null, null, null, null, null from bad
"""


def matvec_basis(spark: SparkSession, base: str) -> DataFrame:
    """B v and B' v for every valid row, with B the fixed 8-by-8 basis."""
    b = _basis(spark, base)
    rows = _rows(spark, base)
    ok = mx.valid_row(F.col("v"), WIDTH)
    return rows.select(K, "i", F.when(ok, linalg.linear_map(F.col("v"), b)).alias("y"),
                       F.when(ok, linalg.linear_map(F.col("v"), b.T)).alias("yt"))


MATVEC_BASIS_SQL = f"""
with b as (select i, j, x from basis_cells),
r as (select * from (select distinct * from mat_rows) where {VALID_SQL}),
y as (select r.matrix_id, r.i, b.i rr, sum(b.x * r.v[b.j + 1]) y, sum(t.x * r.v[t.i + 1]) yt
      from r, b join b t on t.j = b.i and t.i = b.j group by r.matrix_id, r.i, b.i)
select matrix_id, i, list(y order by rr) y, list(yt order by rr) yt from y group by matrix_id, i
union all
select matrix_id, i, null, null from (select distinct * from mat_rows) where not ({VALID_SQL})
"""


def scaled_vector_products(spark: SparkSession, base: str) -> DataFrame:
    """2Mv - 0.5v and 2Sv - 0.5v, Uv and U'v per valid row: M the basis, U its upper triangle, S symmetric from U."""
    m, v = _basis(spark, base), F.col("v")
    u = np.triu(m)
    forms = {"general": linalg.linear_map(v, m, 2.0, -0.5, v), "symmetric": linalg.linear_map(v, linalg.from_upper(m), 2.0, -0.5, v),
             "triangular": linalg.linear_map(v, u), "triangular_t": linalg.linear_map(v, u.T)}
    ok = mx.valid_row(v, WIDTH)
    return _rows(spark, base).select(K, "i", *[F.when(ok, y).alias(name) for name, y in forms.items()])


SCALED_VECTOR_PRODUCTS_SQL = f"""
with r as (select * from (select distinct * from mat_rows) where {VALID_SQL}),
y as (select r.matrix_id, r.i, m.i k,
        2 * sum(m.x * v[m.j + 1]) - 0.5 * any_value(v[m.i + 1]) g,
        2 * sum(case when m.i <= m.j then m.x else t.x end * v[m.j + 1]) - 0.5 * any_value(v[m.i + 1]) s,
        sum(case when m.i <= m.j then m.x else 0 end * v[m.j + 1]) u,
        sum(case when m.i >= m.j then t.x else 0 end * v[m.j + 1]) w
      from r, basis_cells m join basis_cells t on t.i = m.j and t.j = m.i group by r.matrix_id, r.i, m.i)
select matrix_id, i, list(g order by k) general, list(s order by k) "symmetric", list(u order by k) triangular, list(w order by k) triangular_t
from y group by matrix_id, i
union all
select matrix_id, i, null, null, null, null from (select distinct * from mat_rows) where not ({VALID_SQL})
"""


def transposed_matvec(spark: SparkSession, base: str) -> DataFrame:
    """X' w per matrix over its valid rows, with w[i] = 1 / (i + 1).

    Eight weighted sums in one grouped aggregate, combined on every task
    before the shuffle; the rows are never exploded into cells.
    """
    rows = _rows(spark, base).filter(mx.valid_row(F.col("v"), WIDTH))
    w = F.lit(1.0) / (F.col("i") + 1)
    sums = rows.groupBy(K).agg(*[F.sum(F.col("v")[j] * w).alias(f"s{j}") for j in range(WIDTH)])
    return sums.select(K, F.inline(F.array(*[
        F.struct(F.lit(j).alias("j"), F.col(f"s{j}").alias("value")) for j in range(WIDTH)])))


TRANSPOSED_MATVEC_SQL = f"""
select matrix_id, (k - 1)::integer j, sum(v[k] / (i + 1)) value
from (select * from (select distinct * from mat_rows) where {VALID_SQL}), unnest(range(1, 9)) t(k)
group by matrix_id, k
"""


def whiten_rows(spark: SparkSession, base: str) -> DataFrame:
    """y solving L y = v for every valid row, L the lower triangle of the basis.

    The triangular factor is fixed and model-sized: its inverse is formed
    once by forward substitution (a zero diagonal fails the job) and
    applied to every row as a literal linear map.
    """
    inv = linalg.forward_substitution_inverse(np.tril(_basis(spark, base)))
    rows = _rows(spark, base)
    ok = mx.valid_row(F.col("v"), WIDTH)
    return rows.select(K, "i", F.when(ok, linalg.linear_map(F.col("v"), inv)).alias("y"))


def _whiten_sql() -> str:
    steps = []
    for r in range(WIDTH):
        terms = " - ".join([f"v[{r + 1}]"] + [f"l{r}{k} * y{k}" for k in range(r)])
        steps.append(f"({terms}) / l{r}{r} y{r}")
    lits = ", ".join(f"max(x) filter (where i = {r} and j = {k}) l{r}{k}"
                     for r in range(WIDTH) for k in range(r + 1))
    chain = "r"
    ctes = []
    for r in range(WIDTH):
        ctes.append(f"s{r} as (select *, {steps[r]} from {chain})")
        chain = f"s{r}"
    ys = ", ".join(f"y{r}" for r in range(WIDTH))
    return f"""
with l as (select {lits} from basis_cells),
r as (select * from (select distinct * from mat_rows), l where {VALID_SQL}),
{", ".join(ctes)}
select matrix_id, i, [{ys}] y from {chain}
union all
select matrix_id, i, null from (select distinct * from mat_rows) where not ({VALID_SQL})
"""


WHITEN_ROWS_SQL = _whiten_sql()


def tall_covariance(spark: SparkSession, base: str) -> DataFrame:
    """Sample covariance of the eight columns of every tall matrix, one pass over its rows."""
    rows = _rows(spark, base).filter(mx.valid_row(F.col("v"), WIDTH))
    return linalg.column_covariance(rows, WIDTH).select(K, F.col("j").cast("int"), F.col("k").cast("int"), "cov")


TALL_COVARIANCE_SQL = f"""
with r as (select * from (select distinct * from mat_rows) where {VALID_SQL})
select matrix_id, (a - 1)::integer j, (b - 1)::integer k, coalesce(covar_samp(v[a], v[b]), 0) cov
from r, unnest(range(1, 9)) t(a), unnest(range(1, 9)) u(b) group by matrix_id, a, b
"""


def tall_gram(spark: SparkSession, base: str) -> DataFrame:
    """X'X per tall matrix over its valid rows, in one pass: sum over rows of v[j] v[k].

    The 36 distinct products are grouped sums combined on every task before
    the shuffle; the symmetric 8-by-8 result is mirrored from them.
    """
    rows = _rows(spark, base).filter(mx.valid_row(F.col("v"), WIDTH))
    v = F.col("v")
    sums = rows.groupBy(K).agg(*[F.sum(v[j] * v[k]).alias(f"g_{j}_{k}")
                                 for j in range(WIDTH) for k in range(j, WIDTH)])
    cells = [F.struct(F.lit(j).alias("j"), F.lit(k).alias("k"), F.col(f"g_{min(j, k)}_{max(j, k)}").alias("x"))
             for j in range(WIDTH) for k in range(WIDTH)]
    return sums.select(K, F.inline(F.array(*cells)))


TALL_GRAM_SQL = f"""
with r as (select * from (select distinct * from mat_rows) where {VALID_SQL})
select matrix_id, (a - 1)::integer j, (b - 1)::integer k, sum(v[a] * v[b]) x
from r, unnest(range(1, 9)) t(a), unnest(range(1, 9)) u(b) group by matrix_id, a, b
"""


def tall_principal_components(spark: SparkSession, base: str) -> DataFrame:
    """Principal components of the eight columns of every tall matrix with at least two valid rows."""
    rows = _rows(spark, base).filter(mx.valid_row(F.col("v"), WIDTH))
    cov = linalg.covariance_cells(rows, [F.col("v")[k] for k in range(WIDTH)], [K]).filter("n_obs >= 2")
    return linalg.principal_components(cov, [K])


def triangular_solve_forms(spark: SparkSession, base: str) -> DataFrame:
    """Every row vector, doubled, solved against the basis' upper triangle and against both triangles transposed."""
    m, v = _basis(spark, base), F.col("v")
    ok = mx.valid_row(v, WIDTH)
    forms = {"upper": (True, False), "upper_t": (True, True), "lower_t": (False, True)}
    return _rows(spark, base).select(K, "i", *[
        F.when(ok, linalg.triangular_solve(v, m, upper, transposed, alpha=2.0)).alias(name) for name, (upper, transposed) in forms.items()])


def _solve_sql() -> str:
    """Substitution written out: each element of a solution needs those before it in its direction."""
    cells = ", ".join(f"max(x) filter (where i = {r} and j = {k}) m{r}{k}" for r in range(WIDTH) for k in range(WIDTH))
    chain, ctes = "r", []
    for name, entry, order in (("u", "m{r}{k}", reversed(range(WIDTH))), ("s", "m{k}{r}", range(WIDTH)), ("w", "m{k}{r}", reversed(range(WIDTH)))):
        done: list[int] = []
        for r in order:
            terms = " - ".join([f"2 * v[{r + 1}]"] + [f"{entry.format(r=r, k=k)} * {name}{k}" for k in done])
            ctes.append(f"{name}_{r} as (select *, ({terms}) / m{r}{r} {name}{r} from {chain})")
            chain = f"{name}_{r}"
            done.append(r)
    out = ", ".join(f"[{', '.join(f'{n}{r}' for r in range(WIDTH))}] {label}" for n, label in (("u", "upper"), ("s", "upper_t"), ("w", "lower_t")))
    return f"""
with m as (select {cells} from basis_cells),
r as (select * from (select distinct * from mat_rows), m where {VALID_SQL}),
{", ".join(ctes)}
select matrix_id, i, {out} from {chain}
union all
select matrix_id, i, null, null, null from (select distinct * from mat_rows) where not ({VALID_SQL})
"""


TRIANGULAR_SOLVE_FORMS_SQL = _solve_sql()
