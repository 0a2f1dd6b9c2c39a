"""Jobs over the cell-form matrix table and its catalog.

Most jobs use only complete matrices: every declared cell stored (repeats
count once) and none outside the declared shape.  ``cell_matrix_validation``
reports the others and stores them as a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import safe_div, safe_exp, safe_ln, safe_sqrt
from numtable.operators import linalg
from numtable.operators import matrix as mx
from numtable.plans.common import load
from numtable.session import run_dir

K = mx.KEY

# DuckDB statements: complete matrices and their distinct cells (cc).
COMPLETE_SQL = """
with cells as (select distinct matrix_id, i, j, x from mat_cells),
st as (select matrix_id,
         count(*) filter (where i >= 0 and i < n_rows and j >= 0 and j < n_cols) ins,
         count(*) filter (where not (i >= 0 and i < n_rows and j >= 0 and j < n_cols)) outs
       from cells join mat_catalog using (matrix_id) group by matrix_id),
comp as (select m.* from mat_catalog m join st using (matrix_id)
         where ins = n_rows::bigint * n_cols and outs = 0),
cc as (select c.matrix_id, c.i, c.j, c.x, n_rows, n_cols from cells c join comp using (matrix_id))
"""


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, base, "mat_cells"), load(spark, base, "mat_catalog")


def _complete(spark: SparkSession, base: str) -> DataFrame:
    cells, catalog = _tables(spark, base)
    return mx.complete_cells(cells, catalog)


def _complete_square(spark: SparkSession, base: str) -> DataFrame:
    return _complete(spark, base).filter(F.col("n_rows") == F.col("n_cols"))


def cell_matrix_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per catalog matrix: stored, missing, repeated and stray cells, and completeness.

    Incomplete matrices are written to a quarantine table so that later
    matrix jobs can skip them by an anti-join.
    """
    cells, catalog = _tables(spark, base)
    report = mx.validate_cells(cells, catalog)
    out = out_dir or run_dir(spark, "cell_matrix_validation")
    report.write.mode("error").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    report.filter(~F.col("complete")).write.mode("error").parquet(f"{out}/quarantine")
    return report


CELL_MATRIX_VALIDATION_SQL = """
with pc as (select matrix_id, i, j, count(*) c from mat_cells group by all),
st as (select matrix_id, sum(c) n_cells, sum(c - 1) n_rep,
         count(*) filter (where i >= 0 and i < n_rows and j >= 0 and j < n_cols) ins,
         count(*) filter (where not (i >= 0 and i < n_rows and j >= 0 and j < n_cols)) outs
       from pc join mat_catalog using (matrix_id) group by matrix_id)
select m.matrix_id, coalesce(n_cells, 0)::bigint n_cells, n_rows::bigint * n_cols - coalesce(ins, 0) n_missing,
  coalesce(n_rep, 0)::bigint n_repeated, coalesce(outs, 0) n_outside,
  n_rows::bigint * n_cols - coalesce(ins, 0) = 0 and coalesce(outs, 0) = 0 complete
from mat_catalog m left join st using (matrix_id)
"""


def matrix_reshape_transpose(spark: SparkSession, base: str) -> DataFrame:
    """Transpose of every complete matrix, and its row-major reshape to the swapped shape."""
    cc = _complete(spark, base)
    t = mx.transpose(cc).withColumn("form", F.lit("transpose"))
    r = mx.reshape(cc, F.col("n_rows"), F.col("n_cols")).withColumn("form", F.lit("reshape"))
    cols = [K, "form", "i", "j", "x"]
    return t.select(*cols).unionByName(r.select(*cols))


MATRIX_RESHAPE_TRANSPOSE_SQL = COMPLETE_SQL + """
select matrix_id, 'transpose' form, j i, i j, x from cc
union all
select matrix_id, 'reshape', (i * n_cols + j) // n_rows, (i * n_cols + j) % n_rows, x from cc
"""


def matrix_block_extract(spark: SparkSession, base: str) -> DataFrame:
    """First row, first column (both as 1-by-n) and the lower-left block of rows 1.. and columns 0..1."""
    cc = _complete(spark, base)
    row = cc.filter(F.col("i") == 0).select(K, F.lit("row").alias("part"), F.lit(0).cast("bigint").alias("i"),
                                            "j", "x")
    col = cc.filter(F.col("j") == 0).select(K, F.lit("col").alias("part"), F.lit(0).cast("bigint").alias("i"),
                                            F.col("i").alias("j"), "x")
    block = cc.filter((F.col("n_rows") >= 2) & (F.col("n_cols") >= 2) & (F.col("i") >= 1) & (F.col("j") <= 1)) \
        .select(K, F.lit("block").alias("part"), (F.col("i") - 1).alias("i"), "j", "x")
    return row.unionByName(col).unionByName(block)


MATRIX_BLOCK_EXTRACT_SQL = COMPLETE_SQL + """
select matrix_id, 'row' part, 0::bigint i, j, x from cc where i = 0
union all select matrix_id, 'col', 0, i, x from cc where j = 0
union all select matrix_id, 'block', i - 1, j, x from cc where n_rows >= 2 and n_cols >= 2 and i >= 1 and j <= 1
"""


def _pairs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Complete cells, and (matrix, partner) pairs where both are complete, with both shapes."""
    cells, catalog = _tables(spark, base)
    report = mx.validate_cells(cells, catalog)
    cc = mx.complete_cells(cells, catalog, report=report)
    ok = report.filter("complete").select(K)
    a = catalog.join(ok, K, "left_semi").filter(F.col("partner_id").isNotNull())
    b = catalog.join(ok, K, "left_semi").select(
        F.col(K).alias("partner_id"), F.col("n_rows").alias("p_rows"), F.col("n_cols").alias("p_cols"))
    pairs = a.select(K, "partner_id", "n_rows", "n_cols").join(b, "partner_id")
    return cc, pairs


def _partner_cells(cc: DataFrame, pairs: DataFrame, cond) -> DataFrame:
    """The partner's cells keyed by the first matrix's id, for pairs meeting ``cond``."""
    sel = pairs.filter(cond).select(K, "partner_id", "n_rows", "n_cols", "p_rows", "p_cols")
    part = cc.select(F.col(K).alias("partner_id"), "i", "j", "x")
    return sel.join(part, "partner_id")


def matrix_stack(spark: SparkSession, base: str) -> DataFrame:
    """Each complete matrix beside (h) or above (v) its complete partner where shapes allow."""
    cc, pairs = _pairs(spark, base)
    mine = cc.join(pairs.select(K, "p_rows", "p_cols"), K)
    h_ok = F.col("n_rows") == F.col("p_rows")
    v_ok = F.col("n_cols") == F.col("p_cols")
    h_a = mine.filter(h_ok).select(K, F.lit("h").alias("form"), "i", "j", "x")
    v_a = mine.filter(v_ok).select(K, F.lit("v").alias("form"), "i", "j", "x")
    h_b = _partner_cells(cc, pairs, h_ok).select(K, F.lit("h").alias("form"), "i",
                                                 (F.col("j") + F.col("n_cols")).alias("j"), "x")
    v_b = _partner_cells(cc, pairs, v_ok).select(K, F.lit("v").alias("form"),
                                                 (F.col("i") + F.col("n_rows")).alias("i"), "j", "x")
    return h_a.unionByName(h_b).unionByName(v_a).unionByName(v_b)


PAIRS_SQL = COMPLETE_SQL + """,
pr as (select a.matrix_id, a.partner_id, a.n_rows, a.n_cols, b.n_rows p_rows, b.n_cols p_cols
       from comp a join comp b on a.partner_id = b.matrix_id)
"""

MATRIX_STACK_SQL = PAIRS_SQL + """
select pr.matrix_id, 'h' form, c.i, c.j, c.x from pr join cc c on c.matrix_id = pr.matrix_id where pr.n_rows = p_rows
union all select pr.matrix_id, 'h', c.i, c.j + pr.n_cols, c.x from pr join cc c on c.matrix_id = pr.partner_id where pr.n_rows = p_rows
union all select pr.matrix_id, 'v', c.i, c.j, c.x from pr join cc c on c.matrix_id = pr.matrix_id where pr.n_cols = p_cols
union all select pr.matrix_id, 'v', c.i + pr.n_rows, c.j, c.x from pr join cc c on c.matrix_id = pr.partner_id where pr.n_cols = p_cols
"""


def matrix_elementwise(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise arithmetic and math on every complete square matrix."""
    cc = _complete_square(spark, base)
    x = F.col("x")
    return cc.select(
        K, "i", "j",
        F.when(F.col("i") == F.col("j"), x + 1).otherwise(x).alias("plus_identity"),
        (x * x).alias("hadamard"), (2 * x - 1).alias("affine"), (x / 2).alias("half"),
        safe_exp(x / 10).alias("exp_tenth"), F.abs(x).alias("abs_x"), (-x).alias("neg"),
        safe_sqrt(x).alias("sqrt_x"), safe_ln(x).alias("ln_x"))


MATRIX_ELEMENTWISE_SQL = COMPLETE_SQL + """
select matrix_id, i, j, case when i = j then x + 1 else x end plus_identity, x * x hadamard,
  2 * x - 1 affine, x / 2 half, exp(x / 10) exp_tenth, abs(x) abs_x, -x neg,
  case when x >= 0 then sqrt(x) end sqrt_x, case when x > 0 then ln(x) end ln_x
from cc where n_rows = n_cols
"""


def matrix_compare(spark: SparkSession, base: str) -> DataFrame:
    """Per complete matrix: equal to its transpose, every element below 10, every element >= 0."""
    cc = _complete(spark, base)
    t = mx.transpose(cc).select(K, "i", "j", F.col("x").alias("_t"))
    sym = cc.join(t, [K, "i", "j"], "left").groupBy(K).agg(
        F.bool_and(F.coalesce(F.col("x") == F.col("_t"), F.lit(False))).alias("_eq"),
        F.first("n_rows").alias("n_rows"), F.first("n_cols").alias("n_cols"),
        F.bool_and(F.col("x") < 10).alias("all_below_10"),
        F.bool_and(F.col("x") >= 0).alias("all_nonneg"))
    return sym.select(K, ((F.col("n_rows") == F.col("n_cols")) & F.col("_eq")).alias("is_symmetric"),
                      "all_below_10", "all_nonneg")


MATRIX_COMPARE_SQL = COMPLETE_SQL + """
select a.matrix_id, bool_and(a.n_rows = a.n_cols and coalesce(a.x = t.x, false)) is_symmetric,
  bool_and(a.x < 10) all_below_10, bool_and(a.x >= 0) all_nonneg
from cc a left join cc t on t.matrix_id = a.matrix_id and t.i = a.j and t.j = a.i
group by a.matrix_id
"""


def matrix_reductions(spark: SparkSession, base: str) -> DataFrame:
    """Per complete matrix: total, extremes and flat positions of the first extremes."""
    return mx.reductions(_complete(spark, base))


MATRIX_REDUCTIONS_SQL = COMPLETE_SQL + """
select matrix_id, sum(x) total, max(x) max_x, min(x) min_x,
  arg_min(i * n_cols + j, (-x, i * n_cols + j))::bigint argmax,
  arg_min(i * n_cols + j, (x, i * n_cols + j))::bigint argmin
from cc group by matrix_id
"""


def matrix_axis_reductions(spark: SparkSession, base: str) -> DataFrame:
    """Column and row sums and maxima of every complete matrix."""
    return mx.axis_reductions(_complete(spark, base))


MATRIX_AXIS_REDUCTIONS_SQL = COMPLETE_SQL + """
select matrix_id, 0 axis, j idx, sum(x) sum_x, max(x) max_x from cc group by matrix_id, j
union all select matrix_id, 1, i, sum(x), max(x) from cc group by matrix_id, i
"""


def rank_one_update(spark: SparkSession, base: str) -> DataFrame:
    """A + 0.5 x y' with x the first column and y the first row of each complete square A."""
    cc = _complete_square(spark, base)
    col0 = cc.filter(F.col("j") == 0).select(K, "i", F.col("x").alias("_xi"))
    row0 = cc.filter(F.col("i") == 0).select(K, "j", F.col("x").alias("_yj"))
    out = cc.join(col0, [K, "i"]).join(row0, [K, "j"])
    return out.select(K, "i", "j", (F.col("x") + 0.5 * F.col("_xi") * F.col("_yj")).alias("x"))


RANK_ONE_UPDATE_SQL = COMPLETE_SQL + """
select a.matrix_id, a.i, a.j, a.x + 0.5 * c.x * r.x x
from cc a join cc c on c.matrix_id = a.matrix_id and c.i = a.i and c.j = 0
          join cc r on r.matrix_id = a.matrix_id and r.i = 0 and r.j = a.j
where a.n_rows = a.n_cols
"""


def symmetric_matvec(spark: SparkSession, base: str) -> DataFrame:
    """S x with S read as symmetric from the lower triangle and x[j] = j + 1."""
    s = mx.mirror_lower(_complete_square(spark, base))
    return s.groupBy(K, "i").agg(F.sum(F.col("x") * (F.col("j") + 1)).alias("y"))


SYMMETRIC_MATVEC_SQL = COMPLETE_SQL + """,
s as (select matrix_id, i, j, x from cc where n_rows = n_cols and i >= j
      union all select matrix_id, j, i, x from cc where n_rows = n_cols and i > j)
select matrix_id, i, sum(x * (j + 1)) y from s group by matrix_id, i
"""


def triangular_matvec(spark: SparkSession, base: str) -> DataFrame:
    """L x and L' x for the stored lower triangle L and x[j] = j + 1."""
    lo = mx.lower(_complete_square(spark, base))
    plain = lo.groupBy(K, "i").agg(F.sum(F.col("x") * (F.col("j") + 1)).alias("y")).withColumn(
        "trans", F.lit(False))
    trans = mx.transpose(lo).groupBy(K, "i").agg(F.sum(F.col("x") * (F.col("j") + 1)).alias("y")).withColumn(
        "trans", F.lit(True))
    return plain.unionByName(trans).select(K, "trans", "i", "y")


TRIANGULAR_MATVEC_SQL = COMPLETE_SQL + """
select matrix_id, false trans, i, sum(x * (j + 1)) y from cc where n_rows = n_cols and i >= j group by matrix_id, i
union all
select matrix_id, true, j, sum(x * (i + 1)) from cc where n_rows = n_cols and i >= j group by matrix_id, j
"""


def matmul_pairs(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """A B for every matrix and partner that are both complete and conform.

    Pairs rejected for completeness or shape are stored with the reason.
    """
    cells, catalog = _tables(spark, base)
    report = mx.validate_cells(cells, catalog)
    cc = mx.complete_cells(cells, catalog, report=report)
    status = report.select(K, "complete")
    pairs = (catalog.filter(F.col("partner_id").isNotNull()).select(K, "partner_id", "n_cols")
             .join(status, K)
             .join(catalog.select(F.col(K).alias("partner_id"), F.col("n_rows").alias("p_rows")),
                   "partner_id", "left")
             .join(status.select(F.col(K).alias("partner_id"), F.col("complete").alias("p_complete")),
                   "partner_id", "left"))
    reason = (F.when(~F.col("complete") | ~F.coalesce(F.col("p_complete"), F.lit(False)), F.lit("incomplete"))
              .when(F.col("n_cols") != F.col("p_rows"), F.lit("shape")))
    judged = pairs.withColumn("reason", reason)
    out = out_dir or run_dir(spark, "matmul_pairs")
    judged.filter(F.col("reason").isNotNull()).select(K, "partner_id", "reason").write.mode(
        "error").parquet(f"{out}/rejected")
    good = judged.filter(F.col("reason").isNull()).select(K, "partner_id")
    a = cc.join(good.select(K), K, "left_semi")
    b = cc.select(F.col(K).alias("partner_id"), "i", "j", "x").join(good, "partner_id")
    return mx.matmul(a, b.drop("partner_id"))


MATMUL_PAIRS_SQL = PAIRS_SQL + """
select pr.matrix_id, a.i, b.j, sum(a.x * b.x) x
from pr join cc a on a.matrix_id = pr.matrix_id join cc b on b.matrix_id = pr.partner_id and b.i = a.j
where pr.n_cols = pr.p_rows group by pr.matrix_id, a.i, b.j
"""


def gram_lower(spark: SparkSession, base: str) -> DataFrame:
    """Lower triangle of A A' for every complete matrix, zeros above the diagonal."""
    cc = _complete(spark, base)
    shape = cc.select(K, "n_rows").distinct()
    return mx.gram_lower(cc.select(K, "i", "j", "x"), shape).select(K, "i", "j", "x")


GRAM_LOWER_SQL = COMPLETE_SQL + """
select a.matrix_id, a.i, b.i j, sum(a.x * b.x) x from cc a join cc b
  on a.matrix_id = b.matrix_id and a.j = b.j and a.i >= b.i group by a.matrix_id, a.i, b.i
union all
select matrix_id, r.i, c.j, 0.0 from comp, unnest(range(n_rows)) r(i), unnest(range(n_rows)) c(j) where r.i < c.j
"""


def _square_with_partner(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Complete square A, and its complete partner B with n_rows equal to A's size (keyed by A)."""
    cc, pairs = _pairs(spark, base)
    cond = (F.col("n_rows") == F.col("n_cols")) & (F.col("p_rows") == F.col("n_rows"))
    b = _partner_cells(cc, pairs, cond).select(K, "i", "j", "x")
    a = cc.join(pairs.filter(cond).select(K), K, "left_semi").select(K, "i", "j", "x")
    return a, b


def symmetric_matmul(spark: SparkSession, base: str) -> DataFrame:
    """S B with S read as symmetric from the lower triangle of square A, B its partner."""
    a, b = _square_with_partner(spark, base)
    return mx.matmul(mx.mirror_lower(a), b)


SQUARE_PAIRS_SQL = PAIRS_SQL + """,
sp as (select * from pr where n_rows = n_cols and p_rows = n_rows)
"""

SYMMETRIC_MATMUL_SQL = SQUARE_PAIRS_SQL + """,
s as (select c.matrix_id, i, j, x from cc c join sp using (matrix_id) where i >= j
      union all select c.matrix_id, j, i, x from cc c join sp using (matrix_id) where i > j)
select s.matrix_id, s.i, b.j, sum(s.x * b.x) x
from s join sp on sp.matrix_id = s.matrix_id join cc b on b.matrix_id = sp.partner_id and b.i = s.j
group by s.matrix_id, s.i, b.j
"""


def triangular_matmul(spark: SparkSession, base: str) -> DataFrame:
    """L B and L' B for the stored lower triangle L of square A and its partner B."""
    a, b = _square_with_partner(spark, base)
    lo = mx.lower(a)
    plain = mx.matmul(lo, b).withColumn("trans", F.lit(False))
    trans = mx.matmul(mx.transpose(lo), b).withColumn("trans", F.lit(True))
    return plain.unionByName(trans).select(K, "trans", "i", "j", "x")


TRIANGULAR_MATMUL_SQL = SQUARE_PAIRS_SQL + """,
l as (select c.matrix_id, i, j, x from cc c join sp using (matrix_id) where i >= j),
lt as (select matrix_id, j i, i j, x from l)
select l.matrix_id, false trans, l.i, b.j, sum(l.x * b.x) x
from l join sp on sp.matrix_id = l.matrix_id join cc b on b.matrix_id = sp.partner_id and b.i = l.j
group by l.matrix_id, l.i, b.j
union all
select lt.matrix_id, true, lt.i, b.j, sum(lt.x * b.x)
from lt join sp on sp.matrix_id = lt.matrix_id join cc b on b.matrix_id = sp.partner_id and b.i = lt.j
group by lt.matrix_id, lt.i, b.j
"""


def scaled_matrix_products(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Scaled products of square A and its partner B, with a scaled matrix added, reading A's upper triangle.

    general 2AB - 0.5B, symmetric 2SB - 0.5B, triangular 2UB, triangular_t 2U'B,
    and gram 2AA' - 0.5A on and above the diagonal with A below it.  The checked
    cells of A and B are stored once and serve all five.
    """
    out = out_dir or run_dir(spark, "scaled_matrix_products")
    factors = []
    for name, cells in zip("ab", _square_with_partner(spark, base), strict=True):
        cells.write.mode("error").parquet(f"{out}/{name}")
        factors.append(spark.read.parquet(f"{out}/{name}"))
    a, b = factors
    u = mx.upper(a)
    gram = mx.upper(mx.matmul(a, mx.transpose(a), alpha=2.0, beta=-0.5, c=a))
    products = {
        "general": mx.matmul(a, b, alpha=2.0, beta=-0.5, c=b),
        "symmetric": mx.matmul(mx.mirror_upper(a), b, alpha=2.0, beta=-0.5, c=b),
        "triangular": mx.matmul(u, b, alpha=2.0),
        "triangular_t": mx.matmul(mx.transpose(u), b, alpha=2.0),
        "gram": gram.unionByName(a.filter(F.col("i") > F.col("j"))),
    }
    parts = [cells.select(K, F.lit(name).alias("product"), "i", "j", "x") for name, cells in products.items()]
    return reduce(DataFrame.unionByName, parts)


SCALED_MATRIX_PRODUCTS_SQL = SQUARE_PAIRS_SQL + """,
a as (select c.matrix_id, i, j, x from cc c join sp using (matrix_id)),
b as (select sp.matrix_id, i, j, x from sp join cc c on c.matrix_id = sp.partner_id),
f as (select 'general' product, * from a
      union all select 'symmetric', * from a where i <= j
      union all select 'symmetric', matrix_id, j, i, x from a where i < j
      union all select 'triangular', * from a where i <= j
      union all select 'triangular_t', matrix_id, j, i, x from a where i <= j),
p as (select f.matrix_id, product, f.i, b.j, 2 * sum(f.x * b.x) x
      from f join b on b.matrix_id = f.matrix_id and b.i = f.j group by all)
select p.matrix_id, product, p.i, p.j, case when product in ('general', 'symmetric') then p.x - 0.5 * b.x else p.x end x
from p join b using (matrix_id, i, j)
union all
select a.matrix_id, 'gram', a.i, a.j, case when a.i > a.j then a.x else 2 * g.x - 0.5 * a.x end
from a join (select l.matrix_id, l.i, r.i j, sum(l.x * r.x) x
             from a l join a r on r.matrix_id = l.matrix_id and r.j = l.j group by all) g using (matrix_id, i, j)
"""


def _status_rows(status: DataFrame, inverse: DataFrame) -> DataFrame:
    """Inverse cells of ok matrices, one NULL row for every other status."""
    other = status.filter(F.col("status") != "ok").select(
        K, "status", F.lit(None).cast("bigint").alias("i"), F.lit(None).cast("bigint").alias("j"),
        F.lit(None).cast("double").alias("x"))
    ok = inverse.select(K, F.lit("ok").alias("status"), "i", "j", "x")
    return ok.unionByName(other)


def _solved_once(packed: DataFrame, out: str) -> DataFrame:
    """The dense solve of packed matrices, stored below ``out``: status and inverse both come from it."""
    linalg.dense_solve(packed).write.mode("error").parquet(f"{out}/solved")
    return packed.sparkSession.read.parquet(f"{out}/solved")


def grouped_inverse(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Inverse of every complete square matrix; other matrices get a status row."""
    cells, catalog = _tables(spark, base)
    report = mx.validate_cells(cells, catalog)
    cc = mx.complete_cells(cells, catalog, report=report)
    solved = _solved_once(linalg.pack_square(cc.filter(F.col("n_rows") == F.col("n_cols"))),
                          out_dir or run_dir(spark, "grouped_inverse"))
    status = (report.join(catalog.select(K, "n_rows", "n_cols"), K)
              .join(solved.select(K, "singular"), K, "left")
              .select(K, F.when(~F.col("complete"), F.lit("incomplete"))
                      .when(F.col("n_rows") != F.col("n_cols"), F.lit("not_square"))
                      .when(F.col("singular"), F.lit("singular")).otherwise(F.lit("ok")).alias("status")))
    return _status_rows(status, linalg.inverse_cells(solved))


def grouped_determinant(spark: SparkSession, base: str) -> DataFrame:
    """Determinant, sign and log magnitude of every complete square matrix."""
    solved = linalg.dense_solve(linalg.pack_square(_complete_square(spark, base)))
    return solved.select(K, "singular", "det", "sign", "log_abs_det")


def matrix_product_inverse(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """For each matrix with a partner: P = A B, then the inverse of P with a status."""
    cells, catalog = _tables(spark, base)
    report = mx.validate_cells(cells, catalog)
    cc = mx.complete_cells(cells, catalog, report=report)
    status = report.select(K, "complete")
    pairs = (catalog.filter(F.col("partner_id").isNotNull()).select(K, "partner_id", "n_rows", "n_cols")
             .join(status, K)
             .join(catalog.select(F.col(K).alias("partner_id"), F.col("n_rows").alias("p_rows"),
                                  F.col("n_cols").alias("p_cols")), "partner_id", "left")
             .join(status.select(F.col(K).alias("partner_id"), F.col("complete").alias("p_complete")),
                   "partner_id", "left"))
    both = F.col("complete") & F.coalesce(F.col("p_complete"), F.lit(False))
    square = (F.col("n_rows") == F.col("p_cols")) & (F.col("n_cols") == F.col("p_rows"))
    good = pairs.filter(both & square)
    a = cc.join(good.select(K), K, "left_semi").select(K, "i", "j", "x")
    b = cc.select(F.col(K).alias("partner_id"), "i", "j", "x").join(good.select(K, "partner_id"), "partner_id")
    prod = mx.matmul(a, b.drop("partner_id")).join(good.select(K, "n_rows"), K)
    solved = _solved_once(linalg.pack_square(prod), out_dir or run_dir(spark, "matrix_product_inverse"))
    st = pairs.join(solved.select(K, "singular"), K, "left").select(
        K, F.when(~both, F.lit("incomplete")).when(~square, F.lit("not_square"))
        .when(F.col("singular"), F.lit("singular")).otherwise(F.lit("ok")).alias("status"))
    return _status_rows(st, linalg.inverse_cells(solved))


def matrix_form_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Valid row-form rows as cells, and complete cell-form matrices as rows."""
    rows = load(spark, base, "mat_rows").dropDuplicates([K, "i"])
    cells = mx.to_cells(rows.filter(mx.valid_row(F.col("v"), 8)))
    as_rows = mx.to_rows(_complete(spark, base).select(K, "i", "j", "x"))
    a = cells.select(F.lit("cells").alias("part"), K, "i", "j", "x",
                     F.lit(None).cast("array<double>").alias("v"))
    b = as_rows.select(F.lit("rows").alias("part"), K, "i", F.lit(None).cast("bigint").alias("j"),
                       F.lit(None).cast("double").alias("x"), "v")
    return a.unionByName(b)


MATRIX_FORM_CONVERSION_SQL = COMPLETE_SQL + """
select 'cells' part, matrix_id, i, k - 1 j, v[k] x, null::double[] v
from (select distinct * from mat_rows) r, unnest(range(1, 9)) t(k)
where len(v) = 8 and list_bool_and(list_transform(v, lambda e: e is not null and not isnan(e)))
union all
select 'rows', matrix_id, i, null, null, list(x order by j) from cc group by matrix_id, i
"""


def matrix_pair_arith(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cell-wise sum, difference, product and quotient with the partner of the same shape."""
    cc, pairs = _pairs(spark, base)
    same = (F.col("n_rows") == F.col("p_rows")) & (F.col("n_cols") == F.col("p_cols"))
    out = out_dir or run_dir(spark, "matrix_pair_arith")
    pairs.filter(~same).select(K, "partner_id", F.lit("shape").alias("reason")).write.mode(
        "error").parquet(f"{out}/rejected")
    b = _partner_cells(cc, pairs, same).select(K, "i", "j", F.col("x").alias("_b"))
    joined = cc.select(K, "i", "j", "x").join(b, [K, "i", "j"])
    eq = joined.groupBy(K).agg(F.bool_and(F.col("x") == F.col("_b")).alias("equal"))
    x, y = F.col("x"), F.col("_b")
    return joined.join(eq, K).select(K, "i", "j", (x + y).alias("add"), (x - y).alias("sub"),
                                     (x * y).alias("mul"), safe_div(x, y).alias("div"), "equal")


MATRIX_PAIR_ARITH_SQL = PAIRS_SQL + """,
j as (select pr.matrix_id, a.i, a.j, a.x, b.x y from pr
      join cc a on a.matrix_id = pr.matrix_id
      join cc b on b.matrix_id = pr.partner_id and b.i = a.i and b.j = a.j
      where pr.n_rows = pr.p_rows and pr.n_cols = pr.p_cols),
e as (select matrix_id, bool_and(x = y) equal from j group by matrix_id)
select matrix_id, i, j, x + y "add", x - y sub, x * y mul, case when y <> 0 then x / y end "div", equal
from j join e using (matrix_id)
"""


def identity_and_constant_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Identity (n_rows square), zeros, ones and 2.5-filled matrices sized like each catalog entry."""
    catalog = load(spark, base, "mat_catalog").select(K, "n_rows", "n_cols")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("value"))
                      for k, v in (("identity", None), ("zeros", 0.0), ("ones", 1.0), ("constant", 2.5))])
    spec = catalog.select(K, "n_rows", "n_cols", F.inline(kinds))
    ident = F.col("kind") == "identity"
    spec = spec.withColumn("_c", F.when(ident, F.col("n_rows")).otherwise(F.col("n_cols")))
    cells = mx.grid(spec, F.col("n_rows"), F.col("_c"), extra=["kind", "value"])
    x = F.when(F.col("kind") == "identity", F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)) \
        .otherwise(F.col("value"))
    return cells.select(K, "kind", "i", "j", x.cast("double").alias("x"))


IDENTITY_AND_CONSTANT_MATRICES_SQL = """
select matrix_id, 'identity' kind, r.i, c.j, (case when r.i = c.j then 1.0 else 0.0 end)::double x
from mat_catalog, unnest(range(n_rows)) r(i), unnest(range(n_rows)) c(j)
union all
select matrix_id, k.kind, r.i, c.j, k.v::double from mat_catalog,
  (values ('zeros', 0.0), ('ones', 1.0), ('constant', 2.5)) k(kind, v),
  unnest(range(n_rows)) r(i), unnest(range(n_cols)) c(j)
"""


def lookup_cells(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Stored values at requested (matrix_id, i, j); NULL where no cell is stored."""
    cells = mx.dedupe_cells(load(spark, base, "mat_cells"))
    return requests.select(K, "i", "j").join(cells, [K, "i", "j"], "left").select(K, "i", "j", "x")


def patch_cells(spark: SparkSession, base: str, patch: DataFrame) -> DataFrame:
    """Cells overwritten by a patch (matrix_id, i, j, x); patched cells not yet stored are added.

    A full outer join on the cell key: patched values win, everything else
    passes through, so applying the same patch twice changes nothing.
    """
    cells = mx.dedupe_cells(load(spark, base, "mat_cells")).select(K, "i", "j", "x")
    p = patch.dropDuplicates([K, "i", "j"]).select(K, "i", "j", F.col("x").alias("_new"),
                                                   F.lit(True).alias("_patched"))
    out = cells.join(p, [K, "i", "j"], "full")
    return out.select(K, "i", "j", F.when(F.col("_patched"), F.col("_new")).otherwise(F.col("x")).alias("x"))


def transposed_matmul_pairs(spark: SparkSession, base: str) -> DataFrame:
    """A' B for every complete matrix and complete partner with the same number of rows.

    C(i, j) = sum over k of A(k, i) B(k, j): a join on the shared row index
    and a grouped sum, without forming the transpose.
    """
    cc, pairs = _pairs(spark, base)
    same_rows = F.col("n_rows") == F.col("p_rows")
    b = _partner_cells(cc, pairs, same_rows).select(K, "i", "j", "x")
    a = cc.join(pairs.filter(same_rows).select(K), K, "left_semi").select(K, "i", "j", "x")
    return mx.matmul(mx.transpose(a), b)


TRANSPOSED_MATMUL_PAIRS_SQL = PAIRS_SQL + """
select pr.matrix_id, a.j i, b.j j, sum(a.x * b.x) x
from pr join cc a on a.matrix_id = pr.matrix_id join cc b on b.matrix_id = pr.partner_id and b.i = a.i
where pr.n_rows = pr.p_rows group by pr.matrix_id, a.j, b.j
"""
