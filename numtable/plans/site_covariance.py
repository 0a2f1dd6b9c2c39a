"""Per-site covariance matrices of observation features: precision matrices, distances and regression models.

Spark reduces the observations to one small covariance matrix per site in a
single grouped aggregate (streaming co-moments, merged across tasks); the
dense kernel then inverts each matrix or takes its determinant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.operators import linalg, models, table
from numtable.plans.common import distinct
from numtable.session import run_dir

FEATURES = ["f1", "f2", "f3", "f4"]


def site_precision_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Inverse of the 3-by-3 covariance of f1, f2, f3 per site, or a singular status row."""
    cols = ["f1", "f2", "f3"]
    o = table.drop_missing(distinct(spark, base, "observations", ["obs_id", "site", *cols]), cols)
    solved = linalg.dense_solve(linalg.covariance_cells(o, cols, ["site"]), key="site")
    inv = linalg.inverse_cells(solved, key="site").select(
        "site", F.lit("ok").alias("status"), F.col("i").cast("int"), F.col("j").cast("int"), "x")
    sing = solved.filter("singular").select(
        "site", F.lit("singular").alias("status"), F.lit(None).cast("int").alias("i"),
        F.lit(None).cast("int").alias("j"), F.lit(None).cast("double").alias("x"))
    return inv.unionByName(sing)


def site_generalized_variance(spark: SparkSession, base: str) -> DataFrame:
    """Determinant, sign and log magnitude of the 4-by-4 feature covariance per site (n >= 2)."""
    cols = ["f1", "f2", "f3", "f4"]
    o = table.drop_missing(distinct(spark, base, "observations", ["obs_id", "site", *cols]), cols)
    cov = linalg.covariance_cells(o, cols, ["site"]).filter(F.col("n_obs") >= 2)
    solved = linalg.dense_solve(cov, key="site", extra=["n_obs"])
    return solved.select("site", F.col("n_obs").cast("bigint").alias("n"), "det",
                         F.col("sign").cast("int"), "log_abs_det")


def site_outlier_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance of every complete observation from its site's mean, under the site's covariance of f1, f2 and f3."""
    cols = ["f1", "f2", "f3"]
    o = table.drop_missing(distinct(spark, base, "observations", ["obs_id", "site", *cols]), cols)
    return linalg.group_distances(o, cols, "site").select("obs_id", "site", "distance")


SITE_OUTLIER_DISTANCES_SQL = """
with o as (select distinct obs_id, site, f1, f2, f3 from observations where f1 + f2 + f3 is not null and not isnan(f1 + f2 + f3)),
c as (select site, count(*) n, avg(f1) m1, avg(f2) m2, avg(f3) m3, var_samp(f1) a, covar_samp(f1, f2) b, covar_samp(f1, f3) c,
        var_samp(f2) d, covar_samp(f2, f3) e, var_samp(f3) f from o group by site),
i as (select *, a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d) det from c)
select obs_id, o.site, case when n > 1 and det > 0 then sqrt((
    (d * f - e * e) * (f1 - m1) ^ 2 + (a * f - c * c) * (f2 - m2) ^ 2 + (a * d - b * b) * (f3 - m3) ^ 2
    + 2 * (c * e - b * f) * (f1 - m1) * (f2 - m2) + 2 * (b * e - c * d) * (f1 - m1) * (f3 - m3) + 2 * (b * c - a * e) * (f2 - m2) * (f3 - m3)) / det) end distance
from o join i on o.site is not distinct from i.site
"""


def site_ridge_regression(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One ridge model of the target per site; the models are stored, so that new observations can be scored.

    ``models.predict_by_group`` scores observations with the table in
    ``{out_dir}/models``.
    """
    o = table.drop_missing(distinct(spark, base, "observations", ["obs_id", "site", *FEATURES, "target"]), [*FEATURES, "target"])
    path = f"{out_dir or run_dir(spark, 'site_ridge_regression')}/models"
    models.fit_ridge(o, FEATURES, "target", "site").write.mode("error").parquet(path)
    return spark.read.parquet(path).select("site", "n", *[F.col("weights")[k].alias(f"w{k + 1}") for k in range(len(FEATURES))], "bias", "rmse", "r2")


def _ridge_sql(k: int = 4) -> str:
    """Gaussian elimination of the normal equations, written out; they are positive definite, so no pivoting is needed."""
    first = [f"covar_pop(f{i + 1}, f{j + 1}) * count(*) + {int(i == j)} a{i}{j}" for i in range(k) for j in range(k)]
    first += [f"covar_pop(f{i + 1}, target) * count(*) a{i}{k}" for i in range(k)]
    ctes = []
    for p in range(k):
        rows = [f"a{i}{j} - a{i}{p} * a{p}{j} / a{p}{p} as a{i}{j}" for i in range(p + 1, k) for j in range(p + 1, k + 1)]
        ctes.append(f"e{p + 1} as (select * {'replace (' + ', '.join(rows) + ')' if rows else ''} from e{p})")
    chain = f"e{k}"
    for i in reversed(range(k)):
        terms = " - ".join([f"a{i}{k}"] + [f"a{i}{j} * w{j + 1}" for j in range(i + 1, k)])
        ctes.append(f"b{i} as (select *, ({terms}) / a{i}{i} w{i + 1} from {chain})")
        chain = f"b{i}"
    used = " and ".join(f"{c} is not null and not isnan({c})" for c in ("f1", "f2", "f3", "f4", "target"))
    score = " + ".join(f"w{i} * f{i}" for i in range(1, k + 1))
    return f"""
with o as (select distinct * from observations where {used}),
e0 as (select site, count(*) n, avg(target) y, {', '.join(f'avg(f{i}) x{i}' for i in range(1, k + 1))}, {', '.join(first)} from o group by site),
{', '.join(ctes)},
m as (select *, y - ({' + '.join(f'w{i} * x{i}' for i in range(1, k + 1))}) bias from {chain}),
e as (select m.site, avg((target - bias - ({score})) ^ 2) mse, var_pop(target) v from o join m on o.site is not distinct from m.site group by m.site)
select m.site, n, w1, w2, w3, w4, bias, sqrt(mse) rmse, case when v > 0 then 1 - mse / v end r2 from m join e on m.site is not distinct from e.site
"""


SITE_RIDGE_REGRESSION_SQL = _ridge_sql()
