"""Jobs over process observations: cleaning, scaling, encoding and feature expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.operators import features as ft
from numtable.operators import stats, table
from numtable.plans.common import distinct
from numtable.session import run_dir

FEATURES = ["f1", "f2", "f3", "f4"]
OBS = "(select distinct * from observations)"

# 2026-02-01 00:00:00 UTC in seconds since the epoch: readings before it form the baseline.
BASELINE_END_EPOCH = 1_769_904_000


def _obs(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return distinct(spark, base, "observations", cols)


def drop_incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Observations with every feature, grade and target present (and no NaN)."""
    cols = ["obs_id", "site", *FEATURES, "grade", "target"]
    return table.drop_missing(_obs(spark, base, cols), [*FEATURES, "grade", "target"])


DROP_INCOMPLETE_ROWS_SQL = f"""
select obs_id, site, f1, f2, f3, f4, grade, target from {OBS}
where f1 is not null and f2 is not null and f3 is not null and f4 is not null
  and grade is not null and target is not null
  and not isnan(f1) and not isnan(f2) and not isnan(f3) and not isnan(f4) and not isnan(target)
"""


def min_max_scale(spark: SparkSession, base: str) -> DataFrame:
    """f1, f2, f3 scaled to 0..1 over their own non-NULL values (0 if constant)."""
    o = _obs(spark, base, ["obs_id", "f1", "f2", "f3"])
    return ft.min_max_scale(o, ["f1", "f2", "f3"]).select("obs_id", "f1", "f2", "f3")


MIN_MAX_SCALE_SQL = f"""
with o as (select obs_id, f1, f2, f3 from {OBS}),
m as (select min(f1) l1, max(f1) h1, min(f2) l2, max(f2) h2, min(f3) l3, max(f3) h3 from o)
select obs_id,
  case when f1 is null then null when h1 > l1 then (f1 - l1) / (h1 - l1) else 0 end f1,
  case when f2 is null then null when h2 > l2 then (f2 - l2) / (h2 - l2) else 0 end f2,
  case when f3 is null then null when h3 > l3 then (f3 - l3) / (h3 - l3) else 0 end f3
from o, m
"""


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """f1, f2, f3 standardised within each site (0 when the deviation is 0)."""
    o = _obs(spark, base, ["obs_id", "site", "f1", "f2", "f3"])
    return ft.standard_scale(o, ["f1", "f2", "f3"], by=["site"]).select(
        "obs_id", "site", "f1", "f2", "f3")


STANDARD_SCALE_SQL = f"""
with o as (select obs_id, site, f1, f2, f3 from {OBS}),
m as (select site, avg(f1) m1, stddev_samp(f1) s1, avg(f2) m2, stddev_samp(f2) s2,
             avg(f3) m3, stddev_samp(f3) s3 from o group by site)
select obs_id, site,
  case when f1 is null then null when s1 > 0 then (f1 - m1) / s1 else 0 end f1,
  case when f2 is null then null when s2 > 0 then (f2 - m2) / s2 else 0 end f2,
  case when f3 is null then null when s3 > 0 then (f3 - m3) / s3 else 0 end f3
from o join m using (site)
"""


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    """Grade codes: 0-based index in the binary-sorted distinct grades; NULL stays NULL."""
    o = _obs(spark, base, ["obs_id", "grade"])
    return ft.label_encode(o, "grade").select("obs_id", "grade", "code")


LABEL_ENCODE_SQL = f"""
with o as (select obs_id, grade from {OBS}),
v as (select grade, (row_number() over (order by grade) - 1)::integer code
      from (select distinct grade from o where grade is not null))
select obs_id, grade, code from o left join v using (grade)
"""


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Indicator array over the binary-sorted distinct grades; NULL grade gives zeros."""
    o = _obs(spark, base, ["obs_id", "grade"])
    return ft.one_hot_encode(o, "grade").select("obs_id", "onehot")


ONE_HOT_ENCODE_SQL = f"""
with o as (select obs_id, grade from {OBS}),
v as (select grade, row_number() over (order by grade) - 1 code
      from (select distinct grade from o where grade is not null)),
k as (select count(*) k from v)
select obs_id, list_transform(range(k), lambda j: case when j = code then 1.0 else 0.0 end::double) onehot
from o left join v using (grade), k
"""


def polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """f1 and f2 with their squares and cubes, no interaction terms."""
    o = _obs(spark, base, ["obs_id", "f1", "f2"])
    return ft.polynomial_features(o, ["f1", "f2"], degree=3).select(
        "obs_id", "f1", "f2", "f1_pow2", "f1_pow3", "f2_pow2", "f2_pow3")


POLYNOMIAL_FEATURES_SQL = f"""
select obs_id, f1, f2, power(f1, 2) f1_pow2, power(f1, 3) f1_pow3, power(f2, 2) f2_pow2,
       power(f2, 3) f2_pow3 from {OBS}
"""


def cross_terms_with_bias(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise products of f1, f2, f3 and a trailing bias column of ones."""
    o = _obs(spark, base, ["obs_id", "f1", "f2", "f3"])
    out = ft.add_bias(ft.cross_terms(o, ["f1", "f2", "f3"]))
    return out.select("obs_id", "f1_x_f2", "f1_x_f3", "f2_x_f3", "bias")


CROSS_TERMS_WITH_BIAS_SQL = f"""
select obs_id, f1 * f2 f1_x_f2, f1 * f3 f1_x_f3, f2 * f3 f2_x_f3, 1.0::double bias from {OBS}
"""


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Sample covariance and correlation of every ordered pair of f1..f4 and target."""
    names = [*FEATURES, "target"]
    o = table.drop_missing(_obs(spark, base, ["obs_id", *names]), names)
    return stats.covariance_matrix(o, names)


def _corr_sql() -> str:
    names = [*FEATURES, "target"]
    parts = []
    for a in names:
        for b in names:
            parts.append(f"""select '{a}' var_a, '{b}' var_b, coalesce(covar_samp({a}, {b}), 0) cov,
              coalesce(case when stddev_samp({a}) * stddev_samp({b}) > 0
                then covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) end, 0) corr from c""")
    cond = " and ".join(f"{n} is not null and not isnan({n})" for n in names)
    return f"with c as (select * from {OBS} where {cond}) " + " union all ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def feature_matrix_build(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready feature vectors: scaled f1..f3, grade indicators, s1^2, s1*s2, bias.

    The scaling statistics and the grade vocabulary are stored beside the
    result so that new rows can be encoded the same way.
    """
    o = _obs(spark, base, ["obs_id", "f1", "f2", "f3", "grade", "target"])
    o = table.drop_missing(o, ["f1", "f2", "f3", "grade", "target"])
    scaled_cols = ["f1", "f2", "f3"]
    scaler = ft.fit_standard(o, scaled_cols)
    vocab = ft.fit_labels(o, "grade")
    out = out_dir or run_dir(spark, "feature_matrix_build")
    scaler.write.mode("error").parquet(f"{out}/scaler")
    vocab.write.mode("error").parquet(f"{out}/grades")
    scaler = spark.read.parquet(f"{out}/scaler")
    vocab = spark.read.parquet(f"{out}/grades")
    s = ft.apply_standard(o, scaler, scaled_cols)
    s = ft.one_hot_encode(s, "grade", vocab)
    vec = F.concat(ft.vector(scaled_cols), F.col("onehot"),
                   F.array(F.col("f1") * F.col("f1"), F.col("f1") * F.col("f2"), F.lit(1.0)))
    return s.select("obs_id", vec.alias("features"), F.col("target").alias("label"))


FEATURE_MATRIX_BUILD_SQL = f"""
with o as (select obs_id, f1, f2, f3, grade, target from {OBS}
           where f1 is not null and f2 is not null and f3 is not null and grade is not null
             and target is not null and not isnan(f1) and not isnan(f2) and not isnan(f3)
             and not isnan(target)),
m as (select avg(f1) m1, stddev_samp(f1) s1, avg(f2) m2, stddev_samp(f2) s2,
             avg(f3) m3, stddev_samp(f3) s3 from o),
v as (select grade, row_number() over (order by grade) - 1 code from (select distinct grade from o)),
k as (select count(*) k from v),
z as (select obs_id, target,
        case when s1 > 0 then (f1 - m1) / s1 else 0 end z1,
        case when s2 > 0 then (f2 - m2) / s2 else 0 end z2,
        case when s3 > 0 then (f3 - m3) / s3 else 0 end z3, code, k
      from o join v using (grade), m, k)
select obs_id,
  list_concat([z1, z2, z3]::double[],
              list_transform(range(k), lambda j: case when j = code then 1.0 else 0.0 end::double),
              [z1 * z1, z1 * z2, 1.0]::double[]) features,
  target label
from z
"""


def z_score_against_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Readings from February on, scored against their series' January readings."""
    from numtable.plans.readings_order import _readings

    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"],
                  where=F.col("a").isNotNull() & ~F.isnan("a"))
    cut = F.timestamp_seconds(F.lit(BASELINE_END_EPOCH))  # an instant, whatever the session time zone
    baseline = r.filter(F.col("obs_ts") < cut)
    later = r.filter(F.col("obs_ts") >= cut)
    return ft.z_score(later, baseline, "a", by=["series_id"]).select("reading_id", "series_id", "z")


Z_SCORE_AGAINST_BASELINE_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, a from readings where a is not null and not isnan(a)),
b as (select series_id, avg(a) mu, stddev_samp(a) sd, count(*) bn from r
      where obs_ts < timestamptz '2026-02-01 00:00:00+00' group by series_id)
select reading_id, series_id,
  case when bn is null then null when coalesce(sd, 0) > 0 then (a - mu) / sd else 0 end z
from r left join b using (series_id) where obs_ts >= timestamptz '2026-02-01 00:00:00+00'
"""


def describe_brief(spark: SparkSession, base: str) -> DataFrame:
    """One labelled row of mean, sample deviation, min and max per observation variable."""
    names = [*FEATURES, "target"]
    o = _obs(spark, base, ["obs_id", *names])
    o = o.select("obs_id", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in names])
    return stats.describe(o, names, quartiles=False).select("column", "mean", "std", "min", "max")


DESCRIBE_BRIEF_SQL = " union all ".join(
    f"""select '{c}' "column", avg(v) mean, coalesce(stddev_samp(v), 0) std, min(v) "min", max(v) "max"
    from (select case when isnan({c}) then null else {c} end v from {OBS})"""
    for c in [*FEATURES, "target"])
