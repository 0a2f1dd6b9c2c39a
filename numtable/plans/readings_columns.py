"""Row-by-row column work on readings: projections, masks, casts and math."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import (clip, compare, nan_to_null, safe_div, safe_exp, safe_ln, safe_log1p,
                                safe_sqrt, truncate_to)
from numtable.functions import round_half_away as round_scaled
from numtable.operators import table
from numtable.plans.common import distinct

READINGS = "readings"
DEDUP_SQL = "(select distinct * from readings)"


def _r(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return distinct(spark, base, READINGS, cols)


def column_projection(spark: SparkSession, base: str) -> DataFrame:
    """Pick, rename, add and drop named columns, rejecting unknown names."""
    r = _r(spark, base)
    out = table.remove_columns(r, ["c", "d", "flag", "arrival_ts", "corrects_id"])
    out = table.add_column(out, "spread", nan_to_null("a") - nan_to_null("b"))
    out = table.rename_column(out, "a", "level")
    out = table.remove_columns(out, ["b"])
    return table.select_columns(out, ["reading_id", "series_id", "obs_ts", "level", "spread"])


COLUMN_PROJECTION_SQL = f"""
select reading_id, series_id, obs_ts, a level,
  case when isnan(a) or isnan(b) then null else a - b end spread from {DEDUP_SQL}
"""


def masked_filter(spark: SparkSession, base: str) -> DataFrame:
    """Readings with a > 60 and b <= a; comparisons with NULL or NaN are false."""
    # The plain comparison keeps NaN, which the mask then drops; it alone reaches the Parquet scan.
    keep = (F.col("a") > 60.0) & compare("a", ">", 60.0) & compare("b", "<=", "a")
    return distinct(spark, base, READINGS, ["reading_id", "a", "b"], where=keep).select("reading_id", "a", "b")


MASKED_FILTER_SQL = f"""
select reading_id, a, b from {DEDUP_SQL}
where a > 60 and b <= a and not isnan(a) and not isnan(b)
"""


def missing_cell_map(spark: SparkSession, base: str) -> DataFrame:
    """For every reading and signal column, whether the value is NULL or NaN."""
    r = _r(spark, base, ["reading_id", "a", "b", "c", "d"])
    return table.missing_map(r, ["reading_id"], ["a", "b", "c", "d"])


MISSING_CELL_MAP_SQL = " union all ".join(
    f"select reading_id, '{c}' \"column\", ({c} is null or isnan({c})) is_missing from {DEDUP_SQL}"
    for c in "abcd")


def fill_missing_values(spark: SparkSession, base: str) -> DataFrame:
    """Signals with NULL and NaN replaced by 0.0, plus a constant weight of 1.0."""
    r = _r(spark, base, ["reading_id", "a", "b", "c", "d"])
    out = table.fill_missing(r, ["a", "b", "c", "d"], 0.0)
    return table.add_column(out, "weight", F.lit(1.0))


FILL_MISSING_VALUES_SQL = f"""
select reading_id, {", ".join(f"case when {c} is null or isnan({c}) then 0.0 else {c} end {c}" for c in "abcd")},
  1.0::double weight from {DEDUP_SQL}
"""


def numeric_cast(spark: SparkSession, base: str) -> DataFrame:
    """d as a 32-bit and a as a 64-bit integer, truncated toward zero, NULL if impossible."""
    r = _r(spark, base, ["reading_id", "a", "d"])
    return r.select("reading_id", truncate_to("d", "int").alias("d_int"),
                    truncate_to("a", "bigint").alias("a_long"))


NUMERIC_CAST_SQL = f"""
select reading_id,
  case when not isnan(d) and d > -2147483649 and d < 2147483648 then cast(trunc(d) as integer) end d_int,
  case when not isnan(a) and a >= -9.223372036854775808e18 and a < 9.223372036854775808e18 then cast(trunc(a) as bigint) end a_long
from {DEDUP_SQL}
"""


def column_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise arithmetic of a and b and with constants; NULL on any missing operand."""
    r = _r(spark, base, ["reading_id", "a", "b"])
    a, b = nan_to_null("a"), nan_to_null("b")
    return r.select("reading_id", (a + b).alias("add"), (a - b).alias("sub"),
                    (a * b).alias("mul"), safe_div(a, b).alias("div"),
                    (a + 10).alias("plus10"), (F.lit(2.0) * a).alias("twice"),
                    (-a).alias("neg"), F.abs(a - b).alias("absdiff"))


COLUMN_ARITHMETIC_SQL = f"""
with r as (select reading_id, case when isnan(a) then null else a end a,
                  case when isnan(b) then null else b end b from {DEDUP_SQL})
select reading_id, a + b "add", a - b sub, a * b mul, case when b <> 0 then a / b end "div",
       a + 10 plus10, 2 * a twice, -a neg, abs(a - b) absdiff from r
"""


def table_scalar_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric column of readings plus 1, less 1, times 2 and halved: one row per reading and operation."""
    r = _r(spark, base, ["reading_id", "a", "b", "c", "d"])
    return table.scalar_arithmetic(r, {"add": 1, "subtract": 1, "multiply": 2, "divide": 2}, keep=["reading_id"])


TABLE_SCALAR_ARITHMETIC_SQL = f"""
with r as (select reading_id, case when isnan(a) then null else a end a, case when isnan(b) then null else b end b,
                  case when isnan(c) then null else c end c, case when isnan(d) then null else d end d from {DEDUP_SQL})
select reading_id, 'add' op, a + 1 a, b + 1 b, c + 1 c, d + 1 d from r
union all select reading_id, 'subtract', a - 1, b - 1, c - 1, d - 1 from r
union all select reading_id, 'multiply', a * 2, b * 2, c * 2, d * 2 from r
union all select reading_id, 'divide', a / 2, b / 2, c / 2, d / 2 from r
"""


def elementwise_math(spark: SparkSession, base: str) -> DataFrame:
    """Square root and log of c, e^(a/100); NULL where undefined or overflowing."""
    r = _r(spark, base, ["reading_id", "a", "c"])
    return r.select("reading_id", safe_sqrt("c").alias("sqrt_c"), safe_ln("c").alias("ln_c"),
                    safe_exp(nan_to_null("a") / 100).alias("exp_a"))


ELEMENTWISE_MATH_SQL = f"""
with r as (select reading_id, case when isnan(a) then null else a end a,
                  case when isnan(c) then null else c end c from {DEDUP_SQL})
select reading_id, case when c >= 0 then sqrt(c) end sqrt_c, case when c > 0 then ln(c) end ln_c,
       case when a / 100 < 709.78 then exp(a / 100) end exp_a from r
"""


def clip_values(spark: SparkSession, base: str) -> DataFrame:
    """a clamped into [20, 80]; missing stays missing."""
    r = _r(spark, base, ["reading_id", "a"])
    return r.select("reading_id", clip("a", 20.0, 80.0).alias("clipped"))


CLIP_VALUES_SQL = f"""
select reading_id, case when a is null or isnan(a) then null else greatest(20.0, least(80.0, a)) end clipped
from {DEDUP_SQL}
"""


def round_half_away(spark: SparkSession, base: str) -> DataFrame:
    """a rounded to 2 and to -1 decimals, halves away from zero, on the scaled double."""
    r = _r(spark, base, ["reading_id", "a"])
    return r.select("reading_id", round_scaled("a", 2).alias("round2"),
                    round_scaled("a", -1).alias("round_tens"))


def _round_sql(d: int) -> str:
    f = 10.0 ** d
    if d >= 0:
        return f"sign(a * {f!r}) * floor(abs(a * {f!r}) + 0.5) / {f!r}"
    return f"sign(a * {f!r}) * floor(abs(a * {f!r}) + 0.5) * {10.0 ** (-d)!r}"


ROUND_HALF_AWAY_SQL = f"""
with r as (select reading_id, case when isnan(a) then null else a end a from {DEDUP_SQL})
select reading_id, {_round_sql(2)} round2, {_round_sql(-1)} round_tens from r
"""


def variance_transforms(spark: SparkSession, base: str) -> DataFrame:
    """log(1 + c), sqrt(|c|) and Box-Cox of c at lambda 0.5 and 0."""
    r = _r(spark, base, ["reading_id", "c"])
    c = nan_to_null("c")
    lam = 0.5
    return r.select("reading_id", safe_log1p(c).alias("log1p_c"),
                    F.sqrt(F.abs(c)).alias("sqrt_abs_c"),
                    F.when(c > 0, (F.pow(c, lam) - 1) / lam).alias("boxcox_half"),
                    safe_ln(c).alias("boxcox_zero"))


VARIANCE_TRANSFORMS_SQL = f"""
with r as (select reading_id, case when isnan(c) then null else c end c from {DEDUP_SQL})
select reading_id, case when c > -1 then ln(1 + c) end log1p_c, sqrt(abs(c)) sqrt_abs_c,
       case when c > 0 then (power(c, 0.5) - 1) / 0.5 end boxcox_half,
       case when c > 0 then ln(c) end boxcox_zero from r
"""


def apply_function(df: DataFrame, col: str, func: Callable[[Column], Column] | Callable,
                   out: str, vectorized: bool = False) -> DataFrame:
    """Map a user function over one column.

    ``func`` is normally a Column -> Column callable built from Spark
    functions, which stays inside generated code.  With ``vectorized=True``
    it is a pandas Series -> Series function run as an Arrow-batched
    ``pandas_udf``, for logic Spark cannot express.
    """
    if vectorized:
        from pyspark.sql.functions import pandas_udf

        udf = pandas_udf(func, "double")
        return df.withColumn(out, udf(F.col(col)))
    return df.withColumn(out, func(F.col(col)))


def apply_user_function(spark: SparkSession, base: str) -> DataFrame:
    """A user function (here a logistic squash of a around 50) mapped over every reading."""
    r = _r(spark, base, ["reading_id", "a"])

    def squash(c: Column) -> Column:
        return 1.0 / (1.0 + F.exp(-(nan_to_null(c) - 50.0) / 10.0))

    return apply_function(r, "a", squash, "value").select("reading_id", "a", "value")
