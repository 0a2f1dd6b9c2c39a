"""Jobs that pair, append, gather and remove rows by position.

Positions are dense row numbers in a key order (``order.positions``);
operations between tables become equi-joins on the position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import nan_to_null, safe_div
from numtable.operators import order as od
from numtable.operators import table
from numtable.plans.common import distinct, load

READINGS = "(select distinct * from readings)"
OBS = "(select distinct * from observations)"


def _numbered(df: DataFrame, key: str, pos: str = "pos", total: int | None = None) -> DataFrame:
    return od.positions(df, [key], pos=pos, total=total)


def concat_tables(spark: SparkSession, base: str) -> DataFrame:
    """Readings (a, b) by reading_id, then observations (f1, f2) by obs_id, numbered."""
    r = distinct(spark, base, "readings", ["reading_id", "a", "b"])
    o = distinct(spark, base, "observations", ["obs_id", "f1", "f2"])
    first = r.count()
    parts = [_numbered(r, "reading_id", "_p", first).select("_p", "a", "b"),
             _numbered(o, "obs_id", "_p").select("_p", "f1", "f2")]
    both = table.concat_by_position(parts, source="source")
    pos = F.when(F.col("source") == 0, F.col("_p")).otherwise(F.col("_p") + F.lit(first))
    return both.select(pos.cast("bigint").alias("pos"), F.col("source").cast("int"), "a", "b")


CONCAT_TABLES_SQL = f"""
with r as (select row_number() over (order by reading_id) - 1 p, a, b from {READINGS}),
o as (select row_number() over (order by obs_id) - 1 p, f1, f2 from {OBS}),
n as (select count(*) n from r)
select p pos, 0::integer source, a, b from r
union all select p + n, 1, f1, f2 from o, n
"""


def table_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """Readings (a, b, c) and observations (f1, f2) paired by row and column position."""
    r = distinct(spark, base, "readings", ["reading_id", "a", "b", "c"])
    o = distinct(spark, base, "observations", ["obs_id", "f1", "f2"])
    (r, n_r), (o, n_o) = od.without_tails([(r, "reading_id"), (o, "obs_id")])
    left = _numbered(r, "reading_id", total=n_r).select("pos", *[nan_to_null(c).alias(c) for c in "abc"])
    right = _numbered(o, "obs_id", total=n_o).select("pos", nan_to_null("f1").alias("f1"),
                                                     nan_to_null("f2").alias("f2"))
    paired = table.align_by_position(left, right, how="inner", flag=None)
    a, b, f1, f2 = F.col("a"), F.col("b"), F.col("f1"), F.col("f2")
    return paired.select("pos", (a + f1).alias("add_a"), (b + f2).alias("add_b"),
                         (a - f1).alias("sub_a"), (a * f1).alias("mul_a"),
                         safe_div(a, f1).alias("div_a"), "c")


TABLE_ARITHMETIC_SQL = f"""
with r as (select row_number() over (order by reading_id) - 1 pos,
             case when isnan(a) then null else a end a, case when isnan(b) then null else b end b,
             case when isnan(c) then null else c end c from {READINGS}),
o as (select row_number() over (order by obs_id) - 1 pos, f1, f2 from {OBS})
select pos, a + f1 add_a, b + f2 add_b, a - f1 sub_a, a * f1 mul_a,
  case when f1 <> 0 then a / f1 end div_a, c from r join o using (pos)
"""


def positional_align(spark: SparkSession, base: str) -> DataFrame:
    """The i-th observation beside the i-th prediction, flagging rows without a partner."""
    o = distinct(spark, base, "observations", ["obs_id", "target"])
    p = load(spark, base, "predictions").select("pred_id", "predicted")
    out = table.align_by_position(_numbered(o, "obs_id"), _numbered(p, "pred_id"))
    return out.select("pos", "obs_id", "pred_id", "target", "predicted", "matched")


POSITIONAL_ALIGN_SQL = f"""
with o as (select row_number() over (order by obs_id) - 1 pos, obs_id, target from {OBS}),
p as (select row_number() over (order by pred_id) - 1 pos, pred_id, predicted from predictions)
select coalesce(o.pos, p.pos) pos, obs_id, pred_id, target, predicted,
  o.pos is not null and p.pos is not null matched
from o full join p on o.pos = p.pos
"""


def gather_readings(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Readings at requested positions of reading_id order; ``requests`` holds (out_pos, pos)."""
    r = distinct(spark, base, "readings", ["reading_id", "a"])
    got = table.take_rows(_numbered(r, "reading_id"), requests)
    return got.select("out_pos", "pos", "reading_id", "a")


def drop_observations(spark: SparkSession, base: str, drops: DataFrame) -> DataFrame:
    """Observations in obs_id order without the listed positions, renumbered from 0."""
    o = distinct(spark, base, "observations", ["obs_id"])
    kept = table.drop_rows(_numbered(o, "obs_id"), drops)
    return od.positions(kept, ["pos"], pos="new_pos").select("new_pos", "obs_id")


def observation_count(spark: SparkSession, base: str) -> int:
    return distinct(spark, base, "observations", ["obs_id"]).count()


def reading_count(spark: SparkSession, base: str) -> int:
    return distinct(spark, base, "readings", ["reading_id"]).count()
