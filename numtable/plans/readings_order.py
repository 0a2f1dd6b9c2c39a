"""Ordered work on each sensor series: positions, running and moving values.

Within a series rows are ordered by ``obs_ts`` then ``reading_id``.  Every
job goes through ``numtable.operators.order``, which splits a busy series
into bounded chunks instead of sending it to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import nan_to_null
from numtable.operators import order as od
from numtable.plans.common import distinct

TIME_ORDER = ["obs_ts", "reading_id"]


def _readings(spark: SparkSession, base: str, cols: list[str], where=None) -> DataFrame:
    df = distinct(spark, base, "readings", cols, where)
    return df.select(*[nan_to_null(c).alias(c) if c in ("a", "b", "c", "d") else F.col(c)
                       for c in cols])


def _with_pos(df: DataFrame) -> tuple[DataFrame, int]:
    ch = od.chunk(df, ["series_id"], TIME_ORDER)
    return od.positions_of(ch, "pos"), ch.total


def readings_outlier_trend(spark: SparkSession, base: str) -> DataFrame:
    """The 20 readings most above their series' level, with the trend at that moment.

    Adds a 7-reading trailing mean and the running sum of a in time order,
    and the z-score of a against its series' mean and sample deviation.
    """
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"],
                  where=F.col("a").isNotNull() & ~F.isnan("a"))
    pos, total = _with_pos(r)
    moving = od.framed(pos, ["series_id"], "pos", 6, 0, lambda w: {
        "a_mean7": F.when(F.col("pos") >= 6, F.avg("a").over(w.rowsBetween(-6, 0)))},
        total=total)
    run = od.running(moving, ["series_id"], TIME_ORDER, {"a_cumsum": ("sum", "a")}, total=total)
    level = r.groupBy("series_id").agg(F.avg("a").alias("_mu"), F.stddev_samp("a").alias("_sd"))
    scored = run.join(level, "series_id").withColumn(
        "z", F.when(F.col("_sd") > 0, (F.col("a") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0)))
    return scored.orderBy(F.col("z").desc(), F.col("reading_id").asc()).limit(20).select(
        "reading_id", "series_id", "obs_ts", "a", "a_mean7", "a_cumsum", "z")


READINGS_OUTLIER_TREND_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, a from readings where a is not null and not isnan(a)),
w as (select *,
   case when row_number() over s > 6 then avg(a) over (s rows between 6 preceding and current row) end a_mean7,
   sum(a) over (s rows between unbounded preceding and current row) a_cumsum,
   avg(a) over (partition by series_id) mu, stddev_samp(a) over (partition by series_id) sd
 from r window s as (partition by series_id order by obs_ts, reading_id))
select reading_id, series_id, obs_ts, a, a_mean7, a_cumsum,
       case when sd > 0 then (a - mu) / sd else 0 end z
from w order by z desc, reading_id limit 20
"""


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per series in time order, running sum, maximum and minimum of present a."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    out = od.running(r, ["series_id"], TIME_ORDER, {
        "cum_sum": ("sum", "a"), "cum_max": ("max", "a"), "cum_min": ("min", "a")})
    return out.select("reading_id", "series_id", "cum_sum", "cum_max", "cum_min")


RUNNING_TOTALS_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings)
select reading_id, series_id, sum(a) over s cum_sum, max(a) over s cum_max, min(a) over s cum_min
from r window s as (partition by series_id order by obs_ts, reading_id rows between unbounded preceding and current row)
"""


def series_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per series in time order, a minus the value 1 and 3 rows earlier (0 at the start)."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    pos, total = _with_pos(r)

    def diffs(w):
        return {
            "diff1": F.when(F.col("pos") < 1, F.lit(0.0)).otherwise(F.col("a") - F.lag("a", 1).over(w)),
            "diff3": F.when(F.col("pos") < 3, F.lit(0.0)).otherwise(F.col("a") - F.lag("a", 3).over(w)),
        }

    out = od.framed(pos, ["series_id"], "pos", 3, 0, diffs, total=total)
    return out.select("reading_id", "pos", "diff1", "diff3")


SERIES_DIFF_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) - 1 pos from r)
select reading_id, pos,
  case when pos < 1 then 0 else a - lag(a, 1) over s end diff1,
  case when pos < 3 then 0 else a - lag(a, 3) over s end diff3
from p window s as (partition by series_id order by pos)
"""


def rolling_mean_centered(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the mean of a over the reading and two neighbours on each side."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    pos, total = _with_pos(r)

    def centred(w):
        f = w.rowsBetween(-2, 2)
        return {"mean5": F.when((F.count(F.lit(1)).over(f) == 5) & (F.count("a").over(f) == 5),
                                F.avg("a").over(f))}

    out = od.framed(pos, ["series_id"], "pos", 2, 2, centred, total=total)
    return out.select("reading_id", "pos", "mean5")


ROLLING_MEAN_CENTERED_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) - 1 pos from r)
select reading_id, pos,
  case when count(*) over f = 5 and count(a) over f = 5 then avg(a) over f end mean5
from p window f as (partition by series_id order by pos rows between 2 preceding and 2 following)
"""


def ewm_smoothing(spark: SparkSession, base: str) -> DataFrame:
    """Per series in time order, exponentially smoothed a with alpha 0.3."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    return od.ewm(r, ["series_id"], TIME_ORDER, "a", 0.3).select("reading_id", "ewm")


EWM_SMOOTHING_SQL = """
with recursive r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) pos from r),
e(series_id, pos, reading_id, y) as (
  select series_id, pos, reading_id, a from p where pos = 1
  union all
  select p.series_id, p.pos, p.reading_id,
         case when p.a is null then e.y when e.y is null then p.a else 0.3 * p.a + 0.7 * e.y end
  from e join p on p.series_id = e.series_id and p.pos = e.pos + 1)
select reading_id, y ewm from e
"""


def ordinal_rank(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the ascending ordinal rank of a, ties in time order; NULL a gets NULL."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    present = r.filter(F.col("a").isNotNull())
    ranked = od.positions(present, ["a", *TIME_ORDER], by=["series_id"], pos="_r")
    out = r.select("reading_id").join(
        ranked.select("reading_id", (F.col("_r") + 1).alias("rank")), "reading_id", "left")
    return out.select("reading_id", "rank")


ORDINAL_RANK_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings)
select reading_id, case when a is not null then row_number() over (partition by series_id, a is null order by a, obs_ts, reading_id) end "rank" from r
"""


def sort_by_value(spark: SparkSession, base: str) -> DataFrame:
    """All readings sorted by a descending (missing last, ties by reading_id), numbered."""
    r = _readings(spark, base, ["reading_id", "a"])
    out = od.positions(r, [od.Key("a", ascending=False, nulls_last=True), "reading_id"])
    return out.select("pos", "reading_id", "a")


SORT_BY_VALUE_SQL = """
with r as (select distinct reading_id, case when isnan(a) then null else a end a from readings)
select row_number() over (order by a desc nulls last, reading_id) - 1 pos, reading_id, a from r
"""


def argsort_positions(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the stable permutation of time positions that sorts a ascending."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    pos, _ = _with_pos(r)
    out = od.positions(pos, [od.Key("a", nulls_last=True), "pos"], by=["series_id"], pos="out_pos")
    return out.select("series_id", "out_pos", "pos")


ARGSORT_POSITIONS_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) - 1 pos from r)
select series_id, row_number() over (partition by series_id order by a asc nulls last, pos) - 1 out_pos, pos from p
"""


def head_tail(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the first three and the last three readings in time order."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    head = od.first_rows(r, TIME_ORDER, 3, ["series_id"]).withColumn("part", F.lit("head"))
    tail = od.last_rows(r, TIME_ORDER, 3, ["series_id"]).withColumn("part", F.lit("tail"))
    return head.unionByName(tail).select("series_id", "part", "pos", "reading_id", "a")


HEAD_TAIL_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) - 1 pos,
        count(*) over (partition by series_id) m from r)
select series_id, 'head' part, pos, reading_id, a from p where pos < 3
union all
select series_id, 'tail' part, pos, reading_id, a from p where pos >= m - 3
"""


def resize_series(spark: SparkSession, base: str) -> DataFrame:
    """Every series truncated or padded with 0.0 to exactly 100 readings in time order."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    return od.resize(r, TIME_ORDER, 100, ["series_id"], "a")


RESIZE_SERIES_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) - 1 pos from r),
g as (select series_id, unnest(range(0, 100)) pos from (select distinct series_id from r))
select g.series_id, g.pos, case when p.reading_id is not null then p.a else 0.0 end a
from g left join p on g.series_id = p.series_id and g.pos = p.pos
"""


def position_slice(spark: SparkSession, base: str) -> DataFrame:
    """Readings at positions floor(n/2) to floor(n/2) + 1,000 in reading_id order."""
    r = _readings(spark, base, ["reading_id", "a"])
    return od.slice_rows(r, ["reading_id"], lambda n: n // 2, 1000).select("pos", "reading_id", "a")


POSITION_SLICE_SQL = """
with r as (select distinct reading_id, case when isnan(a) then null else a end a from readings),
p as (select row_number() over (order by reading_id) - 1 pos, reading_id, a from r),
n as (select count(*) n from r)
select pos, reading_id, a from p, n where pos >= n // 2 and pos < least(n // 2 + 1000, n)
"""


def row_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every reading labelled with its global row number as text, in series and time order."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts"])
    out = od.positions(r, TIME_ORDER, by=["series_id"], pos="_p", scope="global")
    return out.select("reading_id", F.col("_p").cast("string").alias("label"))


ROW_LABELS_SQL = """
with r as (select distinct reading_id, series_id, obs_ts from readings)
select reading_id, cast(row_number() over (order by series_id, obs_ts, reading_id) - 1 as varchar) label from r
"""


def clean_and_smooth(readings: DataFrame) -> DataFrame:
    """Drop incomplete readings, number each series in time order, add a 5-reading mean."""
    r = readings.select("reading_id", "series_id", "obs_ts", "a", "b", "c", "d")
    for c in ("a", "b", "c", "d"):
        r = r.filter(F.col(c).isNotNull() & ~F.isnan(c))
    pos, total = _with_pos(r)
    out = od.framed(pos, ["series_id"], "pos", 4, 0, lambda w: {
        "a_mean5": F.when(F.col("pos") >= 4, F.avg("a").over(w.rowsBetween(-4, 0)))}, total=total)
    return out.select("series_id", "pos", "reading_id", "obs_ts", "a", "b", "c", "d", "a_mean5")



def trailing_mean(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Per series in time order, the mean of a over the reading and the k - 1 before it.

    NULL until the frame holds k readings, or when it holds a missing a.
    This is the default moving mean; the frame reaches k - 1 rows back, so
    large series are cut into buckets with copied edge rows.
    """
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    pos, total = _with_pos(r)

    def trailing(w):
        f = w.rowsBetween(-(k - 1), 0)
        return {"mean": F.when((F.col("pos") >= k - 1) & (F.count("a").over(f) == k), F.avg("a").over(f))}

    out = od.framed(pos, ["series_id"], "pos", k - 1, 0, trailing, total=total)
    return out.select("reading_id", "series_id", "pos", "mean")


TRAILING_MEAN_SQL = """
with r as (select distinct reading_id, series_id, obs_ts, case when isnan(a) then null else a end a from readings),
p as (select *, row_number() over (partition by series_id order by obs_ts, reading_id) - 1 pos from r)
select reading_id, series_id, pos,
  case when pos >= 6 and count(a) over f = 7 then avg(a) over f end mean
from p window f as (partition by series_id order by pos rows between 6 preceding and current row)
"""


def strict_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running and whole sums of a per series and month that turn NULL where a reading is missing instead of skipping it."""
    r = _readings(spark, base, ["reading_id", "series_id", "obs_ts", "a"])
    r = r.withColumn("month", F.trunc("obs_ts", "month")).withColumn("_missing", F.col("a").isNull().cast("long"))
    by = ["series_id", "month"]
    run = od.running(r, by, TIME_ORDER, {"running_sum": ("sum", "a"), "_gaps": ("sum", "_missing")})
    whole = r.groupBy(*by).agg(F.sum("a").alias("_sum"), F.avg("a").alias("_mean"), F.sum("_missing").alias("_all_gaps"))
    full = F.col("_all_gaps") == 0
    return run.join(whole, by).select("reading_id", "series_id", "month", F.when(F.col("_gaps") == 0, F.col("running_sum")).alias("running_sum"),
                                      F.when(full, F.col("_sum")).alias("month_sum"), F.when(full, F.col("_mean")).alias("month_mean"))


STRICT_MONTHLY_TOTALS_SQL = """
with r as (select distinct on (reading_id) reading_id, series_id, obs_ts, date_trunc('month', obs_ts)::date "month", case when isnan(a) then null else a end a from readings)
select reading_id, series_id, "month", case when count(a) over s = count(*) over s then sum(a) over s end running_sum,
  case when count(a) over g = count(*) over g then sum(a) over g end month_sum, case when count(a) over g = count(*) over g then avg(a) over g end month_mean
from r window g as (partition by series_id, "month"), s as (partition by series_id, "month" order by obs_ts, reading_id rows unbounded preceding)
"""
