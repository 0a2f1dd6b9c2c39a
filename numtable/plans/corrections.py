"""Merging corrected readings into a table keyed by the reading they correct, and into daily statistics.

A correction is re-sent with a new reading_id and points at the original
through ``corrects_id``; the original and its corrections form one entity,
coalesce(corrects_id, reading_id).  The member with the latest arrival
(ties: larger reading_id) holds the entity's current values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import nan_to_null
from numtable.operators.upkeep import GroupedTable
from numtable.plans.common import distinct, load
from numtable.session import complete_writes, run_dir

VALUES = ["series_id", "obs_ts", "arrival_ts", "a", "b", "c", "d", "flag"]
BROADCAST_ENTITIES = 1_000_000  # incoming batches up to this many entities have their keys broadcast
TARGET_COLUMNS = ["reading_id", "applied_id", *VALUES]


def latest_by_entity(readings: DataFrame) -> DataFrame:
    """One row per entity with the winning member's values (one grouped pass)."""
    entity = F.coalesce(F.col("corrects_id"), F.col("reading_id"))
    rows = readings.select(entity.alias("_entity"), F.col("reading_id").alias("applied_id"), *VALUES)
    return pick_latest(rows.withColumnRenamed("_entity", "reading_id"))


def pick_latest(rows: DataFrame) -> DataFrame:
    """Per reading_id (the entity), the row with the latest (arrival_ts, applied_id)."""
    payload = F.struct("applied_id", *VALUES)
    best = rows.groupBy("reading_id").agg(F.max_by(payload, F.struct("arrival_ts", "applied_id")).alias("_w"))
    return best.select("reading_id", "_w.*").select(*TARGET_COLUMNS)


def _versions(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """Complete versions as (number, folder name), oldest first."""
    names = [path.rsplit("/", 1)[1] for path in complete_writes(spark, f"{target}/version=*")]
    return sorted((int(name.split("=", 1)[1].split("-", 1)[0]), name) for name in names)


def current(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest complete version of the target table, or None before the first merge."""
    v = _versions(spark, target)
    return spark.read.parquet(f"{target}/{v[-1][1]}") if v else None


def merge_corrections(spark: SparkSession, target: str, readings: DataFrame) -> DataFrame:
    """Merge readings (originals and corrections) into the entity table ``target``.

    The incoming rows are reduced to one winner per entity, combined with the
    current table by the same rule, and written as the next version; a merge
    of input already applied gives a version with the same rows.
    """
    incoming = latest_by_entity(readings)
    now = current(spark, target)
    if now is None:
        merged = incoming
    elif incoming.limit(BROADCAST_ENTITIES + 1).count() <= BROADCAST_ENTITIES:
        # a small batch: its entity keys are broadcast, unchanged rows pass
        # through without a shuffle and only touched entities are re-decided
        keys = F.broadcast(incoming.select("reading_id"))
        now = now.select(*TARGET_COLUMNS)
        untouched = now.join(keys, "reading_id", "left_anti")
        touched = now.join(keys, "reading_id", "left_semi")
        merged = untouched.unionByName(pick_latest(touched.unionByName(incoming)))
    else:
        merged = pick_latest(now.select(*TARGET_COLUMNS).unionByName(incoming))
    versions = _versions(spark, target)
    nxt = (versions[-1][0] + 1) if versions else 1
    folder = f"{target}/version={nxt:06d}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("error").parquet(folder)
    return spark.read.parquet(folder)


def readings_correction_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every reading with its latest corrected values, merged into an entity-keyed table."""
    out = out_dir or run_dir(spark, "readings_correction_upsert")
    return merge_corrections(spark, f"{out}/target", distinct(spark, base, "readings"))


READINGS_CORRECTION_UPSERT_SQL = """
with r as (select distinct on (reading_id) * from readings)
select coalesce(corrects_id, reading_id) reading_id,
  arg_max({'v': reading_id}, (arrival_ts, reading_id)).v applied_id,
  arg_max({'v': series_id}, (arrival_ts, reading_id)).v series_id, arg_max({'v': obs_ts}, (arrival_ts, reading_id)).v obs_ts,
  max(arrival_ts) arrival_ts, arg_max({'v': a}, (arrival_ts, reading_id)).v a, arg_max({'v': b}, (arrival_ts, reading_id)).v b,
  arg_max({'v': c}, (arrival_ts, reading_id)).v c, arg_max({'v': d}, (arrival_ts, reading_id)).v d,
  arg_max({'v': flag}, (arrival_ts, reading_id)).v flag
from r group by coalesce(corrects_id, reading_id)
"""


def daily_table(spark: SparkSession, folder: str) -> GroupedTable:
    """Statistics of a per series and UTC date, kept up from readings and their corrections."""
    figures = {"n_a": F.count("a"), "mean_a": F.avg("a"), "std_a": F.coalesce(F.stddev_samp("a"), F.lit(0.0)), "min_a": F.min("a"), "max_a": F.max("a")}
    return GroupedTable(spark, folder, "entity", ["arrival_ts", "reading_id"], ["series_id", "day"], ["a"], figures)


def deliver(table: GroupedTable, readings: DataFrame, together: int = 16) -> int:
    """Bring ``table`` up to date with the deliveries (UTC dates of arrival) that it does not hold yet.

    Deliveries are taken in order.  When several wait, as after a stop, up to
    ``together`` of them go into one update.  Returns the number of updates.
    """
    rows = readings.select("series_id", "reading_id", "arrival_ts", F.to_date("obs_ts").alias("day"), nan_to_null("a").alias("a"),
                           F.coalesce("corrects_id", "reading_id").alias("entity"), F.to_date("arrival_ts").alias("delivery"))
    dates = [r["delivery"] for r in rows.select("delivery").distinct().orderBy("delivery").collect()]
    taken = table.taken()
    waiting = [d for d in dates if str(d) not in taken]
    for start in range(0, len(waiting), together):
        some = waiting[start:start + together]
        # Dates between the first and the last are either among them or change nothing.
        part = readings_between(rows, some[0], some[-1])
        table.apply(part, [str(d) for d in some])
    return -(-len(waiting) // together)


def readings_between(rows: DataFrame, first, last) -> DataFrame:
    """Rows that arrived on the dates from ``first`` to ``last``; the filter on arrival_ts reaches the scan."""
    return rows.where((F.col("arrival_ts") >= F.lit(first).cast("timestamp")) & (F.col("arrival_ts") < F.date_add(F.lit(last), 1).cast("timestamp")))


def corrected_daily_rollup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Daily statistics per series, updated delivery by delivery as readings and corrections arrive."""
    table = daily_table(spark, f"{out_dir or run_dir(spark, 'corrected_daily_rollup')}/daily")
    deliver(table, load(spark, base, "readings"))
    return table.read().select("series_id", "day", "n", "n_a", "mean_a", "std_a", "min_a", "max_a")


CORRECTED_DAILY_ROLLUP_SQL = """
with r as (select distinct on (reading_id) * from readings),
v as (select arg_max({'s': series_id, 'd': obs_ts::date, 'a': case when isnan(a) then null else a end}, (arrival_ts, reading_id)) v
      from r group by coalesce(corrects_id, reading_id))
select v.s series_id, v.d "day", count(*) n, count(v.a) n_a, avg(v.a) mean_a, coalesce(stddev_samp(v.a), 0) std_a, min(v.a) min_a, max(v.a) max_a
from v group by all
"""
