"""Row order on a distributed table.

Spark rows carry no position, and ``Window.orderBy`` without a partition
moves every row into one task.  The helpers here give dense positions,
running values, bounded frames and exponential smoothing while keeping every
task bounded, even when one group holds a large share of all rows:

* Rows are dealt into *chunks* that are contiguous in the requested order, by
  Spark's range partitioning.
* Work runs per (chunk, group) window partition; only one small row per
  chunk and group (counts, totals, carries) is combined across chunks.

When the whole input fits in one chunk the plain partitioned window is used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numtable.session import shared_dir

DEFAULT_CHUNK_ROWS = 2_000_000
CHUNK_CONF = "spark.numtable.chunkRows"


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and NULL placement."""

    name: str
    ascending: bool = True
    nulls_last: bool | None = None  # None: Spark's default for the direction

    def sort_col(self) -> Column:
        c = F.col(self.name)
        last = self.nulls_last if self.nulls_last is not None else (not self.ascending)
        if self.ascending:
            return c.asc_nulls_last() if last else c.asc_nulls_first()
        return c.desc_nulls_last() if last else c.desc_nulls_first()

    def reversed(self) -> "Key":
        last = self.nulls_last if self.nulls_last is not None else (not self.ascending)
        return Key(self.name, not self.ascending, not last)


def keys(*specs: str | Key) -> list[Key]:
    """Build keys from names; a leading '-' means descending."""
    out = []
    for s in specs:
        if isinstance(s, Key):
            out.append(s)
        elif s.startswith("-"):
            out.append(Key(s[1:], ascending=False))
        else:
            out.append(Key(s))
    return out


def chunk_rows(spark) -> int:
    return int(spark.conf.get(CHUNK_CONF, str(DEFAULT_CHUNK_ROWS)))


@dataclass
class Chunked:
    """A table with a ``_chunk`` column, and how it was cut."""

    df: DataFrame
    by: list[str]
    order: list[Key]
    total: int
    chunked: bool

    def part(self) -> list[str]:
        return (["_chunk"] if self.chunked else []) + self.by

    def window(self) -> Window:
        return Window.partitionBy(*self.part()).orderBy(*[k.sort_col() for k in self.order])


def chunk(df: DataFrame, by: Sequence[str], order: Sequence[str | Key],
          rows_per_chunk: int | None = None, total: int | None = None) -> Chunked:
    """Cut ``df`` into chunks contiguous in (by, order) order.

    Every (chunk, group) pair is a contiguous run of a group's rows, and a
    group may span several consecutive chunks.  While every group (or, without
    groups, the whole input) fits in one chunk, nothing is cut.  A caller that
    knows the row count passes it as ``total`` to save the counting pass.

    Spark's range partitioning does the cutting, by the groups and all order
    keys, so any sortable type, NULL and NaN keep their places.  Ranges are drawn
    from samples once, so the rows are stored with their chunk: every later pass
    sees the same one, and a lost executor costs a re-read.
    """
    by = list(by)
    order = keys(*order)
    limit = rows_per_chunk or chunk_rows(df.sparkSession)
    if by:
        # one pass: the size of every group, then their sum and the largest
        total_rows, largest = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum("_n"), F.max("_n")).first()
        total = int(total_rows or 0) if total is None else total
    else:
        total = largest = df.count() if total is None else total
    if (largest or 0) <= limit:
        return Chunked(df, by, order, total, False)
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(math.ceil(total / limit), *[F.col(c).asc() for c in by], *[k.sort_col() for k in order])
    return Chunked(ranges.withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True), by, order, total, True)


def positions(df: DataFrame, order: Sequence[str | Key], by: Sequence[str] = (),
              pos: str = "pos", scope: str = "group",
              rows_per_chunk: int | None = None, total: int | None = None) -> DataFrame:
    """Add dense 0-based positions in ``order``.

    ``scope='group'`` numbers rows within each ``by`` group; ``'global'``
    numbers all rows in (by, order) order.  The order must be total (end
    with a unique key) for the result to be repeatable.  A caller that knows
    the row count passes it as ``total`` to save the counting pass.
    """
    ch = chunk(df, by, order, rows_per_chunk, total)
    return positions_of(ch, pos, scope)


def positions_of(ch: Chunked, pos: str = "pos", scope: str = "group") -> DataFrame:
    by, df = ch.by, ch.df
    if not ch.chunked and (scope == "group" or not by):
        # whole groups (each within one chunk), or an input that fits one chunk
        if by:
            w = Window.partitionBy(*by).orderBy(*[k.sort_col() for k in ch.order])
        else:
            w = Window.orderBy(*[k.sort_col() for k in ch.order])
        return df.withColumn(pos, (F.row_number().over(w) - 1).cast("bigint"))
    if not by:
        return _number_in_place(ch, pos)
    if not ch.chunked:
        # global numbering across whole groups: number within each group,
        # then add offsets from the running count of the groups before it
        df = df.withColumn("_chunk", F.lit(0))
        ch = Chunked(df, by, ch.order, ch.total, True)
    local = df.withColumn("_rn", F.row_number().over(ch.window()))
    counts = df.groupBy("_chunk", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    if scope == "group" and by:
        w = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    else:
        # one row per (chunk, group): its global offset is a running sum in
        # (group, chunk) order, itself chunked when there are many groups
        cnt = counts.select(F.col("_chunk").alias("_src_chunk"), *by, "_cnt")
        incl = running(cnt, [], [*by, "_src_chunk"], {"_incl": ("sum", "_cnt")})
        offsets = incl.select(F.col("_src_chunk").alias("_chunk"), *by,
                              (F.col("_incl") - F.col("_cnt")).alias("_off"))
    out = join_groups(local, offsets.select("_chunk", *by, "_off"), ["_chunk", *by])
    return out.withColumn(pos, (F.col("_off") + F.col("_rn") - 1).cast("bigint")).drop(
        "_rn", "_off", "_chunk")


def _number_in_place(ch: Chunked, pos: str) -> DataFrame:
    """Positions over all chunks without moving a row: every stored chunk is one partition."""
    # The lower 33 bits of Spark's id are the row's place in its partition.
    place = F.monotonically_increasing_id() % (1 << 33)
    local = ch.df.sortWithinPartitions(*[k.sort_col() for k in ch.order]).withColumn("_place", place)
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ch.df.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_cnt")).select(
        "_chunk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # The broadcast has one small row a chunk.
    out = local.join(F.broadcast(offsets), "_chunk")
    return out.withColumn(pos, F.col("_off") + F.col("_place")).drop("_place", "_off", "_chunk")


def without_tails(tables: Sequence[tuple[DataFrame, str]]) -> list[tuple[DataFrame, int]]:
    """Each ``(table, numeric key)`` without most rows beyond the shortest table's length, and its row count.

    Rows keep their position in key order, so tables that are paired by position
    need not sort the long tail of one of them.  The tail starts a little after an
    approximate quantile of the key; an exact count then shows that enough rows
    are left, else the table stays whole.  NULL keys come first and stay.
    """
    hundredths = [k / 100 for k in range(1, 101)]
    sized = []
    for df, key in tables:
        x = F.col(key).cast("double")
        sized.append((df, x, *df.agg(F.count(F.lit(1)), F.percentile_approx(x, hundredths)).first()))
    shortest = min(total for _, _, total, _ in sized)
    out = []
    for df, x, total, quantiles in sized:
        if quantiles and 2 * shortest < total:  # with fewer rows to drop, the second count would not pay
            head = df.filter(x.isNull() | (x <= quantiles[math.ceil(100 * shortest / total)]))
            kept = head.count()
            if kept >= shortest:
                df, total = head, kept
        out.append((df, total))
    return out


def first_rows(df: DataFrame, order: Sequence[str | Key], k: int, by: Sequence[str], pos: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group, with their positions.

    Spark keeps at most ``k`` rows of a group on every task before it shuffles,
    so large groups cost no more than small ones.
    """
    w = Window.partitionBy(*by).orderBy(*[key.sort_col() for key in keys(*order)])
    return df.withColumn(pos, F.row_number().over(w)).filter(F.col(pos) <= k).withColumn(pos, (F.col(pos) - 1).cast("bigint"))


def last_rows(df: DataFrame, order: Sequence[str | Key], k: int, by: Sequence[str], pos: str = "pos") -> DataFrame:
    """The last ``k`` rows of each group, with their positions from the group's start."""
    found = first_rows(df, [key.reversed() for key in keys(*order)], k, by, pos)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"))
    return join_groups(found, sizes, by).withColumn(pos, F.col("_size") - 1 - F.col(pos)).drop("_size")


def resize(df: DataFrame, order: Sequence[str | Key], size: int, by: Sequence[str], value: str, fill: float = 0.0, pos: str = "pos") -> DataFrame:
    """``(by, pos, value)``: each group's first ``size`` values, filled up with ``fill`` where it has fewer rows."""
    kept = first_rows(df, order, size, by, pos).select(*by, pos, value)
    short = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") < size)
    pads = short.select(*by, F.explode(F.sequence(F.col("_size"), F.lit(size - 1).cast("bigint"))).alias(pos), F.lit(fill).alias(value))
    return kept.unionByName(pads)


def slice_rows(df: DataFrame, order: Sequence[str | Key], start: Callable[[int], int], length: int, pos: str = "pos") -> DataFrame:
    """Rows at positions ``start(n)`` up to ``length`` further, n being the number of rows.

    Only chunks that overlap the slice are sorted; the others are only counted.
    """
    ch = chunk(df, [], order)
    low = start(ch.total)
    inside = (F.col(pos) >= low) & (F.col(pos) < low + length)
    if not ch.chunked:
        return positions_of(ch, pos).filter(inside)
    counts = {r["_chunk"]: r["count"] for r in ch.df.groupBy("_chunk").count().collect()}  # one small row a chunk
    before, offsets = 0, {}
    for c in sorted(counts):
        if before < low + length and before + counts[c] > low:
            offsets[c] = before
        before += counts[c]
    if not offsets:
        return positions_of(Chunked(ch.df.limit(0), [], ch.order, 0, True), pos)
    offset = F.coalesce(*[F.when(F.col("_chunk") == c, F.lit(n)) for c, n in offsets.items()])
    numbered = ch.df.filter(F.col("_chunk").isin(list(offsets))).withColumn(pos, (offset + F.row_number().over(ch.window()) - 1).cast("bigint"))
    return numbered.filter(inside).drop("_chunk")


def join_groups(rows: DataFrame, summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach one summary row to each row of its group; NULL keys form a group too."""
    named = summaries.select(*[F.col(k).alias(f"_key_{k}") if k in keys else F.col(k) for k in summaries.columns])
    same = F.lit(True)
    for k in keys:
        same &= rows[k].eqNullSafe(named[f"_key_{k}"])
    return rows.join(named, same).drop(*[f"_key_{k}" for k in keys])


def running(df: DataFrame, by: Sequence[str], order: Sequence[str | Key],
            aggs: dict[str, tuple[str, str]], rows_per_chunk: int | None = None,
            total: int | None = None) -> DataFrame:
    """Running aggregates from the start of each group through the current row.

    ``aggs`` maps an output name to (function, column) with function in
    sum, max, min, count.  NULL inputs are skipped; the result is NULL until
    the first non-NULL value (count starts at 0).
    """
    ch = chunk(df, by, order, rows_per_chunk, total)
    frame = ch.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def agg(fn: str, c: str) -> Column:
        return {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[fn](F.col(c))

    out = ch.df
    for name, (fn, c) in aggs.items():
        out = out.withColumn(name, agg(fn, c).over(frame))
    if not ch.chunked:
        return out
    by = ch.by
    totals = ch.df.groupBy("_chunk", *by).agg(
        *[agg(fn, c).alias(f"_t_{name}") for name, (fn, c) in aggs.items()])
    prior = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals
    for name, (fn, _) in aggs.items():
        f = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}[fn]
        carry = carry.withColumn(f"_p_{name}", f(F.col(f"_t_{name}")).over(prior))
    carry = carry.select("_chunk", *by, *[f"_p_{n}" for n in aggs])
    out = join_groups(out, carry, ["_chunk", *by])
    for name, (fn, _) in aggs.items():
        p, l = F.col(f"_p_{name}"), F.col(name)
        if fn in ("sum", "count"):
            val = F.when(p.isNull() & l.isNull(), F.lit(None)).otherwise(
                F.coalesce(p, F.lit(0)) + F.coalesce(l, F.lit(0)))
        elif fn == "max":
            val = F.greatest(p, l)
        else:
            val = F.least(p, l)
        out = out.withColumn(name, val.cast(ch.df.schema[aggs[name][1]].dataType
                                            if fn != "count" else "bigint"))
    return out.drop("_chunk", *[f"_p_{n}" for n in aggs])


def framed(df: DataFrame, by: Sequence[str], pos: str, before: int, after: int,
           compute: Callable[[Window], dict[str, Column]], total: int | None = None,
           rows_per_chunk: int | None = None) -> DataFrame:
    """Evaluate bounded-frame window expressions over dense positions.

    ``compute(w)`` receives a window partitioned by group and ordered by
    ``pos`` and returns new columns.  Frames may reach ``before`` rows back
    and ``after`` rows ahead.  Large inputs are cut into buckets of
    consecutive positions; each bucket also receives copies of the edge rows
    of its neighbours so that every frame is complete, and the copies are
    dropped afterwards.
    """
    by = list(by)
    limit = rows_per_chunk or chunk_rows(df.sparkSession)
    if total is None:
        total = df.count()
    if total <= limit:
        w = Window.partitionBy(*by).orderBy(pos)
        out = df
        for name, col in compute(w).items():
            out = out.withColumn(name, col)
        return out
    size = max(limit, 2 * (before + after) + 1)
    b = F.floor(F.col(pos) / size).cast("bigint")
    off = F.col(pos) - b * size
    copies = F.array(F.struct(b.alias("_b"), F.lit(False).alias("_halo")))
    if before > 0:
        copies = F.when(off >= size - before, F.array_union(
            copies, F.array(F.struct((b + 1).alias("_b"), F.lit(True).alias("_halo"))))
        ).otherwise(copies)
    if after > 0:
        copies = F.when(off < after, F.array_union(
            copies, F.array(F.struct((b - 1).alias("_b"), F.lit(True).alias("_halo"))))
        ).otherwise(copies)
    ex = df.withColumn("_copy", F.explode(copies)).select("*", "_copy._b", "_copy._halo").drop("_copy")
    w = Window.partitionBy(*by, "_b").orderBy(pos)
    out = ex
    for name, col in compute(w).items():
        out = out.withColumn(name, col)
    return out.filter(~F.col("_halo")).drop("_b", "_halo")


def uniform(seed: int | Column, *ids: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and integer or text ids.

    It depends only on the values, not on partitioning or task order:
    the first 52 bits of md5('seed:id:...') divided by 2^52.
    """
    parts = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")]
    parts += [F.col(i).cast("string") if isinstance(i, str) else i.cast("string") for i in ids]
    h = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 13)
    return F.conv(h, 16, 10).cast("bigint").cast("double") / F.lit(float(2 ** 52))


def ewm(df: DataFrame, by: Sequence[str], order: Sequence[str | Key], value: str,
        alpha: float, out: str = "ewm", rows_per_chunk: int | None = None) -> DataFrame:
    """Exponentially weighted mean without bias adjustment.

    y = x at the first non-NULL value, then y = alpha x + (1 - alpha) y_prev;
    a NULL x keeps the previous y and rows before the first value get NULL.

    Each chunk runs the recurrence from a zero state (and from a fresh
    start) in an Arrow batch; the value entering a chunk is chained over the
    per-chunk summaries only, and y = local + d^j * carry with d = 1 - alpha
    and j the number of values seen so far in the chunk.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    d = 1.0 - alpha
    ch = chunk(df, by, order, rows_per_chunk)
    by = ch.by
    order_names = [k.name for k in ch.order]
    part = ch.part()
    src = ch.df
    schema = T.StructType(list(src.schema.fields) + [
        T.StructField("_zero", T.DoubleType()), T.StructField("_init", T.DoubleType()),
        T.StructField("_j", T.LongType())])
    # Rows of one (chunk, group) are contiguous and in order within a
    # partition, so one Arrow pass per partition runs every recurrence.
    clustered = (src.repartition(*[F.col(c) for c in part]) if part else src.repartition(1))
    clustered = clustered.sortWithinPartitions(*[F.col(c) for c in part], *[k.sort_col() for k in ch.order])
    names = src.columns

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev, carry = None, (None, 0, 0.0)  # last smoothed value, values seen and first value of the group before
        for b in (b for b in batches if b.num_rows):
            own = pa.Table.from_batches([b.select(part)]).to_pandas() if part else pd.DataFrame(index=range(b.num_rows))
            new = (own.ne(own.shift()) & ~(own.isna() & own.shift().isna())).any(axis=1).to_numpy(copy=True)
            edge = [tuple(b.column(c)[i].as_py() for c in part) for i in (0, b.num_rows - 1)]
            new[0] = edge[0] != prev
            group = pd.Series(np.cumsum(new))
            x = pd.Series(b.column(value).to_numpy(zero_copy_only=False).astype("float64"))
            y = x.groupby(group).ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy(copy=True)
            j = x.notna().groupby(group).cumsum().to_numpy(copy=True)
            first = x.groupby(group).transform("first").to_numpy(copy=True)
            if not new[0] and carry[1]:  # the batch goes on with a group: y counts from the value before
                on = group.to_numpy() == 0
                start = np.where(j[on] > 0, first[on], 0.0)
                y[on] = np.where(j[on] > 0, y[on], 0.0) + d ** j[on] * (carry[0] - start)
                j[on] += carry[1]
                first[on] = carry[2]
            prev, carry = edge[1], (y[-1], int(j[-1]), first[-1])
            zero = np.where(j > 0, y - d ** j * first, 0.0)  # as if the value before the first had been 0
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(zero), pa.array(y, mask=j == 0), pa.array(j.astype(np.int64))],
                names=names + ["_zero", "_init", "_j"])

    loc = clustered.mapInArrow(local, schema)
    if not ch.chunked:
        return loc.withColumn(out, F.col("_init")).drop("_zero", "_init", "_j")

    summary = loc.groupBy("_chunk", *by).agg(
        F.max("_j").alias("_m"),
        F.max_by("_zero", "_j").alias("_last_zero"),
        F.max_by("_init", "_j").alias("_last_init"))
    sum_schema = T.StructType([T.StructField("_chunk", T.IntegerType())] +
                              [src.schema[b] for b in by] +
                              [T.StructField("_carry", T.DoubleType())])
    # one small row per (chunk, group): chain the carries in chunk order, all
    # groups of a partition in one Arrow pass
    summary = summary.select("_chunk", *by, "_m", "_last_zero", "_last_init")
    ordered = (summary.repartition(*[F.col(b) for b in by]) if by else summary.repartition(1))
    ordered = ordered.sortWithinPartitions(*[F.col(b) for b in by], "_chunk")
    snames = summary.columns

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev, carry = None, None
        for b in batches:
            keys = list(zip(*[b.column(snames.index(c)).to_pylist() for c in by])) if by \
                else [()] * b.num_rows
            ms = b.column(snames.index("_m")).to_pylist()
            lzs = b.column(snames.index("_last_zero")).to_pylist()
            lis = b.column(snames.index("_last_init")).to_pylist()
            carries = []
            for t in range(b.num_rows):
                if keys[t] != prev:
                    prev, carry = keys[t], None
                carries.append(carry)
                if ms[t] and ms[t] > 0:
                    carry = lis[t] if carry is None else lzs[t] + (d ** ms[t]) * carry
            cols = [b.column(snames.index(c)) for c in ["_chunk", *by]]
            yield pa.RecordBatch.from_arrays(cols + [pa.array(carries, pa.float64())],
                                             names=["_chunk", *by, "_carry"])

    carries = ordered.mapInArrow(chain, sum_schema)
    joined = join_groups(loc, carries, ["_chunk", *by])
    y = F.when(F.col("_carry").isNull(), F.col("_init")).otherwise(
        F.col("_zero") + F.pow(F.lit(d), F.col("_j")) * F.col("_carry"))
    return joined.withColumn(out, y).drop("_zero", "_init", "_j", "_carry", "_chunk")
