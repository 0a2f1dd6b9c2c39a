"""Mix sources to target weights along a curriculum whose weights change over training.

Each source has a weight schedule over training time 0..1, linear between its
knots.  The integral of the schedule is the source's demand for words; a source
is taken at most ``repeats`` times, and what it cannot give is shared among the
others.  Every document stands at a point of its source's cumulative demand,
and inverting the integral turns that point into a training position.  Sorting
by position gives the training order.

All steps are DataFrame operations.  Cumulative sums run inside hash buckets of
a source, with the bucket totals added up beforehand, so a source of any size
is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, store, words_in

#: Weight over training time, as (time, factor) knots: falling, steady and rising sources in turn.
CURRICULUM = [(5.0, [(0.0, 1.5), (0.5, 1.0), (1.0, 0.5)]), (2.0, [(0.0, 1.0), (1.0, 1.0)]), (1.0, [(0.0, 0.5), (0.5, 1.0), (1.0, 1.5)])]
#: How often a leftover share is filled with the one document whose size fits it best.
FILLS = 4


def _segments(weight: float, knots: list[tuple[float, float]]) -> tuple[float, list[tuple[float, ...]]]:
    """Integral of a schedule, and its pieces (time, width, height, slope, share before, share after)."""
    pieces = [(t, u - t, a * weight, (b - a) * weight / (u - t)) for (t, a), (u, b) in zip(knots, knots[1:], strict=False)]
    areas = [w * h + s * w * w / 2 for _, w, h, s in pieces]
    total, before, out = sum(areas), 0.0, []
    for (t, w, h, s), area in zip(pieces, areas, strict=True):
        out.append((t, w, h / total, s / total, before, before + area / total))
        before += area / total
    return total, out


def _invert(share: Column, segments: Column) -> Column:
    """Training time at which a schedule has asked for ``share`` (0..1) of its demand."""
    hit = F.element_at(F.filter(segments, lambda x: (share <= x["after"]) | (x["after"] >= 1 - 1e-9)), 1)
    rest, height, slope = share - hit["before"], hit["height"], hit["slope"]
    # The root of slope/2 * x^2 + height * x = rest, in the form that also holds for slope 0.
    root = 2 * rest / (height + F.sqrt(F.greatest(height * height + 2 * slope * rest, F.lit(0.0))))
    return F.least(F.greatest(hit["start"] + F.coalesce(root, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, curriculum: list, share: float, repeats: int) -> DataFrame:
    """Words wanted from each source, from one row ``(source, source_size)`` for each.

    Sources take the schedules of ``curriculum`` in turn, in code-point order
    with NULL last.  Targets share ``share`` times all words in proportion to the
    integrated weights; a target stops at ``repeats`` times its source's size and
    the excess goes to the others.  This works on one row per source.
    """
    schedules = [_segments(*x) for x in curriculum]
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    kind = "array<struct<start double, width double, height double, slope double, before double, after double>>"
    of = F.array(*[F.struct(F.lit(total).alias("weight"), F.array(*[F.struct(*map(F.lit, x)) for x in parts]).cast(kind).alias("segments"))
                   for total, parts in schedules])
    own = sizes.withColumn("s", of[turn % len(curriculum)]).select("source", "source_size", "s.weight", "s.segments")
    own = own.withColumn("most", repeats * F.col("source_size").cast("double"))
    # Level = words per unit of weight.  In order of most / weight, the sources before the first one that the level does not fill are full.
    order = Window.orderBy((F.col("most") / F.col("weight")), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    own = own.withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(first["level"], F.lit(float("inf"))) * F.col("weight"))
    return own.select("source", "source_size", "segments", F.when(F.col("most") > 0, target).otherwise(0.0).alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", curriculum: list | None = None,
        share: float = 1.5, repeats: int = 2) -> DataFrame:
    """How often each document is trained on, and when.

    Returns one row per row of ``docs``: ``id``, ``tie`` (a hash of id and text
    that orders a source at random but repeatably), ``source``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` and ``positions`` (one training time
    0..1 for each copy).  Documents are taken whole.  A NULL text has size 0 and
    is not taken; NULL is a source of its own; repeated rows each count.
    """
    spark, whole = docs.sparkSession, body(text)
    small = store(spark, docs.select(F.col(key).alias("id"), F.col(source).alias("source"), words_in(whole).alias("size"),
                                     F.xxhash64(F.col(key), whole).alias("tie")), "mix-sizes")
    parts = max(1, math.isqrt(small.count()))
    small = small.withColumn("part", F.pmod(F.shiftright("tie", 20), F.lit(parts)))
    by = small.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    along = Window.partitionBy("source").orderBy("part")
    by = by.select("source", "part", (F.sum("part_size").over(along) - F.col("part_size")).alias("before"))
    targets = store(spark, source_targets(small.groupBy("source").agg(F.sum("size").alias("source_size")), curriculum or CURRICULUM, share, repeats), "mix-targets")
    whole_passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("passes", whole_passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    def on(name: str, other: str, *more: str) -> Column:
        out = F.col(f"{name}.source").eqNullSafe(F.col(f"{other}.source"))
        for column in more:
            out &= F.col(f"{name}.{column}") == F.col(f"{other}.{column}")
        return out

    placed = (small.withColumn("within", F.sum("size").over(Window.partitionBy("source", "part").orderBy("tie", "id").rowsBetween(Window.unboundedPreceding, 0)))
              .alias("d").join(by.alias("b"), on("d", "b", "part")).join(targets.alias("t"), on("d", "t"))
              .select("d.id", "d.tie", "d.source", "d.size", (F.col("b.before") + F.col("d.within")).alias("upto"), "t.rest"))
    placed = store(spark, placed.select("id", "tie", "source", "size", "upto", (F.col("upto") <= F.col("rest")).alias("again")), "mix-places")
    # What is left of each source's last pass goes to the documents whose sizes fit it best.
    gap = (targets.alias("t").join(placed.where("again").groupBy("source").agg(F.max("upto").alias("got")).alias("g"), on("t", "g"), "left")
           .select("t.*", (F.col("rest") - F.coalesce("g.got", F.lit(0))).alias("gap"), F.array().cast("array<bigint>").alias("extra")))
    for _ in range(FILLS):
        off = F.abs(F.col("size") - F.col("gap"))
        best = (placed.where("size > 0").alias("d").join(gap.alias("t"), on("d", "t"))
                .where((F.col("passes") + F.col("again").cast("int") < repeats) & (off < F.col("gap")) & ~F.array_contains("extra", F.col("tie")))
                .groupBy("d.source").agg(F.min(F.struct(off, "d.tie", "d.size")).alias("best")))
        gap = (gap.alias("t").join(best.alias("b"), on("t", "b"), "left")
               .select("t.source", "source_size", "segments", "target", "passes", "rest", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
                       F.when(F.col("best").isNull(), F.col("extra")).otherwise(F.concat("extra", F.array("best.tie"))).alias("extra")))
        gap = store(spark, gap, "mix-gaps")
    copies = F.when(F.col("d.size") > 0, F.col("passes") + F.col("again").cast("int") + F.array_contains("extra", F.col("tie")).cast("int")).otherwise(0).cast("int")
    middle = F.col("upto") - F.col("d.size") / 2
    times = F.transform(F.sequence(F.lit(1), F.col("copies")), lambda i: _invert(
        F.least(((i - 1) * F.col("source_size") + middle) / F.col("target"), F.lit(1.0)), F.col("segments")))
    return (placed.alias("d").join(gap.alias("t"), on("d", "t")).withColumn("copies", copies)
            .select("id", "tie", "d.source", "size", "source_size", "target", "copies",
                    F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>")).alias("positions")))


def in_training_order(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, range-sorted by training position.

    The texts are stored once their positions are known, so the shuffle files of
    the join are gone before the sort writes its own.
    """
    plan = mix(docs, key, text, source, **options).where("copies > 0").dropDuplicates(["tie", "id"])
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.xxhash64(F.col(key), body(text)).alias("tie")).alias("d")
    found = rows.join(plan.alias("p"), F.col("d.id").eqNullSafe(F.col("p.id")) & (F.col("d.tie") == F.col("p.tie")))
    found = store(docs.sparkSession, found.select("row", "d.tie", "positions"), "mix-texts", compression="zstd")
    return found.select("row", "tie", F.explode("positions").alias("position")).orderBy("position", "tie").select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``, in training order: its size, its source's size and target, and the words taken of it."""
    plan = mix(read_table(spark, base, "documents").select("doc_id", "text", "source"))
    return (plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
