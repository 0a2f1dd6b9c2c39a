"""Keep grouped statistics up to date while new and corrected records arrive.

Every version of a record is an event in a log: the record now stands in group
``g`` with values ``x``.  A version that moves its record to another group also
leaves an event in the old one.  The latest event of each record decides, so a
group can always be computed again from its own events.

An update writes its events, computes the groups that they touch again, and
stores the new figures; other groups are not read.  As groups are computed anew
instead of being added to, a correction takes its old values back exactly, and
applying the same records twice changes nothing.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.session import complete_writes


class GroupedTable:
    """A stored table of statistics per group, kept up from versioned records.

    ``folder`` holds, for each update, its events, its figures and the names of
    the batches that it took in; an update counts once those names are written.
    ``record`` names the record that a row is a version of and ``version`` the
    columns that order its versions.  ``figures`` are aggregates over ``values``,
    one row a record; ``n``, the number of records, is always there.
    """

    def __init__(self, spark: SparkSession, folder: str, record: str, version: Sequence[str],
                 groups: Sequence[str], values: Sequence[str], figures: dict[str, Column]):
        self.spark, self.folder, self.record = spark, folder, record
        self.version, self.groups, self.values, self.figures = version, groups, values, figures

    def _updates(self) -> list[str]:
        return [path.rsplit("/", 1)[1] for path in complete_writes(self.spark, f"{self.folder}/taken/update=*")]

    def _read(self, part: str, updates: list[str]) -> DataFrame:
        root = f"{self.folder}/{part}"
        return self.spark.read.option("basePath", root).parquet(*[f"{root}/{u}" for u in updates])

    def taken(self) -> set[str]:
        """Names of the batches that the table holds."""
        updates = self._updates()
        return {r["batch"] for r in self._read("taken", updates).collect()} if updates else set()

    def _latest(self, events: DataFrame, *by: str) -> DataFrame:
        """The deciding event for each value of ``by``."""
        rest = [c for c in ("record", "g", "v", "x", "here") if c not in by]
        return events.groupBy(*by).agg(F.max_by(F.struct(*rest), F.struct("v", "here")).alias("e")).select(*by, "e.*")

    def apply(self, records: DataFrame, batches: Sequence[str]) -> None:
        """Take in ``records``, and note ``batches`` as taken."""
        before = self._updates()
        name = f"update={len(before):08d}-{uuid.uuid4().hex[:12]}"
        rows = records.select(F.col(self.record).alias("record"), F.struct(*self.groups).alias("g"), F.struct(*self.version).alias("v"),
                              F.struct(*self.values).alias("x"), F.lit(True).alias("here"))
        events = self._latest(rows, "record")
        if before:
            log = self._read("events", before)
            known = self._latest(log.join(events, "record", "left_semi"), "record").select("record", F.col("g").alias("old_g"), F.col("v").alias("old_v"))
            events = events.join(known, "record", "left").where(F.col("old_v").isNull() | (F.col("v") > F.col("old_v")))
            moved = F.col("old_g").isNotNull() & (F.col("old_g") != F.col("g"))
            places = F.array_compact(F.array(F.struct("g", "here"), F.when(moved, F.struct(F.col("old_g").alias("g"), F.lit(False).alias("here")))))
            events = events.select("record", "v", "x", F.inline(places)).select("record", "g", "v", "x", "here")
        # Within a file, events lie by their last grouping column, so that later reads skip most of it.
        events.sortWithinPartitions(f"g.{self.groups[-1]}").write.mode("error").parquet(f"{self.folder}/events/{name}")
        touched = self._read("events", [name]).select("g").distinct()
        low, high = touched.agg(F.min(f"g.{self.groups[-1]}"), F.max(f"g.{self.groups[-1]}")).first()
        log = self._read("events", [*before, name]).where(F.col(f"g.{self.groups[-1]}").between(low, high))
        standing = self._latest(log.join(touched, "g", "left_semi"), "record", "g")
        values = [F.when(F.col("here"), F.col(f"x.{c}")).alias(c) for c in self.values]
        figures = standing.select("g.*", "here", *values).groupBy(*self.groups).agg(
            F.count_if("here").alias("n"), *[c.alias(k) for k, c in self.figures.items()])
        figures.write.mode("error").parquet(f"{self.folder}/figures/{name}")
        taken = self.spark.createDataFrame([(b,) for b in batches], "batch string")
        taken.coalesce(1).write.mode("error").parquet(f"{self.folder}/taken/{name}")

    def read(self) -> DataFrame:
        """The figures of every group with records: those of the last update that touched it."""
        names = ["n", *self.figures]
        rows = self._read("figures", self._updates())
        last = rows.groupBy(*self.groups).agg(F.max_by(F.struct(*names), "update").alias("f"))
        return last.select(*self.groups, "f.*").where("n > 0")
