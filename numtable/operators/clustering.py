"""Lloyd's k-means on one variable.

On a line every cluster holds an interval of values.  So the values are summed
once into narrow ranges (count, sum, smallest and largest value), and a round
takes each range as a whole.  A range that a boundary between two clusters
crosses is first summed again in finer ranges, which later rounds then have at
hand.  Such a pass reads few values: they are sorted within their partitions, so
Spark skips the rest.  The driver holds the centres and the ranges, whose number
depends on the rounds and clusters but not on the number of values.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges into which an interval of values is summed.
RANGES = 4_096


def _range_sums(values: DataFrame, intervals: np.ndarray, ranges: int) -> np.ndarray:
    """Smallest and largest value, count and sum of every range in the disjoint ``intervals`` that has values."""
    x, places = F.col("x"), []
    for i, (low, high) in enumerate(intervals.tolist()):
        width = (high - low) / ranges or (high - low) or 1.0
        if not np.isfinite(width):
            raise ValueError("values must be finite")
        places.append(F.when(x.between(low, high), F.floor((x - low) / width) + i * (ranges + 1)))
    inside = reduce(or_, [x.between(low, high) for low, high in intervals.tolist()])
    sums = values.where(inside).groupBy(F.coalesce(*places).alias("place")).agg(F.min("x"), F.max("x"), F.count("x"), F.sum("x"))
    return np.array(sums.drop("place").collect(), dtype=float).reshape(-1, 4)


def kmeans_1d(df: DataFrame, col: str, init: Sequence[float], max_rounds: int = 100, ranges: int = RANGES) -> DataFrame:
    """Final centre and size of each cluster of ``col``, whose values must be finite.

    A round assigns values with the current centres and moves each centre to
    the mean of its values; an empty cluster keeps its centre.  Rounds stop
    when no value changes cluster, or after ``max_rounds``.  ``size`` counts
    the values assigned in the last round.
    """
    if len(set(init)) != len(init):
        raise ValueError("starting centres must be distinct")
    values = df.select(F.col(col).cast("double").alias("x")).sortWithinPartitions("x").persist(StorageLevel.MEMORY_AND_DISK)
    centres, sizes = np.array(init, dtype=float), np.full(len(init), -1)
    try:
        low, high = values.agg(F.min("x"), F.max("x")).first()
        sums = np.empty((0, 4)) if low is None else _range_sums(values, np.array([[low, high]]), ranges)
        for _ in range(max_rounds):
            while True:
                first, last = (np.abs(sums[:, end, None] - centres).argmin(axis=1) for end in (0, 1))
                crossed = first != last
                if not crossed.any():
                    break
                sums = np.concatenate([sums[~crossed], _range_sums(values, sums[crossed, :2], ranges)])
            n = np.bincount(first, sums[:, 2], len(centres))
            sum_x = np.bincount(first, sums[:, 3], len(centres))
            centres = np.where(n > 0, sum_x / np.maximum(n, 1), centres)
            # Clusters keep their order, so equal sizes mean that every value stayed.
            settled, sizes = np.array_equal(n, sizes), n
            if settled:
                break
    finally:
        values.unpersist()
    rows = [(k, float(c), int(max(n, 0))) for k, (c, n) in enumerate(zip(centres, sizes, strict=True))]
    return df.sparkSession.createDataFrame(rows, "cluster int, centroid double, size bigint")
