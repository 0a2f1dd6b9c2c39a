"""Sampling, resampling and splits that are repeatable by seed.

Random numbers come from a hash of the seed and a row key or draw number
(``uniform``), never from task order, so the same seed gives the same rows
however the data is partitioned and whichever executor recomputes a lost
partition.  Exact-size draws work on dense positions and are joins, not
``df.sample``, whose size is only expected.
"""

from __future__ import annotations

import math
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numtable.operators.order import Key, positions

TWO_53 = float(2 ** 53)
BROADCAST_ROWS = 1_000_000  # a side with at most this many rows (known in advance) is broadcast


def uniform(seed: int, *ids: str | Column) -> Column:
    """A repeatable draw in [0, 1): the top 53 bits of xxhash64(seed, ids...) / 2^53."""
    cols = [F.col(i) if isinstance(i, str) else i for i in ids]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_53)


# Cumulative probabilities of the Poisson(1) distribution, P(K <= k) for
# k = 0..16; a draw is the number of these a uniform number exceeds.
POISSON1_CDF = [sum(math.exp(-1.0) / math.factorial(i) for i in range(k + 1)) for k in range(17)]


def poisson1(u: Column) -> Column:
    """A Poisson(1) count from a uniform draw by inverting the distribution function."""
    total = F.lit(0)
    for p in POISSON1_CDF:
        total = total + (u > F.lit(p)).cast("int")
    return total


def with_positions(df: DataFrame, order: Sequence[str | Key], pos: str = "pos") -> DataFrame:
    """Dense 0-based positions of all rows in ``order`` (which must be total)."""
    return positions(df, order, pos=pos)


def sample_with_replacement(df: DataFrame, n: int, seed: int, order: Sequence[str | Key],
                            draw: str = "draw") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement.

    Draw d picks position floor(u(seed, d) * N).  The n draws and the
    numbered rows meet in an equi-join on the position.
    """
    numbered = with_positions(df, order, "_pos")
    total = df.count()
    if total == 0:
        return numbered.drop("_pos").withColumn(draw, F.lit(None).cast("bigint")).limit(0)
    spark = df.sparkSession
    draws = spark.range(n).select(F.col("id").alias(draw), F.floor(
        uniform(seed, F.col("id")) * F.lit(total)).cast("bigint").alias("_pos"))
    # the draw table has exactly n rows: broadcast it while n is small, so the
    # numbered rows are scanned in place instead of shuffled to meet it
    if n <= BROADCAST_ROWS:
        draws = F.broadcast(draws)
    return draws.join(numbered, "_pos").drop("_pos")


RANGE_ROWS = 1_000_000  # rows per position range in the exact bootstrap


def bootstrap_means(df: DataFrame, col: str, replicates: int, seed: int,
                    order: Sequence[str | Key], rows_per_range: int = RANGE_ROWS) -> DataFrame:
    """Means of ``replicates`` full-size resamples with replacement of ``col``.

    A resample's mean depends only on how often each row is drawn, and those
    counts follow a multinomial law, which splits exactly over ranges of
    positions: each replicate's n draws are first divided among the ranges
    (one multinomial per replicate, a table of replicates x ranges rows),
    then each range draws its share among its own rows.  Values are grouped
    by range (at most ``rows_per_range`` rows per group) and meet their
    replicate counts in a cogroup; no table of replicates x n draws is ever
    built or shuffled.  Random streams are seeded by (seed, replicate,
    range), so results do not depend on partitioning.
    """
    values = with_positions(df, order, "_pos").select("_pos", col)
    total = df.count()
    spark = df.sparkSession
    if total == 0:
        return spark.range(replicates).select(F.col("id").alias("replicate"),
                                              F.lit(None).cast("double").alias("mean"))
    n_ranges = (total + rows_per_range - 1) // rows_per_range

    def split_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.full(n_ranges, rows_per_range, dtype=float)
        sizes[-1] = total - rows_per_range * (n_ranges - 1)
        for b in batches:
            reps, rngs, cnts = [], [], []
            for rep in b.column(0).to_pylist():
                c = np.random.default_rng([seed, rep]).multinomial(total, sizes / total)
                nz = np.nonzero(c)[0]
                reps.append(np.full(len(nz), rep, dtype=np.int64))
                rngs.append(nz.astype(np.int64))
                cnts.append(c[nz].astype(np.int64))
            cat = (lambda xs: np.concatenate(xs) if xs else np.zeros(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(cat(reps)), pa.array(cat(rngs)), pa.array(cat(cnts))],
                                             names=["replicate", "_range", "_draws"])

    counts = spark.range(replicates).mapInArrow(split_draws, "replicate long, _range long, _draws long")

    def within_range(vals: pd.DataFrame, draws: pd.DataFrame) -> pd.DataFrame:
        if vals.empty or draws.empty:
            return pd.DataFrame({"replicate": pd.Series([], dtype="int64"), "_sum": pd.Series([], dtype="float64")})
        x = vals.sort_values("_pos")[col].to_numpy(dtype=float)
        rng_id = int(vals["_range"].iloc[0])
        # k uniform draws among the range's rows: the same law as a
        # multinomial split of k, without a pass over every row per replicate
        out = [(int(r), float(x[np.random.default_rng([seed, int(r), rng_id, 1]).integers(0, len(x), int(k))].sum()))
               for r, k in zip(draws["replicate"], draws["_draws"])]
        return pd.DataFrame(out, columns=["replicate", "_sum"])

    ranged = values.withColumn("_range", (F.col("_pos") / F.lit(rows_per_range)).cast("bigint"))
    sums = ranged.groupBy("_range").cogroup(counts.groupBy("_range")).applyInPandas(
        within_range, "replicate long, _sum double")
    return sums.groupBy("replicate").agg((F.sum("_sum") / F.lit(float(total))).alias("mean"))


SUMS_PER_TASK = 10_000_000  # weights that a task of the Poisson bootstrap draws, and sums that it holds at most


def poisson_bootstrap_means(df: DataFrame, col: str, key: str, replicates: int, seed: int,
                            by: Sequence[str] = ()) -> DataFrame:
    """Bootstrap means with independent Poisson(1) weights instead of resampling.

    Each row gets one weight per replicate from a hash of (seed, key,
    replicate); the weighted means are plain grouped sums, which Spark combines
    on every task before the shuffle.  Rows are first dealt by ranges of group
    and key, so a task holds sums of the few groups in its range only, and a
    large group is still spread over many tasks.
    The mean is NULL where all weights of a group are 0.
    """
    reps = F.sequence(F.lit(0), F.lit(replicates - 1))
    rows = df.select(*by, col, key)
    if by:
        rows = rows.repartitionByRange(max(1, math.ceil(rows.count() * replicates / SUMS_PER_TASK)), *by, key)
    ex = rows.select("*", F.explode(reps).alias("replicate"))
    w = poisson1(uniform(seed, F.col(key), F.col("replicate")))
    out = ex.withColumn("_w", w).groupBy(*by, "replicate").agg(
        F.sum(F.col("_w") * F.col(col)).alias("_sx"), F.sum("_w").alias("_sw"))
    return out.select(*by, "replicate", F.when(F.col("_sw") > 0, F.col("_sx") / F.col("_sw"))
                      .alias("mean"))


def percentile_interval(df: DataFrame, col: str, replicates: int, seed: int,
                        order: Sequence[str | Key], confidence: float = 0.95) -> DataFrame:
    """Percentile-bootstrap confidence interval for the mean of ``col``.

    One row: n, mean, standard error (sample deviation / sqrt(n)), and the
    lower and upper percentiles of the bootstrap means.
    """
    lo_q, hi_q = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    means = bootstrap_means(df, col, replicates, seed, order)
    bounds = means.agg(F.percentile("mean", [lo_q, hi_q]).alias("_b"))
    exact = df.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                   (F.stddev_samp(col) / F.sqrt(F.count(F.lit(1)))).alias("se"))
    b = bounds.first()["_b"] or [None, None]
    return exact.select("n", "mean", "se", F.lit(b[0]).cast("double").alias("lower"),
                        F.lit(b[1]).cast("double").alias("upper"))


def train_test_split(df: DataFrame, key: str, test_size: float, seed: int,
                     split: str = "split") -> DataFrame:
    """Shuffle rows by seed and put the last floor(test_size * n) in the test set.

    The shuffled order is (u(seed, key), key); dense positions in that order
    decide the split, so the test set has exactly the requested size.
    """
    n = df.count()
    n_test = int(math.floor(n * test_size))
    shuffled = df.withColumn("_u", uniform(seed, F.col(key)))
    numbered = positions(shuffled, ["_u", key], pos="_pos")
    return numbered.withColumn(split, F.when(F.col("_pos") >= n - n_test, F.lit("test"))
                               .otherwise(F.lit("train"))).drop("_u", "_pos")


def k_fold_assign(df: DataFrame, order: Sequence[str | Key], k: int, pos: str = "pos",
                  fold: str = "fold") -> DataFrame:
    """Contiguous folds of n div k rows in ``order``; the last fold takes the rest."""
    if k < 1:
        raise ValueError("k must be at least 1")
    n = df.count()
    size = n // k
    numbered = positions(df, order, pos=pos)
    if size == 0:
        return numbered.withColumn(fold, F.lit(k - 1))
    return numbered.withColumn(fold, F.least(F.floor(F.col(pos) / F.lit(size)),
                                             F.lit(k - 1)).cast("int"))


def k_fold_train(df: DataFrame, order: Sequence[str | Key], k: int, which: int) -> DataFrame:
    """Training rows for fold ``which``: every row outside that fold."""
    if not 0 <= which < k:
        raise ValueError(f"fold {which} out of range for k={k}")
    return k_fold_assign(df, order, k).filter(F.col("fold") != which)
