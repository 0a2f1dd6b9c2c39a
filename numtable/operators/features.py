"""Feature engineering: scalers, label encoders and feature expansion.

Scalers are fitted with one ``groupBy(by).agg`` pass (partial aggregation on
every task) and applied with a join on the group key, or a projection when
the statistics form one row.  The fitted statistics are returned as a
DataFrame so they can be stored and reused to scale new rows.

Label vocabularies are distinct values numbered in binary string order with
dense positions; they are joined back rather than collected, so a large
vocabulary never passes through the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numtable.operators.order import positions


def _scale_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str], kind: str) -> DataFrame:
    exprs = []
    for c in cols:
        if kind == "minmax":
            exprs += [F.min(c).cast("double").alias(f"{c}__lo"),
                      F.max(c).cast("double").alias(f"{c}__hi")]
        else:
            exprs += [F.avg(c).alias(f"{c}__mean"),
                      F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"{c}__std")]
    return df.groupBy(*by).agg(*exprs)


def fit_min_max(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group (or whole table) minimum and maximum of each column."""
    return _scale_stats(df, cols, by, "minmax")


def fit_standard(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group (or whole table) mean and sample standard deviation of each column."""
    return _scale_stats(df, cols, by, "standard")


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bring the fitted statistics onto each row.

    Per-group statistics are joined on the group key (one small row per
    group, so adaptive execution broadcasts them when they are small).  A
    whole-table fit is a single row of model-sized values: it is read once
    and inlined as literals, which keeps the scan a plain projection.
    """
    if by:
        return df.join(stats, list(by), "left")
    return with_literals(df, stats)


def with_literals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df`` as literals."""
    row = one_row.first()
    if row is None:
        vals = {f.name: F.lit(None).cast(f.dataType) for f in one_row.schema.fields}
    else:
        vals = {f.name: F.lit(row[f.name]).cast(f.dataType) for f in one_row.schema.fields}
    return df.withColumns(vals)


def apply_min_max(df: DataFrame, stats: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  on_constant: str = "zero") -> DataFrame:
    """(x - min) / (max - min); a constant column becomes 0 (or keeps x with 'keep')."""
    joined = _attach(df, stats, by)
    out = {}
    for c in cols:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        const = F.lit(0.0) if on_constant == "zero" else F.col(c).cast("double")
        out[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(const)
    drop = [f"{c}__{s}" for c in cols for s in ("lo", "hi")]
    return joined.withColumns(out).drop(*drop)


def apply_standard(df: DataFrame, stats: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                   on_constant: str = "zero") -> DataFrame:
    """(x - mean) / sample std; 0 (or x with 'keep') where the deviation is 0."""
    joined = _attach(df, stats, by)
    out = {}
    for c in cols:
        mu, sd = F.col(f"{c}__mean"), F.col(f"{c}__std")
        const = F.lit(0.0) if on_constant == "zero" else F.col(c).cast("double")
        out[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            sd > 0, (F.col(c) - mu) / sd).otherwise(const)
    drop = [f"{c}__{s}" for c in cols for s in ("mean", "std")]
    return joined.withColumns(out).drop(*drop)


def min_max_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  on_constant: str = "zero") -> DataFrame:
    return apply_min_max(df, fit_min_max(df, cols, by), cols, by, on_constant)


def standard_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                   on_constant: str = "zero") -> DataFrame:
    return apply_standard(df, fit_standard(df, cols, by), cols, by, on_constant)


def z_score(df: DataFrame, baseline: DataFrame, col: str, by: Sequence[str] = (),
            out: str = "z") -> DataFrame:
    """Score ``col`` of ``df`` against the mean and sample deviation of ``baseline``.

    z is 0 when the baseline deviation is 0 or it has one value, and NULL
    when a group has no baseline.
    """
    stats = baseline.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.avg(col).alias("_mu"), F.stddev_samp(col).alias("_sd"), F.count(F.lit(1)).alias("_bn"))
    joined = _attach(df, stats, by)
    z = (F.when(F.col("_bn").isNull(), F.lit(None).cast("double"))
         .when(F.coalesce(F.col("_sd"), F.lit(0.0)) > 0, (F.col(col) - F.col("_mu")) / F.col("_sd"))
         .otherwise(F.lit(0.0)))
    return joined.withColumn(out, z).drop("_mu", "_sd", "_bn")


def fit_labels(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """Vocabulary of the distinct non-NULL values of ``col``, numbered 0.. in binary order."""
    vocab = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return positions(vocab, [col], pos=code).withColumn(code, F.col(code).cast("int"))


def label_encode(df: DataFrame, col: str, vocab: DataFrame | None = None,
                 code: str = "code") -> DataFrame:
    """0-based index of each value in the sorted vocabulary; NULL stays NULL."""
    vocab = fit_labels(df, col, code) if vocab is None else vocab
    return df.join(vocab, col, "left")


def one_hot_encode(df: DataFrame, col: str, vocab: DataFrame | None = None,
                   out: str = "onehot") -> DataFrame:
    """Array of k indicator doubles in vocabulary order; NULL gives all zeros."""
    vocab = fit_labels(df, col, "_code") if vocab is None else vocab.withColumnRenamed("code", "_code")
    k = vocab.count()
    coded = df.join(vocab, col, "left")
    if k == 0:
        return coded.withColumn(out, F.array().cast("array<double>")).drop("_code")
    hot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda j: F.when(F.col("_code") == j, F.lit(1.0)).otherwise(F.lit(0.0)))
    return coded.withColumn(out, hot).drop("_code")


def polynomial_features(df: DataFrame, cols: Sequence[str], degree: int = 2) -> DataFrame:
    """Append ``{c}_pow{d}`` for d = 2..degree; no interaction terms."""
    new = {}
    for c in cols:
        for d in range(2, degree + 1):
            new[f"{c}_pow{d}"] = F.pow(F.col(c).cast("double"), F.lit(float(d)))
    return df.withColumns(new)


def cross_terms(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Append ``{a}_x_{b}`` for every unordered pair of distinct columns."""
    new = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            new[f"{a}_x_{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return df.withColumns(new)


def add_bias(df: DataFrame, name: str = "bias") -> DataFrame:
    """Append a last column of ones."""
    return df.withColumn(name, F.lit(1.0))


def vector(cols: Sequence[str | Column]) -> Column:
    """Pack columns into one array<double>."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols])
