"""Regression and classification metrics, whole-table or per group.

Each metric set is one aggregate; the classification report first reduces
the rows to a confusion table (one row per group, actual and predicted
class), which is small whatever the input size, and derives every ratio
from it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numtable.operators.order import running


def regression_metrics(df: DataFrame, actual: str, predicted: str,
                       by: Sequence[str] = ()) -> DataFrame:
    """n, mse, rmse, mae and r2 = 1 - SSE / SST; r2 is NULL when actual is constant."""
    err = F.col(actual) - F.col(predicted)
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"))
    return out.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def confusion(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts per (group, actual class, predicted class)."""
    return df.groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("cnt"))


def classification_report(df: DataFrame, actual: str, predicted: str,
                          by: Sequence[str] = ()) -> DataFrame:
    """Per class: precision, recall, f1 and support; plus a 'micro' row.

    For class c, precision = true c / predicted c and recall = true c /
    actual c (NULL on a zero divisor); f1 is their harmonic mean.  In the
    micro row all three equal the accuracy.  Every row repeats the group's
    accuracy.
    """
    if not by:
        whole = classification_report(df.withColumn("_all", F.lit(0)), actual, predicted, ["_all"])
        return whole.drop("_all")
    by = list(by)
    cm = confusion(df, actual, predicted, by)
    hits = F.when(F.col("actual") == F.col("predicted"), F.col("cnt")).otherwise(F.lit(0))
    per_actual = cm.groupBy(*by, F.col("actual").alias("label")).agg(
        F.sum("cnt").alias("n_actual"), F.sum(hits).alias("tp"))
    per_pred = cm.groupBy(*by, F.col("predicted").alias("label")).agg(F.sum("cnt").alias("n_pred"))
    totals = cm.groupBy(*by).agg(F.sum("cnt").alias("total"), F.sum(hits).alias("correct"))
    totals = totals.withColumn("accuracy", F.col("correct") / F.col("total"))
    classes = per_actual.join(per_pred, by + ["label"], "full").join(totals, by)
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    prec = F.when(F.coalesce(F.col("n_pred"), F.lit(0)) > 0, tp / F.col("n_pred"))
    rec = F.when(F.coalesce(F.col("n_actual"), F.lit(0)) > 0, tp / F.col("n_actual"))
    per_class = classes.select(
        *by, F.col("label").cast("string").alias("label"), prec.alias("precision"),
        rec.alias("recall"), F.coalesce(F.col("n_actual"), F.lit(0)).cast("bigint").alias("support"),
        "accuracy")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per_class = per_class.withColumn("f1", f1)
    micro = totals.select(*by, F.lit("micro").alias("label"), F.col("accuracy").alias("precision"),
                          F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1"),
                          F.col("total").cast("bigint").alias("support"), "accuracy")
    cols = [*by, "label", "precision", "recall", "f1", "support", "accuracy"]
    return per_class.select(*cols).unionByName(micro.select(*cols))


def accuracy(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows where the prediction equals the actual value."""
    return df.groupBy(*by).agg(F.avg((F.col(actual) == F.col(predicted)).cast("double"))
                               .alias("accuracy"))



def auc(df: DataFrame, score: str, positive: Column, by: str) -> DataFrame:
    """Per group: share of all pairs of a positive and a negative row in which the positive has the higher score.

    Equal scores count half; NULL without such pairs.  Rows are reduced to counts
    per distinct score, and each score needs only the number of negatives below
    it, a running sum; no pair is ever built.
    """
    hit = F.coalesce(positive, F.lit(False)).cast("long")
    counts = df.groupBy(by, score).agg(F.sum(hit).alias("_p"), F.sum(1 - hit).alias("_q"))
    below = running(counts, [by], [score], {"_upto": ("sum", "_q")})
    won = F.sum(F.col("_p") * (F.col("_upto") - F.col("_q") / 2))
    pairs = F.sum("_p").cast("double") * F.sum("_q")
    return below.groupBy(by).agg(F.when(pairs > 0, won / pairs).alias("auc"))


def binary_report(df: DataFrame, score: str, predicted: Column, positive: Column, by: str) -> DataFrame:
    """Per group: rows, accuracy, precision, recall and f1 of the positive class, and the area under the curve.

    Each ratio is NULL if its divisor is 0.
    """
    p, y = predicted, F.coalesce(positive, F.lit(False))
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.count_if(p == y).alias("_right"), F.count_if(p & y).alias("_hits"),
                                F.count_if(p).alias("_p"), F.count_if(y).alias("_y"))

    def share(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    ratios = counts.select(by, "n", share("_right", "n").alias("accuracy"), share("_hits", "_p").alias("precision"), share("_hits", "_y").alias("recall"))
    both = F.col("precision") + F.col("recall")
    return (ratios.withColumn("f1", F.when(both > 0, 2 * F.col("precision") * F.col("recall") / both))
            .join(auc(df, score, positive, by), by))
