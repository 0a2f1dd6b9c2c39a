"""Operators on small made-up tables with known answers, including empty, constant and missing input."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from numtable.functions import clip, round_half_away, sigmoid
from numtable.operators import clustering, features, linalg, metrics
from numtable.operators import matrix as mx
from numtable.operators import order as od
from numtable.operators import sampling
from numtable.plans import readings_columns
from numtable.streaming.readings import read_partials


def series(spark, values, name="x"):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"pos long, {name} double")


def one(df):
    return df.collect()[0]


def test_windows_on_one_to_five(spark):
    df = series(spark, [1, 2, 3, 4, 5], "A").withColumn("g", F.lit(1))
    for chunk_rows in (None, 2):
        centred = od.framed(df, ["g"], "pos", 1, 1, lambda w: {
            "m": F.when(F.count(F.lit(1)).over(w.rowsBetween(-1, 1)) == 3, F.avg("A").over(w.rowsBetween(-1, 1)))},
            rows_per_chunk=chunk_rows)
        assert [r.m for r in centred.orderBy("pos").collect()] == [None, 2.0, 3.0, 4.0, None]
        trailing = od.framed(df, ["g"], "pos", 1, 0, lambda w: {
            "m": F.when(F.col("pos") >= 1, F.avg("A").over(w.rowsBetween(-1, 0)))}, rows_per_chunk=chunk_rows)
        assert [r.m for r in trailing.orderBy("pos").collect()] == [None, 1.5, 2.5, 3.5, 4.5]
        sm = od.ewm(df, ["g"], ["pos"], "A", 0.5, rows_per_chunk=chunk_rows)
        assert [r.ewm for r in sm.orderBy("pos").collect()] == [1, 1.5, 2.25, 3.125, 4.0625]
        run = od.running(df, ["g"], ["pos"], {"c": ("sum", "A")}, rows_per_chunk=chunk_rows)
        assert [r.c for r in run.orderBy("pos").collect()] == [1, 3, 6, 10, 15]


def test_rounding_and_logit(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,)], "x double")
    r0 = [r.r for r in df.select(round_half_away("x", 0).alias("r")).collect()]
    r2 = [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()]
    assert r0[:2] == [3.0, -3.0] and r2[2] == 1.0
    z = -0.5 + 0.5 * 1 - 0.3 * 2 + 0.8 * 3
    p = one(spark.range(1).select(sigmoid(F.lit(z)).alias("p"))).p
    assert math.isclose(p, 0.858149, rel_tol=1e-6)


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.1), (2.0, 2.1), (3.0, 2.9)], "y double, p double")
    r = one(metrics.regression_metrics(df, "y", "p"))
    assert math.isclose(r.mse, 0.01) and math.isclose(r.rmse, 0.1) and math.isclose(r.mae, 0.1)
    assert math.isclose(r.r2, 0.985)
    cls = spark.createDataFrame([(0, 0), (1, 1), (0, 1), (1, 1)], "y int, p int")
    rep = {r.label: r for r in metrics.classification_report(cls, "y", "p").collect()}
    assert rep["micro"].accuracy == 0.75 and rep["micro"].f1 == 0.75
    assert rep["0"].precision == 1.0 and rep["0"].recall == 0.5 and rep["1"].precision == 2 / 3


def test_kmeans_from_given_centres(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1.5, 2, 10, 10.5, 11, 20, 20.5, 21]], "a double")
    got = [r.centroid for r in clustering.kmeans_1d(df, "a", [1.0, 10.0, 20.0]).orderBy("cluster").collect()]
    assert got == [1.5, 10.5, 20.5]


def test_feature_expansion_and_labels(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 5.0), (3.0, 6.0)], "A double, B double")
    assert [r.A_x_B for r in features.cross_terms(df, ["A", "B"]).collect()] == [4.0, 10.0, 18.0]
    labels = spark.createDataFrame([("2",), ("10",)], "g string")
    codes = {r.g: r.code for r in features.label_encode(labels, "g").collect()}
    assert codes == {"10": 0, "2": 1}


def test_folds_of_ten_rows(spark):
    sizes = sampling.k_fold_assign(spark.range(10), ["id"], 3).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in sizes] == [3, 3, 4]


def cells(spark, mid, rows):
    data = [(mid, i, j, float(v)) for i, row in enumerate(rows) for j, v in enumerate(row)]
    return spark.createDataFrame(data, "matrix_id long, i long, j long, x double")


def dense(df):
    out = {}
    for r in df.collect():
        out[(r.i, r.j)] = r.x
    n, m = max(i for i, _ in out) + 1, max(j for _, j in out) + 1
    return [[out[(i, j)] for j in range(m)] for i in range(n)]


def test_matrix_products(spark):
    a = cells(spark, 1, [[1, 2, 3], [4, 5, 6]])
    b = cells(spark, 1, [[1, 2], [3, 4], [5, 6]])
    assert dense(mx.matmul(a, b)) == [[22, 28], [49, 64]]
    shape = spark.createDataFrame([(1, 2)], "matrix_id long, n_rows int")
    assert dense(mx.gram_lower(a, shape)) == [[14, 0], [32, 77]]
    lo = cells(spark, 1, [[2, 0], [3, 4]])
    q = cells(spark, 1, [[1, 2], [3, 4]])
    assert dense(mx.matmul(mx.lower(lo), q)) == [[2, 4], [15, 22]]
    odd = cells(spark, 1, [[2, 9], [3, 4]])
    eye = cells(spark, 1, [[1, 0], [0, 1]])
    assert dense(mx.matmul(mx.transpose(mx.lower(odd)), eye)) == [[2, 3], [0, 4]]
    sym = cells(spark, 1, [[1, 2], [2, 5]])
    assert dense(mx.matmul(mx.mirror_lower(sym), eye)) == [[1, 2], [2, 5]]
    ax = {(r.axis, r.idx): (r.sum_x, r.max_x) for r in mx.axis_reductions(a).collect()}
    assert [ax[(0, j)] for j in range(3)] == [(5, 4), (7, 5), (9, 6)] and [ax[(1, i)] for i in range(2)] == [(6, 3), (15, 6)]


def test_inverse_and_determinant(spark):
    parts = [cells(spark, 1, [[1, 2], [3, 4]]), cells(spark, 2, [[1, 2], [2, 4]]),
             cells(spark, 3, [[1, 2, 3], [4, 5, 6], [7, 8, 9]])]
    allc = parts[0].unionByName(parts[1]).unionByName(parts[2])
    n = spark.createDataFrame([(1, 2), (2, 2), (3, 3)], "matrix_id long, n_rows int")
    solved = linalg.dense_solve(linalg.pack_square(allc.join(n, "matrix_id")))
    res = {r.matrix_id: r for r in solved.collect()}
    assert math.isclose(res[1].det, -2.0) and res[1].sign == -1 and not res[1].singular
    assert res[2].singular and res[3].singular and res[3].det == 0
    inv = dense(linalg.inverse_cells(solved).filter("matrix_id = 1"))
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(sum(inv, []), [-2, 1, 1.5, -0.5]))


def test_triangular_factor_with_zero_diagonal_fails():
    import numpy as np

    with pytest.raises(ZeroDivisionError):
        linalg.forward_substitution_inverse(np.array([[1.0, 0.0], [2.0, 0.0]]))


def test_comparison_masks_treat_missing_as_false(spark):
    from numtable.functions import compare

    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (None, 1.0), (3.0, 3.0)], "a double, b double")
    got = df.select(compare("a", "<", "b").alias("lt"), compare("a", "!=", "b").alias("ne"),
                    compare("a", ">=", 3).alias("ge")).collect()
    assert [(r.lt, r.ne, r.ge) for r in got] == [(True, True, False), (False, True, False),
                                                 (False, True, False), (False, False, True)]


def test_created_tables(spark):
    from numtable.operators import table

    sized = table.create_table(spark, rows=3, cols=2)
    assert sized.columns == ["pos", "column_0", "column_1"] and sized.count() == 3
    lit = table.create_table(spark, names=["A"], data=[[1], [None]])
    assert [r.A for r in lit.orderBy("pos").collect()] == [1.0, None]
    assert [r.A for r in table.fill_constant(lit, ["A"], 2.0).collect()] == [2.0, 2.0]


def test_global_positions_across_many_groups_and_chunks(spark):
    # made-up keys: 3,000 groups of uneven size, so the per-chunk offsets are chunked too
    df = spark.range(20000).select((F.col("id") % 3000).alias("g"), F.col("id").alias("k"))
    got = od.positions(df, ["k"], by=["g"], pos="p", scope="global", rows_per_chunk=50)
    assert [r.p for r in got.orderBy("g", "k").select("p").collect()] == list(range(20000))
    within = od.positions(df, ["k"], by=["g"], pos="p", rows_per_chunk=50).filter("g = 7")
    assert [r.p for r in within.orderBy("k").collect()] == list(range(within.count()))


def test_poisson_bootstrap_deals_groups_by_range(spark, monkeypatch):
    """Made-up values: one group holds half of the rows; how many tasks share the work does not change the means."""
    df = spark.range(2_000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("g"), (F.col("id") % 17).cast("double").alias("x"))
    found = []
    for most in (10_000_000, 1_000):
        monkeypatch.setattr(sampling, "SUMS_PER_TASK", most)
        means = sampling.poisson_bootstrap_means(df, "x", "id", 10, 0, by=["g"])
        found.append({(r.g, r.replicate): r["mean"] for r in means.collect()})
    assert "rangepartitioning(g" in means._jdf.queryExecution().executedPlan().toString()
    assert found[0] == found[1] and len(found[0]) == 10_010


def test_exact_bootstrap_over_many_ranges(spark):
    # made-up values 0..999; ranges of 64 rows force the two-level split
    df = spark.range(1000).select(F.col("id").alias("k"), F.col("id").cast("double").alias("v"))
    a = {r.replicate: r.mean for r in sampling.bootstrap_means(df, "v", 300, 5, ["k"], rows_per_range=64).collect()}
    b = {r.replicate: r.mean for r in sampling.bootstrap_means(df.repartition(7), "v", 300, 5, ["k"],
                                                               rows_per_range=64).collect()}
    assert sorted(a) == list(range(300)) and a == b
    means = list(a.values())
    se = math.sqrt(sum((x - 499.5) ** 2 for x in range(1000)) / 999 / 1000)
    avg = sum(means) / len(means)
    sd = math.sqrt(sum((m - avg) ** 2 for m in means) / (len(means) - 1))
    assert abs(avg - 499.5) < 4 * se / math.sqrt(300) and abs(sd - se) < 0.2 * se


def test_global_positions_when_no_group_needs_splitting(spark):
    # made-up keys: 40 groups of 25 rows with 100-row chunks, so no group is split
    df = spark.range(1000).select((F.col("id") % 40).alias("g"), F.col("id").alias("k"))
    got = od.positions(df, ["k"], by=["g"], pos="p", scope="global", rows_per_chunk=100)
    assert [r.p for r in got.orderBy("g", "k").select("p").collect()] == list(range(1000))


def test_masked_filter_reaches_the_scan(spark, small_dir):
    plan = readings_columns.masked_filter(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(a,60.0)" in plan


def test_partials_count_each_batch_once(spark, tmp_path):
    """Made up: a second write of batch 1 that was cut off, and a batch 2 that was replayed after it had been written."""
    schema = "k int, n int"
    for batch, attempt, rows, ended in ((0, "a1", [(1, 1), (2, 1)], "true"), (1, "a1", [(1, 2)], "true"), (1, "a2", [(1, 9), (2, 9)], "false"),
                                        (2, "a1", [(2, 5)], "true"), (2, "a2", [(2, 5)], "true")):
        writer = spark.createDataFrame(rows, schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", ended)
        writer.parquet(f"{tmp_path}/batch_id={batch}/attempt={attempt}")
    assert sorted(tuple(r) for r in read_partials(spark, str(tmp_path)).select("k", "n").collect()) == [(1, 1), (1, 2), (2, 1), (2, 5)]


def test_kmeans_matches_plain_rounds_whatever_the_ranges(spark):
    """Made-up values with repeats, an outlier and a cluster that loses all its values."""
    rng = np.random.default_rng(2)
    x = np.concatenate([np.round(rng.normal(m, 2, 300), 1) for m in (0, 5, 11)] + [[1e6, -3.0, -3.0]])
    init = np.array([30.0, 1.0, 2.0, 500.0])
    centres, before = init.copy(), None
    while True:
        own = np.abs(x[:, None] - centres).argmin(axis=1)
        centres = np.array([x[own == k].mean() if (own == k).any() else c for k, c in enumerate(centres)])
        if before is not None and (own == before).all():
            break
        before = own
    df = spark.createDataFrame([(float(v),) for v in x], "v double").repartition(3)
    for ranges in (1, 7, 4096):
        got = clustering.kmeans_1d(df, "v", init.tolist(), ranges=ranges).orderBy("cluster").collect()
        assert [r["size"] for r in got] == np.bincount(own, minlength=4).tolist()
        assert [r["centroid"] for r in got] == pytest.approx(centres.tolist())
    assert [r["size"] for r in clustering.kmeans_1d(df.limit(0), "v", [1.0, 2.0]).collect()] == [0, 0]
