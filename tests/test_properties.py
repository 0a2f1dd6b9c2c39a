"""Jobs without a fixed row-by-row answer, checked by their properties or by NumPy."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from numtable.operators import sampling
from numtable.plans import matrices, readings_columns, resampling, site_covariance


def _distinct_targets(base):
    o = pd.read_parquet(os.path.join(base, "observations.parquet")).drop_duplicates("obs_id")
    return o


def test_sample_with_replacement(spark, mid_dir):
    a = resampling.sample_with_replacement(spark, mid_dir).toPandas()
    b = resampling.sample_with_replacement(spark, mid_dir).toPandas()
    obs = set(_distinct_targets(mid_dir).obs_id)
    assert sorted(a.draw) == list(range(1000))
    assert set(a.obs_id) <= obs
    assert a.sort_values("draw").obs_id.tolist() == b.sort_values("draw").obs_id.tolist()
    assert a.obs_id.duplicated().any() or len(obs) > 10_000


def test_draws_do_not_depend_on_partitioning(spark, mid_dir):
    o = spark.read.parquet(os.path.join(mid_dir, "observations.parquet")).dropDuplicates(["obs_id"])
    one = sampling.sample_with_replacement(o.coalesce(1), 200, 7, ["obs_id"]).toPandas()
    many = sampling.sample_with_replacement(o.repartition(13), 200, 7, ["obs_id"]).toPandas()
    assert one.sort_values("draw").obs_id.tolist() == many.sort_values("draw").obs_id.tolist()


def test_bootstrap_means(spark, mid_dir):
    t = _distinct_targets(mid_dir).target.dropna()
    n, m, s = len(t), t.mean(), t.std(ddof=1)
    got = resampling.bootstrap_means(spark, mid_dir).toPandas()
    assert sorted(got.replicate) == list(range(200))
    assert abs(got["mean"].mean() - m) <= 4 * s / math.sqrt(200 * n)
    assert abs(got["mean"].std(ddof=1) - s / math.sqrt(n)) <= 0.25 * s / math.sqrt(n)


def test_bootstrap_confidence_interval(spark, mid_dir):
    t = _distinct_targets(mid_dir).target.dropna()
    n, m, s = len(t), t.mean(), t.std(ddof=1)
    row = resampling.bootstrap_confidence_interval(spark, mid_dir).first()
    se = s / math.sqrt(n)
    assert row.n == n
    assert math.isclose(row.mean, m, rel_tol=1e-9) and math.isclose(row.se, se, rel_tol=1e-9)
    assert abs(row.lower - (m - 1.96 * se)) <= 0.3 * se
    assert abs(row.upper - (m + 1.96 * se)) <= 0.3 * se


def test_poisson_bootstrap(spark, mid_dir):
    r = pd.read_parquet(os.path.join(mid_dir, "readings.parquet")).drop_duplicates("reading_id")
    r = r[r.a.notna()]
    got = resampling.bootstrap_poisson_means(spark, mid_dir).toPandas()
    assert len(got) == 100 * r.series_id.nunique()
    for sid, g in r.groupby("series_id"):
        if len(g) < 1000:
            continue
        reps = got[got.series_id == sid]["mean"]
        n, m, s = len(g), g.a.mean(), g.a.std(ddof=1)
        assert abs(reps.mean() - m) <= 4 * s / math.sqrt(100 * n)
        assert abs(reps.std(ddof=1) - s / math.sqrt(n)) <= 0.3 * s / math.sqrt(n)


def test_poisson_weights_have_mean_and_variance_one(spark):
    u = spark.range(200_000).select(sampling.poisson1(sampling.uniform(3, "id")).alias("w")).toPandas().w
    assert abs(u.mean() - 1) < 0.01 and abs(u.var() - 1) < 0.02


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_train_test_split(spark, request, which):
    mid_dir = request.getfixturevalue(which)
    got = resampling.train_test_split(spark, mid_dir).toPandas()
    n = _distinct_targets(mid_dir).obs_id.nunique()
    assert len(got) == n and got.obs_id.is_unique
    assert (got.split == "test").sum() == math.floor(0.2 * n)
    o = spark.read.parquet(os.path.join(mid_dir, "observations.parquet")).dropDuplicates(["obs_id"])
    other = sampling.train_test_split(o.select("obs_id"), "obs_id", 0.2, 1).toPandas()
    assert set(other[other.split == "test"].obs_id) != set(got[got.split == "test"].obs_id)


def test_k_fold_sizes(spark):
    df = spark.range(13).withColumnRenamed("id", "k")
    folds = sampling.k_fold_assign(df, ["k"], 5).toPandas().fold.value_counts().sort_index().tolist()
    assert folds == [2, 2, 2, 2, 5]
    with pytest.raises(ValueError):
        sampling.k_fold_train(df, ["k"], 5, 5)


def _cells(base):
    con = duckdb.connect()
    cells = con.execute(f"select distinct matrix_id, i, j, x from '{base}/mat_cells.parquet'").df()
    cat = con.execute(f"select * from '{base}/mat_catalog.parquet'").df()
    return cells, cat


def _complete(cells, cat):
    out = {}
    for m in cat.itertuples():
        c = cells[cells.matrix_id == m.matrix_id]
        inside = c[(c.i >= 0) & (c.i < m.n_rows) & (c.j >= 0) & (c.j < m.n_cols)]
        if len(inside) == m.n_rows * m.n_cols and len(inside) == len(c):
            a = np.zeros((m.n_rows, m.n_cols))
            a[inside.i.to_numpy(), inside.j.to_numpy()] = inside.x.to_numpy()
            out[m.matrix_id] = a
    return out


def _singular(a):
    s = np.linalg.svd(a, compute_uv=False)
    return s.max() == 0 or s.min() <= 1e-10 * s.max()


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_grouped_inverse_and_determinant(spark, request, which):
    mid_dir = request.getfixturevalue(which)
    cells, cat = _cells(mid_dir)
    full = _complete(cells, cat)
    inv = matrices.grouped_inverse(spark, mid_dir).toPandas()
    det = matrices.grouped_determinant(spark, mid_dir).toPandas().set_index("matrix_id")
    status = inv.groupby("matrix_id").status.first()
    assert set(status.index) == set(cat.matrix_id)
    for mid, a in full.items():
        if a.shape[0] != a.shape[1]:
            assert status[mid] == "not_square"
            continue
        if _singular(a):
            assert status[mid] == "singular" and det.loc[mid, "singular"] and det.loc[mid, "det"] == 0
            continue
        assert status[mid] == "ok"
        got = inv[inv.matrix_id == mid]
        b = np.zeros(a.shape)
        b[got.i.astype(int), got.j.astype(int)] = got.x
        assert np.allclose(a @ b, np.eye(a.shape[0]), atol=1e-6)
        assert math.isclose(det.loc[mid, "det"], np.linalg.det(a), rel_tol=1e-9, abs_tol=1e-12)
        assert det.loc[mid, "sign"] == np.sign(np.linalg.det(a))
    for mid in set(cat.matrix_id) - set(full):
        assert status[mid] == "incomplete"


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matrix_product_inverse(spark, request, which):
    mid_dir = request.getfixturevalue(which)
    cells, cat = _cells(mid_dir)
    full = _complete(cells, cat)
    got = matrices.matrix_product_inverse(spark, mid_dir).toPandas()
    status = got.groupby("matrix_id").status.first()
    pairs = cat[cat.partner_id.notna()]
    assert set(status.index) == set(pairs.matrix_id)
    for m in pairs.itertuples():
        a, b = full.get(m.matrix_id), full.get(int(m.partner_id))
        if a is None or b is None:
            assert status[m.matrix_id] == "incomplete"
            continue
        p = a @ b
        if p.shape[0] != p.shape[1]:
            assert status[m.matrix_id] == "not_square"
        elif _singular(p):
            assert status[m.matrix_id] == "singular"
        else:
            g = got[got.matrix_id == m.matrix_id]
            q = np.zeros(p.shape)
            q[g.i.astype(int), g.j.astype(int)] = g.x
            assert np.allclose(q, np.linalg.inv(p), rtol=1e-6, atol=1e-9)


def _site_features(base, cols):
    o = pd.read_parquet(os.path.join(base, "observations.parquet")).drop_duplicates("obs_id")
    return o.dropna(subset=cols)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_site_precision_matrices(spark, request, which):
    mid_dir = request.getfixturevalue(which)
    cols = ["f1", "f2", "f3"]
    o = _site_features(mid_dir, cols)
    got = site_covariance.site_precision_matrices(spark, mid_dir).toPandas()
    for site, g in o.groupby("site"):
        c = np.cov(g[cols].to_numpy().T, ddof=1) if len(g) >= 2 else np.zeros((3, 3))
        rows = got[got.site == site]
        if np.all(c == 0) or _singular(c):
            assert rows.status.tolist() == ["singular"]
        else:
            q = np.zeros((3, 3))
            q[rows.i.astype(int), rows.j.astype(int)] = rows.x
            assert np.allclose(q, np.linalg.inv(c), rtol=1e-6)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_site_generalized_variance(spark, request, which):
    mid_dir = request.getfixturevalue(which)
    cols = ["f1", "f2", "f3", "f4"]
    o = _site_features(mid_dir, cols)
    got = site_covariance.site_generalized_variance(spark, mid_dir).toPandas().set_index("site")
    for site, g in o.groupby("site"):
        if len(g) < 2:
            assert site not in got.index
            continue
        c = np.cov(g[cols].to_numpy().T, ddof=1)
        assert got.loc[site, "n"] == len(g)
        if _singular(c):
            assert got.loc[site, "sign"] == 0 and got.loc[site, "det"] == 0
        else:
            assert math.isclose(got.loc[site, "det"], np.linalg.det(c), rel_tol=1e-6)
            assert math.isclose(got.loc[site, "log_abs_det"], math.log(abs(np.linalg.det(c))), rel_tol=1e-9)


def test_user_function_runs_vectorized_too(spark, small_dir):
    r = spark.read.parquet(os.path.join(small_dir, "readings.parquet")).select("reading_id", "a")

    def col_fn(c):
        return c * 2 + 1

    def batch_fn(s: pd.Series) -> pd.Series:
        return s * 2 + 1

    a = readings_columns.apply_function(r, "a", col_fn, "v").orderBy("reading_id").toPandas()
    b = readings_columns.apply_function(r, "a", batch_fn, "v", vectorized=True).orderBy("reading_id").toPandas()
    assert np.allclose(a.v.fillna(-1).to_numpy(), b.v.fillna(-1).to_numpy(), equal_nan=True)
