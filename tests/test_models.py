"""Models, components, kept-up statistics and streams against direct computations, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from numtable.operators import linalg, metrics
from numtable.operators.upkeep import GroupedTable
from numtable.plans import corrections, row_vectors, streams
from numtable.plans.common import load
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    c = duck(mid_dir)
    yield c
    c.close()


def test_auc_counts_every_pair(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(rng.integers(0, 9)), bool(rng.random() < 0.4)) for g in (1, 2) for _ in range(80)] + [(3, 1.0, True), (4, 1.0, False)]
    found = {r["g"]: r["auc"] for r in metrics.auc(spark.createDataFrame(rows, "g int, s double, y boolean"), "s", F.col("y"), "g").collect()}
    for g in (1, 2):
        p, q = ([s for h, s, y in rows if h == g and y == side] for side in (True, False))
        assert found[g] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in p for b in q]))
    assert found[3] is None and found[4] is None


def test_principal_components_keep_their_laws(spark, mid_dir):
    found = row_vectors.tall_principal_components(spark, mid_dir).toPandas()
    rows = load(spark, mid_dir, "mat_rows").dropDuplicates(["matrix_id", "i"]).toPandas()
    good = rows[[len(v) == 8 and not any(e is None or np.isnan(e) for e in v) for v in rows["v"]]]
    sizes = good.groupby("matrix_id").size()
    assert set(found["matrix_id"]) == set(sizes[sizes > 1].index) and (found.groupby("matrix_id").size() == 8).all()
    for key, part in found.sort_values("component").groupby("matrix_id"):
        c = np.cov(np.stack(good.loc[good["matrix_id"] == key, "v"].tolist()).T)
        load_, var = np.stack(part["loadings"].tolist()), part["variance"].to_numpy()
        top = max(var[0], 1e-300)
        assert np.allclose(load_ @ load_.T, np.eye(8), atol=1e-9) and np.allclose(load_ @ c, var[:, None] * load_, atol=1e-8 * top)
        assert var.sum() == pytest.approx(np.trace(c)) and (np.diff(var) <= 1e-12 * top).all()
        assert (np.take_along_axis(load_, np.abs(load_).argmax(axis=1)[:, None], axis=1) > 0).all()
        assert part["share"].sum() == pytest.approx(1)


def test_distances_in_singular_and_single_groups(spark):
    rows = [("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", 4.0, 4.0), ("b", 1.0, 5.0), (None, 0.0, 0.0), (None, 1.0, 0.0), (None, 0.0, 1.0), (None, 1.0, 1.0)]
    found = linalg.group_distances(spark.createDataFrame(rows, "site string, x double, y double"), ["x", "y"], "site").collect()
    assert all(r["distance"] is None for r in found if r["site"]) and len(found) == 8
    assert sum(r["distance"] ** 2 for r in found if not r["site"]) == pytest.approx(2 * 3)


def test_daily_figures_through_repeated_and_late_deliveries(spark, mid_dir, tmp_path, con):
    """Single deliveries, a stop, waiting deliveries together, and one delivery twice."""
    readings = load(spark, mid_dir, "readings")
    early = readings.where("arrival_ts < timestamp'2026-01-04'")
    table = corrections.daily_table(spark, str(tmp_path / "daily"))
    assert corrections.deliver(table, early, together=1) == 3
    assert corrections.deliver(table, readings, together=40) == -(-(len(table.taken()) - 3) // 40)
    names = ["series_id", "day", "n", "n_a", "mean_a", "std_a", "min_a", "max_a"]
    assert_same(table.read().select(*names), con, corrections.CORRECTED_DAILY_ROLLUP_SQL)
    again = early.select("series_id", "reading_id", "arrival_ts", F.to_date("obs_ts").alias("day"), "a", F.coalesce("corrects_id", "reading_id").alias("entity"))
    table.apply(again, ["again"])
    assert corrections.deliver(table, readings) == 0
    assert_same(table.read().select(*names), con, corrections.CORRECTED_DAILY_ROLLUP_SQL)


def test_records_that_move_between_groups(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path / "t"), "id", ["v"], ["g", "h"], ["x"], {"total": F.sum("x")})
    frame = "id int, v int, g string, h int, x int"
    steps = [[(1, 1, "a", 1, 5), (2, 1, "a", 1, 7), (3, 1, "b", 2, 1)], [(1, 2, "b", 2, 6)], [(2, 2, "b", 2, 8), (2, 1, "a", 1, 7)], [(1, 1, "a", 1, 5)], [(1, 3, "a", 1, 4)]]
    want = [{"a": (2, 12), "b": (1, 1)}, {"a": (1, 7), "b": (2, 7)}, {"b": (3, 15)}, {"b": (3, 15)}, {"a": (1, 4), "b": (2, 9)}]
    for k, (rows, figures) in enumerate(zip(steps, want)):
        table.apply(spark.createDataFrame(rows, frame), [str(k)])
        assert {r["g"]: (r["n"], r["total"]) for r in table.read().collect()} == figures
    assert table.taken() == {"0", "1", "2", "3", "4"}


def test_streams_do_not_depend_on_the_order_of_delivery(spark, mid_dir, tmp_path, con):
    """Two deliveries that cover the same days, with a stop between them; the second repeats some rows of the first."""
    jobs = {"readings": (streams.streaming_window_means, streams.STREAMING_WINDOW_MEANS_SQL), "predictions": (streams.streaming_model_errors, streams.STREAMING_MODEL_ERRORS_SQL)}
    for name, (job, sql) in jobs.items():
        rows, source = load(spark, mid_dir, name), tmp_path / f"{name}-source"
        part = F.pmod(F.xxhash64(rows.columns[0]), F.lit(3))
        rows.where(part < 2).coalesce(2).write.parquet(str(source / f"{name}.parquet"))
        job(spark, str(source), str(tmp_path / name))
        rows.where(part > 0).coalesce(2).write.mode("append").parquet(str(source / f"{name}.parquet"))
        for _ in range(2):
            assert_same(job(spark, str(source), str(tmp_path / name)), con, sql)
