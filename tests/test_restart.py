"""Stopping and restarting the incremental jobs gives the same final tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from numtable.plans import corrections, streams
from numtable.plans.common import load
from oracle import assert_same, duck


def _split_source(spark, mid_dir, folder):
    """Write the readings as arrival-ordered part files: the first half now, the rest later."""
    r = load(spark, mid_dir, "readings").withColumn("_t", F.unix_micros("arrival_ts"))
    mid = r.approxQuantile("_t", [0.5], 0.0)[0]
    first = r.filter(F.col("_t") <= mid).drop("_t")
    rest = r.filter(F.col("_t") > mid).drop("_t")
    target = os.path.join(folder, "readings.parquet")
    first.repartition(2).write.parquet(target)
    return rest, target


def test_stream_jobs_survive_restart(spark, mid_dir, tmp_path):
    src = str(tmp_path / "src")
    rest, target = _split_source(spark, mid_dir, src)
    out = {name: str(tmp_path / name) for name in ("ingest", "windows", "state")}
    streams.ingest_readings(spark, src, out["ingest"], max_files_per_trigger=1)
    streams.streaming_window_means(spark, src, out["windows"])
    streams.streaming_series_state(spark, src, out["state"])
    rest.repartition(3).write.mode("append").parquet(target)
    con = duck(mid_dir)
    for _ in range(2):  # restart after new files arrive, then once more with nothing new
        assert_same(streams.readings_stream_ingest(spark, src, out["ingest"]), con,
                    streams.READINGS_STREAM_INGEST_SQL)
        assert_same(streams.streaming_window_means(spark, src, out["windows"]), con,
                    streams.STREAMING_WINDOW_MEANS_SQL)
        assert_same(streams.streaming_series_state(spark, src, out["state"]), con,
                    streams.STREAMING_SERIES_STATE_SQL)
    con.close()


def test_correction_merge_is_idempotent(spark, mid_dir, tmp_path):
    target = str(tmp_path / "target")
    r = load(spark, mid_dir, "readings").dropDuplicates(["reading_id"])
    early = r.filter(F.col("arrival_ts") < F.lit("2026-02-15").cast("timestamp"))
    corrections.merge_corrections(spark, target, early)
    once = corrections.merge_corrections(spark, target, r).collect()
    twice = corrections.merge_corrections(spark, target, r).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice))  # NaN values compare by text
    con = duck(mid_dir)
    assert_same(corrections.current(spark, target), con, corrections.READINGS_CORRECTION_UPSERT_SQL)
    con.close()


def test_bounded_state_deduplication_matches_exact(spark, mid_dir, tmp_path):
    # the parts are not in arrival order, so the window must span the disorder (all 90 days here)
    src = str(tmp_path / "src")
    rest, target = _split_source(spark, mid_dir, src)
    out = str(tmp_path / "bounded")
    streams.ingest_readings(spark, src, out, max_files_per_trigger=1, redelivery_window="120 days")
    rest.repartition(3).write.mode("append").parquet(target)
    streams.ingest_readings(spark, src, out, max_files_per_trigger=1, redelivery_window="120 days")
    con = duck(mid_dir)
    assert_same(spark.read.parquet(f"{out}/table"), con, streams.READINGS_STREAM_INGEST_SQL)
    con.close()


def test_correction_merge_of_a_large_batch(spark, mid_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corrections, "BROADCAST_ENTITIES", 10)
    target = str(tmp_path / "target")
    r = load(spark, mid_dir, "readings").dropDuplicates(["reading_id"])
    corrections.merge_corrections(spark, target, r.filter(F.col("arrival_ts") < F.lit("2026-03-01").cast("timestamp")))
    corrections.merge_corrections(spark, target, r)
    con = duck(mid_dir)
    assert_same(corrections.current(spark, target), con, corrections.READINGS_CORRECTION_UPSERT_SQL)
    con.close()
