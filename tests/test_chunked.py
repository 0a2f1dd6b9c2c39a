"""Order-dependent jobs give the same answer when inputs are cut into many chunks.

Large groups are split into bounded chunks whose offsets, running totals and
carries are combined across chunks.  Shrinking the chunk size makes the
sample tables take that path: one series spans dozens of chunks.
"""

from __future__ import annotations

import math
import random

import pytest

from numtable.operators import order
from numtable.operators.order import CHUNK_CONF
from numtable.plans import observations, positional
from oracle import duck


@pytest.fixture
def small_chunks(spark):
    spark.conf.set(CHUNK_CONF, "300")
    yield
    spark.conf.unset(CHUNK_CONF)


@pytest.fixture(scope="module")
def con(mid_dir):
    c = duck(mid_dir)
    yield c
    c.close()


def test_grade_vocabulary_chunks_on_text(spark, small_dir, small_chunks):
    spark.conf.set(CHUNK_CONF, "2")
    codes = {r.grade: r.code for r in observations.label_encode(spark, small_dir).collect() if r.grade}
    ordered = sorted(codes, key=lambda g: g.encode())
    assert [codes[g] for g in ordered] == list(range(len(ordered)))


@pytest.fixture
def odd_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set(CHUNK_CONF, "450")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset(CHUNK_CONF)


def test_positions_over_chunks_move_no_row_again(spark):
    """Once the rows lie in their chunks, only the counts of the chunks are shuffled."""
    df = spark.range(100).selectExpr("nullif(id * 37 % 100, 40) as id", "id as pos", "string(id) as text").repartition(4)
    got = order.positions(df, ["id"], rows_per_chunk=9)
    assert got.columns == df.columns
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    ids = [r.id for r in sorted(got.collect(), key=lambda r: r.pos)]
    assert ids == [None, *(i for i in range(100) if i != 40)] and {r.pos for r in got.collect()} == set(range(100))


@pytest.mark.parametrize("first", [0, -500, 2 ** 62])
@pytest.mark.parametrize("short", [0, 1, 37, 499, 999])
def test_rows_without_a_partner_go_before_the_sort(spark, first, short):
    """Keys next to each other, also where a double no longer tells them apart, with one missing and some repeated."""
    long = spark.range(first, first + 1000).selectExpr(f"nullif(id, {first + 500}) as k")
    long = long.union(long.limit(50)).dropDuplicates(["k"])
    other = spark.range(short).withColumnRenamed("id", "n")
    (head, total), (same, n) = order.without_tails([(long, "k"), (other, "n")])
    assert (total, n) == (head.count(), same.count()) and n == short
    assert total == 1000 if short > 499 else short <= total
    if first < 2 ** 53 and short < 499:
        assert total <= short + 30
    want = [None, *(i for i in range(first, first + 1000) if i != first + 500)]
    assert [r.k for r in head.orderBy("k").collect()] == want[:total]


def test_paired_tables_sort_only_rows_with_a_partner(spark, mid_dir):
    """Of about 12,600 readings only 3,000 have an observation at their position."""
    plan = positional.table_arithmetic(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "cast(reading_id" in plan and "cast(obs_id" not in plan


def test_smoothing_goes_on_across_batches_and_chunks(spark):
    """Values made up for the test, with gaps at the start, in Arrow batches of seven rows."""
    rng = random.Random(1)
    rows = [(i, i % 3 or None, None if i < 12 or rng.random() < 0.3 else rng.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g int, x double")
    want, last = {}, {}
    for i, g, v in rows:
        if v is not None:
            last[g] = v if g not in last else 0.2 * v + 0.8 * last[g]
        want[i] = last.get(g)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for limit in (1000, 23):
            found = {r["id"]: r["ewm"] for r in order.ewm(df, ["g"], ["id"], "x", 0.2, rows_per_chunk=limit).collect()}
            assert found == {i: v if v is None else pytest.approx(v) for i, v in want.items()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
