"""Rows at the edges: NULL groups, NULLs first, odd line ends and numbers, empty matrices."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from numtable.functions import numeric
from numtable.operators import linalg, matrix, order, table


def test_split_groups_keep_null_keys_and_null_order(spark):
    df = spark.range(100).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("g"), F.when(F.col("id") % 5 > 0, (F.col("id") * 37 % 100) - 50.0).alias("x"))
    for by in (["g"], []):
        whole = {r["id"]: r["p"] for r in order.positions(df, ["x", "id"], by=by, pos="p", rows_per_chunk=1_000).collect()}
        split = {r["id"]: r["p"] for r in order.positions(df, ["x", "id"], by=by, pos="p", rows_per_chunk=10).collect()}
        assert len(split) == 100 and split == whole
    sums = order.running(df, ["g"], ["id"], {"s": ("sum", "id")}, rows_per_chunk=10)
    assert {r["id"]: r["s"] for r in sums.collect()} == {i: sum(range(i % 4, i + 1, 4)) for i in range(100)}


def test_rounding_at_the_limits_of_doubles(spark):
    values = [0.49999999999999994, 1e300, -2.5, 2.5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    assert [r[0] for r in df.orderBy("i").select(numeric.round_half_away("x")).collect()] == [0.0, 1e300, -3.0, 3.0, None]


def test_column_names_and_empty_matrices(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        table.select_columns(df, ["a", "a"])
    assert table.rename_column(df, "a", "A").columns == ["A", "b"]
    shape = spark.createDataFrame([(1, 0, 2), (2, 1, 2)], "matrix_id long, r int, c int")
    assert matrix.grid(shape, F.col("r"), F.col("c")).count() == 2
    assert linalg._dense_one(2, [math.nan, 1, 1, 1])[0]
