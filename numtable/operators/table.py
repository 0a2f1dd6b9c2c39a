"""Column and row operations on whole tables.

Names are matched exactly (case-sensitive), unlike Spark's default
resolution, and unknown or clashing names raise before anything runs.
Position-based operations use a dense ``pos`` column (see
``numtable.operators.order.positions``) and become joins on it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numtable.functions import is_missing, nan_to_null, safe_div


def _require(df: DataFrame, names: Sequence[str]) -> None:
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise KeyError(f"unknown column(s): {missing}; table has {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick and reorder columns by exact name."""
    _require(df, names)
    if len(set(names)) < len(names):
        raise ValueError("a column is named twice")
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    _require(df, [old])
    if new.lower() in {c.lower() for c in df.columns if c != old}:
        raise ValueError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def add_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Append a column; a name that exists (in any letter case) raises."""
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, value)


def remove_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    _require(df, names)
    return df.drop(*names)


def scalar_arithmetic(df: DataFrame, ops: dict[str, float], keep: Sequence[str] = (),
                      cols: Sequence[str] | None = None) -> DataFrame:
    """Arithmetic with one constant on all numeric columns: one row per input row and operation.

    ``ops`` gives the constant of each of ``add``, ``subtract``, ``multiply``
    and ``divide``.  ``keep`` names the columns carried along unchanged and
    ``cols`` the ones worked on (default: every other numeric column).  NULL,
    NaN and division by zero give NULL in that column only.
    """
    numeric = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name not in keep]
    cols = numeric if cols is None else list(cols)
    _require(df, [*keep, *cols])
    work = {"add": lambda x, k: x + k, "subtract": lambda x, k: x - k, "multiply": lambda x, k: x * k, "divide": safe_div}
    if unknown := set(ops) - set(work):
        raise ValueError(f"unknown operation(s): {sorted(unknown)}")
    rows = [F.struct(F.lit(op).alias("op"), *[
        work[op](nan_to_null(f"`{c}`").cast("double"), F.lit(float(k))).alias(c) for c in cols]) for op, k in ops.items()]
    return df.select(*[F.col(f"`{c}`") for c in keep], F.inline(F.array(*rows)))


def missing_map(df: DataFrame, key: Sequence[str], cols: Sequence[str],
                name: str = "column", flag: str = "is_missing") -> DataFrame:
    """One row per key and column: whether the value is NULL or NaN."""
    _require(df, list(key) + list(cols))
    return df.select(*key, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), is_missing(c).alias(flag)) for c in cols])))


def fill_missing(df: DataFrame, cols: Sequence[str], value: float) -> DataFrame:
    """Replace NULL and NaN in ``cols`` by a constant."""
    _require(df, cols)
    return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(float(value))) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or, for doubles, NaN."""
    _require(df, cols)
    cond = F.lit(True)
    for c in cols:
        dt = df.schema[c].dataType
        ok = F.col(c).isNotNull()
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.filter(cond)


def align_by_position(left: DataFrame, right: DataFrame, pos: str = "pos",
                      how: str = "full", flag: str | None = "matched") -> DataFrame:
    """Pair row i of ``left`` with row i of ``right`` through their dense positions.

    ``how='full'`` keeps unmatched rows of either side (NULL on the other)
    and marks pairs in ``flag``; ``'inner'`` keeps only positions on both.
    """
    lt = left.withColumn("_l", F.lit(True))
    rt = right.withColumn("_r", F.lit(True))
    out = lt.join(rt, pos, how)
    if flag:
        out = out.withColumn(flag, F.col("_l").isNotNull() & F.col("_r").isNotNull())
    return out.drop("_l", "_r")


BROADCAST_ROWS = 1_000_000  # request tables up to this many rows are broadcast


def take_rows(df: DataFrame, requests: DataFrame, pos: str = "pos") -> DataFrame:
    """Gather rows at requested positions; ``requests`` holds (out_pos, pos).

    Repeats are allowed; positions that do not exist give no row.  A request
    table of at most ``BROADCAST_ROWS`` rows (counted first) is broadcast so
    the data is scanned in place; a larger one is joined by shuffle.
    """
    if requests.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        requests = F.broadcast(requests)
    return requests.join(df, pos)


def drop_rows(df: DataFrame, drops: DataFrame, pos: str = "pos") -> DataFrame:
    """Remove rows at the listed positions; unknown positions are ignored."""
    return df.join(drops.select(pos).distinct(), pos, "left_anti")


def concat_by_position(tables: Sequence[DataFrame], source: str = "source") -> DataFrame:
    """Append tables matching columns by position; names come from the first.

    Each part is tagged with its 0-based ``source`` ordinal.  Tables of
    different widths raise.
    """
    first = tables[0]
    width = len(first.columns)
    parts = []
    for k, t in enumerate(tables):
        if len(t.columns) != width:
            raise ValueError(f"table {k} has {len(t.columns)} columns, expected {width}")
        renamed = t.toDF(*first.columns)
        parts.append(renamed.withColumn(source, F.lit(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_table(spark, rows: int = 0, cols: int = 0, names: Sequence[str] | None = None,
                 data: Sequence[Sequence[float | None]] | None = None) -> DataFrame:
    """A new double table: empty, ``rows`` by ``cols`` of NULLs named column_0.., or literal rows.

    Sized tables are generated by ``spark.range`` on the executors, so a
    large empty table never passes through the driver; literal rows are for
    small inputs only.  Every table carries a dense ``pos`` column.
    """
    if data is not None:
        width = len(names) if names else (len(data[0]) if data else cols)
        names = list(names or [f"column_{k}" for k in range(width)])
        schema = "pos long, " + ", ".join(f"`{n}` double" for n in names)
        return spark.createDataFrame([(i, *[None if v is None else float(v) for v in r])
                                      for i, r in enumerate(data)], schema)
    names = list(names or [f"column_{k}" for k in range(cols)])
    return spark.range(rows).select(F.col("id").alias("pos"),
                                    *[F.lit(None).cast("double").alias(n) for n in names])


def fill_constant(df: DataFrame, cols: Sequence[str], value: float) -> DataFrame:
    """Overwrite every value of ``cols`` with a constant (array columns keep their length)."""
    _require(df, cols)
    out = {}
    for c in cols:
        if isinstance(df.schema[c].dataType, T.ArrayType):
            out[c] = F.transform(F.col(c), lambda _: F.lit(float(value)))
        else:
            out[c] = F.lit(float(value))
    return df.withColumns(out)
