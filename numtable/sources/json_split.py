"""JSON exports in split layout: ``{"columns": [...], "data": [[...], ...]}``.

Documents are parsed with Spark's VARIANT type (``try_parse_json``), which
keeps each value's JSON type, so the layout can be validated exactly and
cells converted by type without any per-document Python.  Invalid JSON
(including truncated text) parses to NULL.  A key that an object repeats is
valid JSON, but Spark refuses it unless the query runs in ``repeated_keys``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import finite_or_null, parse_decimal_text

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


#: Spark's setting for JSON objects that repeat a key.
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Within this block JSON objects may repeat a key; its last value counts."""
    before = spark.conf.get(DUPLICATE_KEYS, "false")
    spark.conf.set(DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(DUPLICATE_KEYS, before)


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed document ``_v`` and a rejection ``reason`` (NULL when accepted)."""
    v = F.try_parse_json(F.col(body))
    out = docs.withColumn("_v", v)
    kind = F.schema_of_variant(F.col("_v"))
    cols = F.try_variant_get(F.col("_v"), "$.columns", "array<variant>")
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    reason = (F.when(F.col("_v").isNull(), F.lit("invalid_json"))
              .when(~kind.startswith("OBJECT<"), F.lit("not_an_object"))
              .when(F.variant_get(F.col("_v"), "$.columns", "variant").isNull(), F.lit("missing_columns"))
              .when(cols.isNull() | ~F.forall(cols, lambda e: F.schema_of_variant(e) == "STRING"),
                    F.lit("columns_not_strings"))
              .when(F.variant_get(F.col("_v"), "$.data", "variant").isNull(), F.lit("missing_data"))
              .when(data.isNull() | ~F.forall(data, lambda e: F.schema_of_variant(e).startswith("ARRAY<")),
                    F.lit("data_not_arrays")))
    return out.withColumn("reason", reason)


def cell_value(e: Column) -> Column:
    """A JSON number's value, or a string holding a finite decimal number; else NULL."""
    kind = F.schema_of_variant(e)
    num = finite_or_null(F.try_variant_get(e, "$", "double"))
    text = parse_decimal_text(F.trim(F.try_variant_get(e, "$", "string")))
    return (F.when(kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL"), num)
            .when(kind == "STRING", text))


def split_cells(parsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per accepted document, data row and column: (key, row_no, col_no, col_name, value).

    A short data row gives NULL for its missing cells; surplus elements are
    ignored.
    """
    ok = parsed.filter(F.col("reason").isNull())
    cols = F.variant_get(F.col("_v"), "$.columns", "array<string>")
    data = F.variant_get(F.col("_v"), "$.data", "array<array<variant>>")
    rows = ok.select(key, cols.alias("_cols"), F.posexplode(data).alias("row_no", "_row"))
    cells = rows.select(key, "row_no", "_row", F.posexplode("_cols").alias("col_no", "col_name"))
    return cells.select(key, F.col("row_no").cast("bigint"), F.col("col_no").cast("int"), "col_name",
                        cell_value(F.get(F.col("_row"), F.col("col_no"))).alias("value"))
