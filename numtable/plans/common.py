"""Loading the engine's tables with their documented duplicates removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from numtable.session import read_table

# Key whose equal values mark whole-row copies in each table.
COPY_KEYS = {
    "readings": ["reading_id"],
    "observations": ["obs_id"],
    "json_docs": ["doc_id"],
    "mat_cells": ["matrix_id", "i", "j"],
    "mat_rows": ["matrix_id", "i"],
}


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The raw table."""
    return read_table(spark, base, name)


def distinct(spark: SparkSession, base: str, name: str, cols: list[str] | None = None,
             where: Column | None = None) -> DataFrame:
    """The table with repeated rows counted once.

    Copies share their key, so deduplicating on the key alone is exact and
    shuffles only the key.  ``cols`` prunes the columns first.  ``where``
    filters rows before the deduplicating shuffle: copies are whole-row
    copies, so a row filter keeps or drops all copies alike, and the filter
    reaches the Parquet scan.
    """
    df = read_table(spark, base, name)
    if where is not None:
        df = df.filter(where)
    if cols is not None:
        df = df.select(*cols)
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()
