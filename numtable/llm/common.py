"""Helpers shared by the text operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.session import read_table

__all__ = ["body", "read_table", "slices", "store", "words_in"]

#: Spark's setting for removing shuffle files as soon as a query has run.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A word: a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def body(text: str = "text") -> Column:
    """The whole text, with NULL read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def words_in(text: Column) -> Column:
    """Number of words in a text that is not NULL."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, and later steps see
    the same rows however often they run.  The folder is the session's
    checkpoint folder; sessions that name none get one below the warehouse.
    The shuffle files behind the table go once it is written.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("error").option("compression", compression)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that memory stays bounded.

    Memory that a batch no longer needs goes back to the system, as workers live on.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)
        del batch
        pa.default_memory_pool().release_unused()
