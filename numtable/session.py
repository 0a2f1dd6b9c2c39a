"""Session-level helpers: reading named tables and choosing shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor and the driver can reach.

    This is the session's checkpoint folder (``spark.checkpoint.dir``).  When
    the session names none, a folder below the SQL warehouse is chosen and
    registered as the checkpoint folder, so that later ``checkpoint()`` calls
    use it too.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = f"{warehouse.rstrip('/')}/_numtable_shared"
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in any file system that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def complete_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write has ended."""
    return [f.rsplit("/", 1)[0] for f in matching_paths(spark, f"{pattern}/_SUCCESS")]
