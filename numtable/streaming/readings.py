"""Reading streams: exactly-once ingest, and aggregates that do not depend on the order of delivery.

* ``deduplicate_to_table`` drops redelivered copies with streaming state and
  appends to a parquet table through Spark's file sink, whose commit log
  makes the output exactly-once across stops and restarts.
* ``add_partials`` reduces every micro-batch to partial counts, sums and
  extremes and stores them.  Partials merge in any order, so reading them back
  gives the same figures whatever came first, nothing is ever too late, and no
  aggregate is kept in streaming state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from numtable.functions import nan_to_null
from numtable.session import complete_writes, matching_paths

HOUR = 3600


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``{base}/{name}.parquet`` (a file or a folder of parts) read as a stream."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if matching_paths(spark, f"{path}/*"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def deduplicate_to_table(stream: DataFrame, keys: Sequence[str], target: str, checkpoint: str,
                         available_now: bool = True, redelivery_window: str | None = None,
                         event_time: str = "arrival_ts") -> StreamingQuery:
    """Append each key once to the parquet table ``target``.

    By default streaming deduplication keeps every key seen so far in the
    state store (checkpointed with the stream's progress); at large scale
    configure the RocksDB state store provider so this state lives on disk.
    With ``redelivery_window`` (for example ``"7 days"``) only keys within
    that span of the newest ``event_time`` are kept, which bounds the state;
    it is exact when every copy of a row arrives within the window of the
    first and rows are no later than the window in stream order.
    """
    if redelivery_window:
        out = stream.withWatermark(event_time, redelivery_window).dropDuplicatesWithinWatermark(list(keys))
    else:
        out = stream.dropDuplicates(list(keys))
    w = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(w.option("path", target), available_now)


def add_partials(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], partials: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Store ``reduce(batch)`` of every micro-batch in ``partials/batch_id=N/attempt=...``.

    A micro-batch replayed after a failure writes the same rows to a new
    attempt folder; ``read_partials`` takes one complete attempt per batch,
    so no batch counts twice and nothing is deleted.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("error").parquet(f"{partials}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(w, available_now)


def read_partials(spark: SparkSession, partials: str) -> DataFrame:
    """The stored partial rows of all micro-batches, each batch once."""
    attempts = complete_writes(spark, f"{partials}/batch_id=*/attempt=*")
    return spark.read.parquet(*{a.rsplit("/", 1)[0]: a for a in attempts}.values())


def hourly_partials(readings: DataFrame, lateness_seconds: int = 2 * HOUR) -> DataFrame:
    """Per series and whole UTC hour of obs_ts: counted readings, and count, sum and maximum of the present a.

    A reading counts only when it arrived at most ``lateness_seconds`` after
    its hour closed.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("obs_ts") / HOUR) * HOUR)
    deadline = start + F.expr(f"INTERVAL {HOUR + lateness_seconds} SECONDS")
    counted = readings.withColumn("a", nan_to_null("a")).filter(F.col("arrival_ts") <= deadline)
    return counted.groupBy("series_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count("a").alias("n_a"), F.sum("a").alias("sum_a"), F.max("a").alias("max_a"))


def hourly_means(partials: DataFrame) -> DataFrame:
    """One row per series and hour from all partials of ``hourly_partials``."""
    whole = partials.groupBy("series_id", "window_start").agg(
        F.sum("n").alias("n"), F.sum("n_a").alias("n_a"), F.sum("sum_a").alias("sum_a"), F.max("max_a").alias("max_a"))
    return whole.select("series_id", "window_start", "n", "n_a",
                        F.when(F.col("n_a") > 0, F.col("sum_a") / F.col("n_a")).alias("mean_a"), "max_a")


def series_partials(readings: DataFrame) -> DataFrame:
    """Per series: number of readings, sum of the present a, and the latest reading."""
    latest = F.max_by(F.struct("obs_ts", "a", "reading_id"), F.struct("obs_ts", "reading_id"))
    return readings.withColumn("a", nan_to_null("a")).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("a"), F.lit(0.0)).alias("sum_a"), latest.alias("latest"))


def series_state(partials: DataFrame) -> DataFrame:
    """Per series: readings so far, sum of present a, and the latest reading's time and a."""
    latest = F.max_by("latest", F.struct("latest.obs_ts", "latest.reading_id"))
    whole = partials.groupBy("series_id").agg(F.sum("n").alias("n"), F.sum("sum_a").alias("sum_a"), latest.alias("latest"))
    return whole.select("series_id", "n", "sum_a", F.col("latest.obs_ts").alias("last_obs_ts"), F.col("latest.a").alias("last_a"))


def error_partials(predictions: DataFrame) -> DataFrame:
    """Per model run and UTC date of scoring: cases with and without both values, and sums of their errors."""
    error = nan_to_null("predicted") - nan_to_null("actual")
    return predictions.select("run_id", F.to_date("scored_ts").alias("day"), error.alias("e")).groupBy("run_id", "day").agg(
        F.count("e").alias("n"), F.count_if(F.col("e").isNull()).alias("n_missing"), F.sum("e").alias("sum_e"),
        F.sum(F.abs("e")).alias("sum_abs"), F.sum(F.col("e") * F.col("e")).alias("sum_sq"))


def daily_errors(partials: DataFrame) -> DataFrame:
    """Mean error, mean absolute error and root mean squared error per run and day; NULL without complete cases."""
    whole = partials.groupBy("run_id", "day").agg(*[F.sum(c).alias(c) for c in ("n", "n_missing", "sum_e", "sum_abs", "sum_sq")])
    n = F.when(F.col("n") > 0, F.col("n"))
    return whole.select("run_id", "day", "n", "n_missing", (F.col("sum_e") / n).alias("mean_error"),
                        (F.col("sum_abs") / n).alias("mae"), F.sqrt(F.col("sum_sq") / n).alias("rmse"))
