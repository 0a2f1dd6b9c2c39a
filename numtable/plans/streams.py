"""Streaming jobs over the readings table, run to the end of the available input.

Each job keeps its progress and state in a checkpoint folder; running it
again, or after a stop at any point, continues from the saved progress and
gives the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numtable.session import run_dir
from numtable.streaming import readings as rs

READINGS = "(select * from readings qualify row_number() over (partition by reading_id) = 1)"


def ingest_readings(spark: SparkSession, base: str, out: str,
                    max_files_per_trigger: int | None = None, redelivery_window: str | None = None) -> str:
    """Stream the readings table into ``{out}/table``, each reading once; returns the table path."""
    stream = rs.table_stream(spark, base, "readings", max_files_per_trigger)
    rs.deduplicate_to_table(stream, ["reading_id"], f"{out}/table", f"{out}/_checkpoints/ingest",
                            redelivery_window=redelivery_window).awaitTermination()
    return f"{out}/table"


def readings_stream_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The readings stream appended to a table that holds each reading once."""
    out = out_dir or run_dir(spark, "readings_stream_ingest")
    return spark.read.parquet(ingest_readings(spark, base, out))


READINGS_STREAM_INGEST_SQL = f"select * from {READINGS}"


def _merged(spark: SparkSession, stream: DataFrame, out: str, reduce) -> DataFrame:
    """Partials of all of the stream's rows so far."""
    rs.add_partials(stream, reduce, f"{out}/partials", f"{out}/_checkpoints/partials").awaitTermination()
    return rs.read_partials(spark, f"{out}/partials")


def _ingested(spark: SparkSession, base: str, out: str) -> DataFrame:
    table = ingest_readings(spark, base, out)
    return spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)


def streaming_window_means(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Hourly per-series means from the reading stream, without readings too late for their window.

    Windows are put together from partial sums when they are read, so each
    comes out once, with all deliveries so far, in whatever order they came.
    """
    out = out_dir or run_dir(spark, "streaming_window_means")
    return rs.hourly_means(_merged(spark, _ingested(spark, base, out), out, rs.hourly_partials))


STREAMING_WINDOW_MEANS_SQL = f"""
with r as (select *, to_timestamp(floor(epoch(obs_ts) / 3600) * 3600) ws,
             case when isnan(a) then null else a end av from {READINGS})
select series_id, ws window_start, count(*) n, count(av) n_a, avg(av) mean_a, max(av) max_a
from r where arrival_ts <= ws + interval 3 hour group by series_id, ws
"""


def streaming_series_state(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-series running state kept from the reading stream: count, sum and latest reading."""
    out = out_dir or run_dir(spark, "streaming_series_state")
    return rs.series_state(_merged(spark, _ingested(spark, base, out), out, rs.series_partials))


STREAMING_SERIES_STATE_SQL = f"""
with r as (select *, case when isnan(a) then null else a end av from {READINGS})
select series_id, count(*) n, coalesce(sum(av), 0) sum_a, max(obs_ts) last_obs_ts,
  arg_max({{'v': av}}, (obs_ts, reading_id)).v last_a
from r group by series_id
"""


def streaming_model_errors(spark: SparkSession, base: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily prediction error of every model run, kept up while scored cases stream in; each case counts once."""
    out = out_dir or run_dir(spark, "streaming_model_errors")
    cases = rs.table_stream(spark, base, "predictions", max_files_per_trigger)
    cases = cases.select("pred_id", "run_id", "scored_ts", "actual", "predicted").dropDuplicates(["pred_id"])
    return rs.daily_errors(_merged(spark, cases, out, rs.error_partials))


STREAMING_MODEL_ERRORS_SQL = """
with p as (select distinct on (pred_id) *, case when isnan(actual) or isnan(predicted) then null else predicted - actual end e from predictions)
select run_id, scored_ts::date "day", count(e) n, count(*) - count(e) n_missing, avg(e) mean_error, avg(abs(e)) mae, sqrt(avg(e * e)) rmse
from p group by all
"""
