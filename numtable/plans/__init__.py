"""Jobs over the engine's own tables, one function per job.

Each job takes ``(spark, base)`` where ``base`` is the folder that holds the
input tables as ``{base}/{name}.parquet`` and returns a DataFrame.  Where a
job's result can be stated in SQL, the statement sits beside the job as a
constant ending in ``_SQL``; it runs on DuckDB with the tables registered as
views under their names and is used by the tests.
"""
