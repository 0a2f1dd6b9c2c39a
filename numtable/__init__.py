"""numtable: numeric analytics on Spark DataFrames.

Ordered series work, descriptive statistics, feature engineering, simple
model fitting and scoring, ingest of delimited and JSON exports, and linear
algebra on matrices stored as tables.  Every operator is a function from
DataFrames (or Columns) to DataFrames (or Columns); the heavy lifting is
done by Spark's own operators.
"""

__version__ = "0.1.0"
