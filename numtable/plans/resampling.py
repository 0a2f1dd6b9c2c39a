"""Seeded sampling, bootstrap and split jobs over observations and readings.

None of these has a fixed answer row by row; each is repeatable by seed,
keeps exact sizes and is checked by its statistical properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.functions import nan_to_null
from numtable.operators import sampling
from numtable.plans.common import distinct

OBS = "(select distinct * from observations)"


def _targets(spark: SparkSession, base: str) -> DataFrame:
    return distinct(spark, base, "observations", ["obs_id", "target"]).filter(
        F.col("target").isNotNull())


def sample_with_replacement(spark: SparkSession, base: str) -> DataFrame:
    """Exactly 1,000 observations drawn uniformly with replacement, seed 0."""
    o = distinct(spark, base, "observations", ["obs_id", "target"])
    return sampling.sample_with_replacement(o, 1000, 0, ["obs_id"]).select("draw", "obs_id", "target")


def bootstrap_means(spark: SparkSession, base: str) -> DataFrame:
    """Means of 200 full-size resamples of the observation target, seed 0."""
    return sampling.bootstrap_means(_targets(spark, base), "target", 200, 0, ["obs_id"])


def bootstrap_confidence_interval(spark: SparkSession, base: str) -> DataFrame:
    """Percentile-bootstrap 95% interval of the mean target from 1,000 resamples, seed 0."""
    return sampling.percentile_interval(_targets(spark, base), "target", 1000, 0, ["obs_id"])


def bootstrap_poisson_means(spark: SparkSession, base: str) -> DataFrame:
    """Per series, 100 Poisson-weighted bootstrap means of a, seed 0."""
    r = distinct(spark, base, "readings", ["reading_id", "series_id", "a"])
    r = r.select("reading_id", "series_id", nan_to_null("a").alias("a")).filter(
        F.col("a").isNotNull())
    out = sampling.poisson_bootstrap_means(r, "a", "reading_id", 100, 0, by=["series_id"])
    return out.select("series_id", F.col("replicate").cast("int"), "mean")


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Observations shuffled with seed 0; the last fifth of that order is the test set."""
    o = distinct(spark, base, "observations", ["obs_id"])
    return sampling.train_test_split(o, "obs_id", 0.2, 0).select("obs_id", "split")


def k_fold_split(spark: SparkSession, base: str) -> DataFrame:
    """Training rows of fold 2 of five contiguous folds in obs_id order."""
    o = distinct(spark, base, "observations", ["obs_id"])
    return sampling.k_fold_train(o, ["obs_id"], 5, 2).select("obs_id", "pos", "fold")


K_FOLD_SPLIT_SQL = f"""
with o as (select obs_id, row_number() over (order by obs_id) - 1 pos from {OBS}),
n as (select count(*) n from o)
select obs_id, pos, (case when n // 5 = 0 then 4 else least(pos // (n // 5), 4) end)::integer fold
from o, n where (case when n // 5 = 0 then 4 else least(pos // (n // 5), 4) end) <> 2
"""
