"""Every job that states its result in SQL must agree with DuckDB.

A job ``name`` in a module of ``numtable.plans`` is paired with the constant
``NAME_SQL`` of the same module.  The job runs on Spark over the sf0.01
tables and the statement on DuckDB over the same files.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import numtable.plans
from oracle import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(numtable.plans.__path__):
        mod = importlib.import_module(f"numtable.plans.{info.name}")
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def mid_con(mid_dir):
    con = duck(mid_dir)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, mid_dir, mid_con, job, sql):
    assert_same(job(spark, mid_dir), mid_con, sql)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    con = duck(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_con, job, sql):
    assert_same(job(spark, odd_dir), odd_con, sql)
