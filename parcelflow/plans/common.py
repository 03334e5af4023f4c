"""Helpers shared by the jobs: loading tables and the reference SQL files kept beside
the jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from parcelflow.sources.tables import read_table

_HERE = os.path.dirname(__file__)


def load(spark: SparkSession, data_dir: str, *names: str) -> dict:
    """Staged tables ``names`` below ``data_dir``, each with its ``_ord`` column."""
    return {n: read_table(spark, data_dir, n) for n in names}


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, over tables named as staged."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def run_concurrently(tasks) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Spark schedules jobs submitted from several driver threads side by side, so small
    writes that each leave most cores idle overlap instead of queueing.  Returns the
    results in order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
