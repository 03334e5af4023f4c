"""Reruns are idempotent: deed upserts, region slices and exports."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from parcelflow import schema as S
from parcelflow.plans import loads
from parcelflow.plans.common import load
from parcelflow.plans.loads import DeedTable, load_batches
from parcelflow.plans.slicing import build_from_slices, parcel_sales_from_slices, slice_by_region_to
from tests.frames import golden


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_independent_of_batching_and_idempotent(spark, sf001, tmp_path):
    tm = load(spark, sf001, "trans_main")["trans_main"]
    one = DeedTable(spark, str(tmp_path / "one"))
    one.merge(tm)
    monthly = DeedTable(spark, str(tmp_path / "monthly"))
    for ids in load_batches(tm, 1)[:6]:
        monthly.merge(tm.where(F.col("LoadID").isin(ids)))
    monthly.merge(tm)
    v = monthly.version()
    monthly.merge(tm.where(F.col("LoadID") == 201501))
    assert monthly.version() == v
    assert _same(one.current().select(*S.TRANS_MAIN_ALL_COLUMNS), monthly.current().select(*S.TRANS_MAIN_ALL_COLUMNS))


def test_split_load_and_stopped_run_lose_nothing(spark, sf001, tmp_path, monkeypatch):
    tm = load(spark, sf001, "trans_main")["trans_main"]
    first, second = (tm.where(F.col("LoadID") == lid) for lid in load_batches(tm, 2)[0])
    table = DeedTable(spark, str(tmp_path / "deeds"))
    table.merge(first.where("TransId % 2 = 0"))
    with monkeypatch.context() as stopped:  # the load is written, its log entry is not
        stopped.setattr(loads, "_commit", lambda *_: None)
        table.merge(first.where("TransId % 2 = 1"))
    table.merge(first.where("TransId % 2 = 1").unionByName(second))
    table.merge(first.where("TransId % 2 = 0"))
    whole = DeedTable(spark, str(tmp_path / "whole"))
    whole.merge(first.unionByName(second))
    assert table.version() == 2
    assert _same(table.current(), whole.current())
    assert table.current().count() == first.unionByName(second).select("TransId").distinct().count()


def test_merges_cost_what_their_load_holds(spark, sf001, tmp_path):
    tm = load(spark, sf001, "trans_main")["trans_main"]
    table = DeedTable(spark, str(tmp_path / "deeds"))
    for ids in load_batches(tm, 1)[:10]:
        table.merge(tm.where(F.col("LoadID").isin(ids)))
    rewritten = [spark.read.parquet(p).count() for p in glob.glob(f"{table.path}/snapshots/*")]
    appended = [spark.read.parquet(p).count() for p in glob.glob(f"{table.path}/loads/*")]
    assert len(appended) == 10 and 1 <= len(rewritten) < 5 and sum(rewritten) <= 2 * sum(appended)
    delivered = tm.where(F.col("LoadID").isin([i for ids in load_batches(tm, 1)[:10] for i in ids]))
    assert sum(appended) == delivered.count()
    assert table.current().count() == delivered.select("TransId").distinct().count()


def test_slices_keep_leading_zeros(spark, sf001, tmp_path):
    out = str(tmp_path / "z")
    t = load(spark, sf001, *S.STAGED_TABLES)
    regions = spark.createDataFrame([("04493",)], "region string")
    slice_by_region_to(spark, t, regions, out)
    assert os.path.isdir(f"{out}/asmt_main/region=04493")


def test_a_region_is_built_from_its_own_slices(spark, tmp_path):
    """Rows arrive in another order than the source had, and one region is empty."""
    tables, _ = golden(spark)
    regions = spark.createDataFrame([("33101",), ("02134",), ("00000",)], "region string")
    slice_by_region_to(spark, tables, regions, str(tmp_path / "all"))
    slice_by_region_to(spark, {n: df.orderBy(F.desc("_ord")) for n, df in tables.items()}, regions.where("region = '33101'"), str(tmp_path / "one"))
    whole = build_from_slices(spark, str(tmp_path / "all"))
    one = build_from_slices(spark, str(tmp_path / "one"))
    assert one.count() == 6 and _same(one, whole.where("region = '33101'"))
    assert _same(one, build_from_slices(spark, str(tmp_path / "all"), ["33101"]))
    assert build_from_slices(spark, str(tmp_path / "all"), ["00000"]).count() == 0
