"""Source and sink round trips on files written by the test."""

import glob
import os
import re
from functools import reduce

from pyspark.sql import DataFrame

from parcelflow.sources.tables import read_region_list, read_region_slice, stage_table, union_batches, with_file_order


def test_region_list_csv_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "zipcode_clean.csv"
    # A made-up request list with the usual spreadsheet damage.
    path.write_text("zipcode,desk\n02134,a\n2134,b\n 33101 ,c\nZIP?,d\n,e\n")
    regions = sorted(r.region for r in read_region_list(spark, str(path)).collect())
    assert regions == ["02134", "33101"]


def test_stage_and_read_back_keeps_order(spark, sf001, tmp_path):
    df = with_file_order(spark.read.parquet(f"{sf001}/trans_main.parquet"))
    stage_table(df, str(tmp_path / "tm"), max_records_per_file=100)
    assert len([f for f in os.listdir(tmp_path / "tm") if f.endswith(".parquet")]) > 1
    back = with_file_order(spark.read.parquet(str(tmp_path / "tm")))
    assert back.exceptAll(df).count() == 0


def test_multi_file_order_follows_file_names(spark, sf001, tmp_path):
    # The table may have several files, which Spark alone reads by size.
    path = f"{sf001}/asmt_pool.parquet"
    files = glob.glob(f"{path}/*.parquet") or [path]
    files.sort(key=lambda f: [int(n) for n in re.findall("[0-9]+", os.path.basename(f))])
    df = reduce(DataFrame.union, [spark.read.parquet(f) for f in files])
    df.coalesce(1).write.option("maxRecordsPerFile", 40).parquet(str(tmp_path / "pool"))
    a = with_file_order(spark.read.parquet(f"{sf001}/asmt_pool.parquet")).orderBy("_ord").drop("_ord").collect()
    b = with_file_order(spark.read.parquet(str(tmp_path / "pool"))).orderBy("_ord").drop("_ord").collect()
    assert a == b


def test_order_of_files_with_two_numbers(spark, tmp_path):
    (tmp_path / "t").mkdir()
    names = ["part-000-0", "part-000-1", "part-000-10", "part-001-0"]
    for i, name in enumerate(names):
        spark.range(5 * i, 5 * i + 5, 1, 1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*.parquet")).rename(tmp_path / f"t/{name}.parquet")
    rows = with_file_order(spark.read.parquet(str(tmp_path / "t"))).orderBy("_ord").collect()
    assert [r.id for r in rows] == list(range(20)) and len({r._ord for r in rows}) == 20


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k long")
    c = spark.createDataFrame([(3,)], "k long")
    rows = sorted(tuple(r) for r in union_batches([a, b, c, a]).collect())
    assert rows == [(1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_read_region_slice_prunes(spark, sf001, tmp_path):
    from parcelflow import schema as S
    from parcelflow.plans.common import load
    from parcelflow.plans.slicing import slice_by_region_to
    t = load(spark, sf001, *S.STAGED_TABLES)
    regions = spark.createDataFrame([("04493",), ("38312",)], "region string")
    slice_by_region_to(spark, t, regions, str(tmp_path / "s"))
    one = read_region_slice(spark, str(tmp_path / "s"), "asmt_main", ["04493"])
    assert {r.region for r in one.select("region").distinct().collect()} <= {"04493"}
    assert one.count() == t["asmt_main"].where("PropertyZip = '04493'").count()
