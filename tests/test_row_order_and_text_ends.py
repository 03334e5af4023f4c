import os

from pyspark.sql import functions as F

from parcelflow.operators.market import price_outliers_by_zip
from parcelflow.sources.tables import with_file_order


def test_order_follows_file_numbers(spark, tmp_path):
    names = ["part-00002-x-c001.snappy.parquet", "part-99999-x-c000.snappy.parquet", "part-100000-x-c000.snappy.parquet",
             "part-00002-x-c000.snappy.parquet"]
    for value, name in enumerate(names):
        own = tmp_path / f"own{value}"
        spark.createDataFrame([(10 * value,), (10 * value + 1,)], "v int").coalesce(1).write.parquet(str(own))
        (tmp_path / "table").mkdir(exist_ok=True)
        file = next(f for f in os.listdir(own) if f.endswith(".parquet"))
        os.link(own / file, tmp_path / "table" / name)
    rows = with_file_order(spark.read.parquet(str(tmp_path / "table"))).orderBy("_ord").collect()
    assert [r.v for r in rows] == [30, 31, 0, 1, 10, 11, 20, 21]


def test_a_tenth_of_the_median_is_no_outlier(spark):
    rows = [(i, i, "1", p) for i, p in enumerate(["0.11", "1.10", "1.10", "11.00", "0.10", "11.01"])]
    sales = spark.createDataFrame(rows, "ImportParcelID long, TransId long, region string, price string")
    got = price_outliers_by_zip(sales.withColumn("price", F.col("price").cast("decimal(18,2)")))
    assert {r.TransId for r in got.collect()} == {4, 5}
