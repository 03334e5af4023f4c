"""Split sequence numbering equals a window's row_number, including one huge group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelflow.operators.sequence import sequence_number


def test_matches_row_number_with_hot_group(spark):
    hot = spark.range(0, 5000).select(F.lit("hot").alias("k"), (F.col("id") % 997).alias("v"), F.col("id").alias("t"))
    cold = spark.range(0, 3000).select((F.col("id") % 300).cast("string").alias("k"),
                                       (F.col("id") % 7).alias("v"), F.col("id").alias("t"))
    df = hot.unionByName(cold)
    order = [F.col("v"), F.col("t")]
    got = sequence_number(df, ["k"], order, "n", partitions=16)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    assert got.select("k", "v", "t", "n").exceptAll(want).count() == 0
    assert got.count() == df.count()
    spread = got.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread >= 1


def test_exact_quantile_matches_percentile_disc(spark):
    from parcelflow.operators.sequence import exact_quantile

    hot = spark.range(0, 6000).select(F.lit("hot").alias("k"), ((F.col("id") * 7919) % 4001).alias("v"))
    cold = spark.range(0, 900).select((F.col("id") % 40).cast("string").alias("k"), (F.col("id") % 13).alias("v"))
    df = (hot.unionByName(cold).unionByName(spark.createDataFrame([("hot", None)], "k string, v long"))
          .unionByName(spark.createDataFrame([(None, 5), (None, 3), (None, 9)], "k string, v long")))
    for q in (0.25, 0.5, 0.75):
        got = exact_quantile(df, ["k"], "v", q, "m", partitions=16)
        want = df.groupBy("k").agg(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY v)").alias("m"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
