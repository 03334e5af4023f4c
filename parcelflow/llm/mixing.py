"""Mix sources to target weights: how often each document goes into a training mix.

Every document gets a hash-random key.  Keys are cut into fixed ranges, so that a source of
any size is summed and ordered in many small parts: range totals give each source's running
total, and only the one range in which a source's budget ends is ordered row by row.  A
source whose budget exceeds its size repeats whole epochs before that cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 14  # a source is cut into 2**14 ranges of keys
MAX_EPOCHS = 3


def _key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def _range(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - RANGE_BITS)


def source_budgets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size``.

    The sources in order of code points, null last, take the weights in turn and share the
    total size by them.  No target exceeds ``max_epochs`` times its source; what is left over
    is shared again by weight.  In order of room per weight the sources at their limit come
    first, which settles all shares in one pass over the (few) sources.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_epochs)
    by_room = Window.orderBy("room")
    shares = (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("room", limit / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("limits", F.sum("limit").over(by_room))
              .withColumn("rest", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_room))
              .withColumn("full", F.col("limits") + F.col("room") * F.col("rest") <= F.col("total")))
    everywhere = Window.partitionBy()
    level = ((F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everywhere))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everywhere))
    return (shares.withColumn("level", level)
            .select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.least("limit", F.col("level") * F.col("weight"))).alias("target")))


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with each row's key and range, and "part", which tells a null source from all
    others and so can be joined by."""
    return (docs.withColumn("part", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("key", _key(seed)).withColumn("range", _range(F.col("key"))))


def _copies() -> Column:
    taken = F.expr("range < cut_range OR (range = cut_range AND key <= cut_key)")
    return (F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("int")).cast("int")


def _sizes_and_cuts(docs: DataFrame, weights: tuple[int, ...], seed: int) -> tuple[DataFrame, DataFrame]:
    """Every row's size, and one row a source: its target, whole epochs and last key taken."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "mix")
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
                ).write.mode("errorifexists").parquet(f"{path}/sizes")
    sized = _placed(spark.read.parquet(f"{path}/sizes"), seed)
    ranges = sized.groupBy("part", "source", "range").agg(F.sum("size").alias("size"))
    budgets = source_budgets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = (budgets.withColumn("part", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
               .withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = F.sum("size").over(Window.partitionBy("part").orderBy("range")) - F.col("size")
    cut = (ranges.drop("source").withColumn("start", running).join(budgets, "part")
           .where("start < rest AND start + size >= rest").select("part", "range", "start", "rest"))
    near = (sized.select("part", "range", "key", "size").join(cut, ["part", "range"])
            .groupBy("part", "range", "start", "rest", "key").agg(F.sum("size").alias("size")))
    before = F.sum("size").over(Window.partitionBy("part").orderBy("key")) - F.col("size")
    last = (near.withColumn("middle", F.col("start") + before + F.col("size") / 2)
            .groupBy("part", F.col("range").alias("cut_range"))
            .agg(F.max(F.when(F.col("middle") < F.col("rest"), F.col("key"))).alias("cut_key")))
    cuts = budgets.join(last, "part", "left").select("part", "source_size", "target", "epochs", "cut_range", "cut_key")
    cuts.write.mode("errorifexists").parquet(f"{path}/cuts")
    return sized, spark.read.parquet(f"{path}/cuts")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the text's number of words (null: 0) and ``copies`` how often the mix takes
    the document, from 0 to 3 times.  A source's taken words miss its target by at most half
    the size of the document at the cut.  Rows that share a doc_id are taken together; the
    same input and seed give the same mix.  Other columns are ignored; a null source is a
    source of its own.
    """
    sized, cuts = _sizes_and_cuts(docs, weights, seed)
    return sized.join(cuts, "part").select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_plan` takes it.

    The plan comes down to one row a source, so texts are not shuffled for it.
    """
    cuts = _sizes_and_cuts(docs, weights, seed)[1]
    keyed = _placed(docs.select("doc_id", "source", F.struct(*docs.columns).alias("row")), seed)
    return (keyed.join(cuts, "part").where(_copies() > 0)
            .select("row", F.explode(F.sequence(F.lit(1), _copies())).alias("copy")).select("row.*"))
