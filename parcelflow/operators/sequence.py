"""Numbering rows 1..n within groups when a single group may be huge.

A window function gathers each group into one task.  Here rows are instead
range-partitioned on ``(keys, order)`` and sorted, so a hot group is cut into
contiguous runs across many tasks; each row gets its position in its task
(``monotonically_increasing_id`` is consecutive in sorted order within a partition),
and each run's starting offset is the number of rows of the same group in earlier
partitions.  That offset table has one row per partition and group, so a group split
over ``p`` tasks contributes ``p`` rows, and the prefix sum over them is small.
Keys must be non-null (use an is-null flag and a coalesced value for nullable keys).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import checkpoint_root

LONG_GROUP = 1_000_000  # rows that a window function may gather in one task


def sequence_number(df: DataFrame, keys, order, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: 1-based position of each row within its ``keys`` group by ``order``."""
    keys = list(keys)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(k) for k in keys] + list(order)
    # Materialised once, so the run table and the rows see the same positions.
    checkpoint_root(df.sparkSession)
    placed = (df.repartitionByRange(parts, *sort_keys).sortWithinPartitions(*sort_keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    runs = placed.groupBy("_pid", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_len"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_len").over(before), F.lit(0)))
    numbered = placed.join(runs.select("_pid", *keys, "_first", "_offset"), ["_pid", *keys])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_pos", "_first", "_offset")


def long_groups(df: DataFrame, key: str) -> DataFrame | None:
    """The values of ``key`` that over ``LONG_GROUP`` rows share, None if there are none.

    Only one value in so many rows can be among them, so they are few enough to broadcast.
    """
    found = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > LONG_GROUP).select(key))
    rows = found.collect()
    return df.sparkSession.createDataFrame(rows, found.schema) if rows else None


def _each(df: DataFrame, long: DataFrame | None, usual: Callable, split: Callable) -> DataFrame:
    """``usual`` applied to all groups but ``long`` ones, which go through ``split``."""
    if long is None:
        return usual(df)
    long = F.broadcast(long)
    rest, some = df.join(long, long.columns, "left_anti"), df.join(long, long.columns, "left_semi")
    return usual(rest.select(*df.columns)).unionByName(split(some.select(*df.columns)))


def row_numbers(df: DataFrame, keys, order: list[Column], name: str, long: DataFrame | None = None) -> DataFrame:
    """``df`` with each row's position in its group; ``long`` groups are numbered across tasks."""
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    return _each(df, long, lambda rows: rows.withColumn(name, number), lambda rows: sequence_number(rows, keys, order, name))


def neighbours(df: DataFrame, keys, order: list[Column], columns: list[str], step: int, name: str,
               long: DataFrame | None = None) -> DataFrame:
    """``df`` with ``name``: the ``columns`` of the row ``step`` places on in its group, or null.

    ``order`` must tell all rows of a group apart.  Rows of ``long`` groups find each other by
    their numbers, so no task holds such a group.
    """
    there = F.lead(F.struct(*columns), step).over(Window.partitionBy(*keys).orderBy(*order))

    def split(rows: DataFrame) -> DataFrame:
        placed = sequence_number(rows, keys, order, "_at")
        others = placed.select(*keys, (F.col("_at") - step).alias("_at"), F.struct(*columns).alias(name))
        return placed.join(others, [*keys, "_at"], "left").drop("_at")

    return _each(df, long, lambda rows: rows.withColumn(name, there), split)


def exact_quantile(df: DataFrame, keys, value: str, q: float, name: str, partitions: int | None = None) -> DataFrame:
    """Per ``keys`` group, the ceil(q * n)-th smallest ``value`` (nulls ignored), exactly.

    Rows are first counted per ``(keys, value)``; those counts are range-partitioned on
    ``(keys, value)``, so a group with very many distinct values is split across tasks,
    and each task's running count starts from the counts of the same group in earlier
    partitions (one row per partition and group).  The answer is the first value whose
    running count reaches the target rank.  The keys travel as one struct, so a null key
    is a group of its own.
    """
    keys = list(keys)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("_key"), value)
              .agg(F.count(F.lit(1)).alias("_w")))
    checkpoint_root(df.sparkSession)
    placed = (counts.repartitionByRange(parts, F.col("_key"), F.col(value))
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    per_part = placed.groupBy("_pid", "_key").agg(F.sum("_w").alias("_s"))
    before = Window.partitionBy("_key").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_offset", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    totals = per_part.groupBy("_key").agg(F.sum("_s").alias("_n"))
    running = Window.partitionBy("_pid", "_key").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = (placed.join(per_part.select("_pid", "_key", "_offset"), ["_pid", "_key"])
           .withColumn("_cum", F.col("_offset") + F.sum("_w").over(running))
           .join(totals, "_key")
           .where(F.col("_cum") >= F.ceil(F.col("_n") * q)))
    return cum.groupBy("_key").agg(F.min(value).alias(name)).select("_key.*", name)


def join_on_keys(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join on ``keys`` where a null key equals a null key."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond)
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in keys])
