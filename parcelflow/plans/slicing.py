"""Cutting the staged tables to regions, with a manifest so reruns compute only what is
missing.

All regions are sliced in one pass: anchors are filtered against the broadcast region
list, keys carried to children by one equi-join each, and every table written once,
partitioned by region, rows in source order (``_ord``).  After the data commits, the finished ``(table, region)`` pairs
(empty ones included) are appended to the manifest; a rerun anti-joins the requested
regions against it, so an interrupted run resumes where it stopped and a complete rerun
writes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelflow import schema as S
from parcelflow.operators import parcel_sales as P
from parcelflow.operators.regions import cascade, region_keys, requested_regions, select_regions
from parcelflow.plans.common import load, run_concurrently
from parcelflow.session import fresh_dir, stored
from parcelflow.sources.sinks import write_regions
from parcelflow.sources.tables import ORD, read_or_empty, read_region_slice

MANIFEST = "_manifest"


def slice_tables(tables: dict, regions: DataFrame, work_dir: str, fan_out: bool = False) -> dict:
    """Lazy slices of the seven staged tables for ``regions``, each with ``region``.

    The keys that lead to the child tables are written below ``work_dir`` first, so each anchor
    is filtered once, not once for every child.
    """
    anchors = {name: select_regions(tables[name], regions) for name in S.ANCHOR_KEYS}
    keys = dict(zip(anchors, run_concurrently(
        (lambda n=n, df=df: stored(region_keys(df, S.ANCHOR_KEYS[n], fan_out), f"{work_dir}/{n}")) for n, df in anchors.items())))
    children = {name: cascade(tables[name], keys[S.ANCHOR_OF[name]], key) for name, key in S.CHILD_KEYS.items()}
    return {name: (anchors | children)[name] for name in S.STAGED_TABLES}


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/{MANIFEST}", "table_name string, region string, run_id string")


def finished_regions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Regions whose seven slices are all recorded in the manifest."""
    m = read_manifest(spark, out_dir)
    return (m.groupBy("region").agg(F.count_distinct("table_name").alias("_t"))
            .where(F.col("_t") == len(S.STAGED_TABLES)).select("region"))


def slice_by_region_to(spark: SparkSession, tables: dict, regions: DataFrame, out_dir: str,
                       resume: bool = True, fan_out: bool = False) -> str:
    """Write the slices of the requested regions below ``out_dir``; returns the run id.

    With ``resume`` regions already finished according to the manifest are skipped; when
    none is left, nothing is written.
    The region list is materialised first (it is small: distinct ZIP codes), so the
    manifest records exactly the regions this run sliced.
    """
    run_id = uuid.uuid4().hex
    pending = regions.select("region").distinct()
    if resume:
        finished = finished_regions(spark, out_dir)
        pending = pending.join(finished, "region", "left_anti")
        if pending.isEmpty() and not finished.isEmpty():
            return run_id
    pending_path = f"{out_dir}/_runs/{run_id}"
    pending.write.mode("errorifexists").parquet(pending_path)
    pending = spark.read.parquet(pending_path)

    slices = slice_tables(tables, pending, f"{out_dir}/_keys/{run_id}", fan_out)
    run_concurrently((lambda n=n, df=df: write_regions(df, f"{out_dir}/{n}", order=[ORD])) for n, df in slices.items())
    names = F.explode(F.array(*[F.lit(t) for t in S.STAGED_TABLES])).alias("table_name")
    (pending.select(names, "region", F.lit(run_id).alias("run_id"))
     .write.mode("append").parquet(f"{out_dir}/{MANIFEST}"))
    return run_id


def slice_counts(spark: SparkSession, tables: dict, out_dir: str, run_id: str) -> DataFrame:
    """``(table_name, region, row_count)`` of the regions sliced by run ``run_id``."""
    done = read_manifest(spark, out_dir).where(F.col("run_id") == run_id).select("table_name", "region")
    counts = []
    for name in S.STAGED_TABLES:
        schema = tables[name].drop(*[c for c in tables[name].columns if c.startswith("_ord")]).schema
        schema = StructType(list(schema.fields) + [StructField("region", StringType())])
        written = spark.read.schema(schema).parquet(f"{out_dir}/{name}")
        counts.append(written.groupBy("region").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "region", "row_count"))
    counts = reduce(DataFrame.unionByName, counts)
    return (done.join(counts, ["table_name", "region"], "left")
            .select("table_name", "region", F.coalesce("row_count", F.lit(0)).alias("row_count")))


def slice_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the seven staged tables to the requested regions and count each slice."""
    out_dir = fresh_dir(spark, "slice_by_region")
    tables = load(spark, data_dir, *S.STAGED_TABLES)
    regions = requested_regions(spark.read.parquet(f"{data_dir}/zip_requests.parquet"))
    run_id = slice_by_region_to(spark, tables, regions, out_dir)
    return slice_counts(spark, tables, out_dir, run_id)


def regions_written(spark: SparkSession, out_dir: str, run_id: str) -> DataFrame:
    """``(region, tables_written)`` recorded in the manifest by run ``run_id``."""
    m = read_manifest(spark, out_dir).where(F.col("run_id") == run_id)
    return m.groupBy("region").agg(F.count(F.lit(1)).cast("int").alias("tables_written"))


def build_from_slices(spark: SparkSession, slices_dir: str, regions=None) -> DataFrame:
    """Parcel sales of the stored slices, or of some ``regions`` of them only.

    Every join stays within a region, and only the folders of the wanted regions are read, so
    a region can be rebuilt without the full tables or any other region.
    """
    slices = {name: read_region_slice(spark, slices_dir, name, regions) for name in S.STAGED_TABLES}
    return P.drop_ordinals(P.assemble_slices(slices)["parcel_sales"])


def parcel_sales_from_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the slices of the requested regions, then build their parcel sales from these alone."""
    out_dir = fresh_dir(spark, "parcel_sales_from_slices")
    regions = requested_regions(spark.read.parquet(f"{data_dir}/zip_requests.parquet"))
    slice_by_region_to(spark, load(spark, data_dir, *S.STAGED_TABLES), regions, out_dir)
    return build_from_slices(spark, out_dir)
