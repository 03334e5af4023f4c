"""Writers: region-partitioned Parquet tables and per-region CSV exports.

Region folders are written with dynamic partition overwrite, so rewriting replaces only
the regions present in the new data.  Reading a region-partitioned table always passes
a schema: partition inference would read ``region=02134`` as the integer 2134.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV for analysts: UTF-8, a header, quotes only where needed and doubled inside fields,
# nulls as empty fields, and no trimming (Spark's writer trims by default).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_regions(df: DataFrame, path: str, fmt: str = "parquet", options=None, order=None,
                  max_records_per_file: int | None = None) -> None:
    """Write ``df`` below ``path`` as one folder per region, replacing only those regions.

    Rows are first range-partitioned on ``(region, *order)`` into the session's shuffle
    partition count and sorted, so each task writes a contiguous run of regions, the
    busiest region is split across tasks, and the part files of a region, read in name
    order, hold its rows in ``order``.  The count is explicit because adaptive execution
    would otherwise fold a small table into one task that writes every folder in turn.
    """
    keys = [F.col("region")] + list(order or [])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .options(**(options or {})).partitionBy("region"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.format(fmt).save(path)


def read_regions(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", options=None) -> DataFrame:
    """Read a region-partitioned table with its columns in ``schema`` order."""
    df = spark.read.schema(schema).options(**(options or {})).format(fmt).load(path)
    return df.select(*schema.fieldNames())


def export_csv(df: DataFrame, path: str, order=None) -> None:
    """Write one headered CSV folder per region, lines sorted by ``order`` within it."""
    write_regions(df, path, fmt="csv", options=CSV_OPTIONS, order=order)


def csv_line_counts(spark: SparkSession, path: str, output: str) -> DataFrame:
    """``(output, region, data_lines)`` of an exported table: lines after each header."""
    lines = spark.read.schema("value string, region string").text(path)
    return (lines.groupBy("region")
            .agg((F.count(F.lit(1)) - F.count_distinct(F.col("_metadata.file_path"))).alias("data_lines"))
            .select(F.lit(output).alias("output"), "region", "data_lines"))
