"""Reading staged tables with their delivery order.

Roll-ups, "first known value" rules and tie-breaks follow the order rows were delivered
in.  Spark has no row order after a shuffle, so every staged table is read with an
explicit ``_ord`` column: a long that increases with the number in the name of the row's
file (``part-00012-...-c003`` or ``part-012-3``: task 12, its fourth file; else the last number in the name)
and with the row's position in the file.  Both come with each row from the scan, whatever
the number of files.  Tables staged by this library already store ``_ord`` and keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schema as S

ORD = "_ord"
_ROW_BITS, _SPLIT_BITS = 32, 10  # rows of a file; files of a task.  2**21 tasks remain.


def table_path(root: str, name: str) -> str:
    """Location of staged table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` when absent."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_ord`` to a DataFrame read straight from Parquet files."""
    if ORD in df.columns:
        return df
    name = F.col("_metadata.file_name")

    def number(pattern: str) -> F.Column:
        return F.coalesce(F.regexp_extract(name, pattern, 1).try_cast("long"), F.lit(0))

    task = F.when(name.rlike("^part-[0-9]+"), number("^part-([0-9]+)")).otherwise(number(r"([0-9]+)[^0-9]*\z"))
    split = F.greatest(number(r"-c([0-9]+)\b"), number(r"^part-[0-9]+-([0-9]+)\."))
    return df.withColumn(ORD, F.shiftleft(task, _ROW_BITS + _SPLIT_BITS) + F.shiftleft(split, _ROW_BITS)
                         + F.col("_metadata.row_index"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read staged table ``name`` below ``root`` with its ``_ord`` column."""
    return with_file_order(spark.read.parquet(table_path(root, name)))


def read_tables(spark: SparkSession, root: str, names) -> dict:
    return {n: read_table(spark, root, n) for n in names}


def union_batches(frames) -> DataFrame:
    """Concatenate batches of one table by column name, keeping repeats; a column missing
    from a batch is null there."""
    from functools import reduce

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stage_table(df: DataFrame, path: str, max_records_per_file: int | None = 1_000_000) -> None:
    """Write a parsed table as Parquet files of bounded row count, ``_ord`` included.

    ``path`` must not exist yet: staging never replaces data it did not write.
    """
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_region_list(spark: SparkSession, path: str, column: str = "zipcode") -> DataFrame:
    """An analyst's region list: a headered CSV (every field read as text, so leading
    zeros survive) or a Parquet table, returned as distinct cleaned ``region`` values."""
    from parcelflow.operators.regions import requested_regions

    if path.lower().endswith(".csv"):
        df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    else:
        df = spark.read.parquet(path)
    return requested_regions(df, column)


def read_region_slice(spark: SparkSession, slices_dir: str, table: str, regions=None) -> DataFrame:
    """The analysis columns of a stored table slice with ``region`` and ``_ord``, optionally of
    some regions only (other folders are not read)."""
    columns = [f"`{c}` {'bigint' if c in S.BIGINT_COLUMNS else 'string'}" for c in S.ANALYSIS_COLUMNS[table]]
    df = spark.read.schema(", ".join([*columns, f"{ORD} bigint", "region string"])).parquet(f"{slices_dir.rstrip('/')}/{table}")
    return df if regions is None else df.where(F.col("region").isin(list(regions)))
