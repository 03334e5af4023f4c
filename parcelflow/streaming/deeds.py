"""Streaming jobs over deed deliveries.

Deliveries arrive as Parquet files in a source folder; Spark's file source takes them
in modification-time order and records progress in the checkpoint.  Arrival order is
the micro-batch id, then the file's modification time and path, then the row's
position in its file (``_metadata``), so ties among equal loads resolve exactly as in
a batch read.

* Results are written by ``foreachBatch``: each batch writes a new write-once version keyed
  by its batch id (``sources.versions``), so a batch replayed after a failure writes an
  identical version and nothing is applied twice.
* ``first_delivery``, ``monthly_recordings`` and ``zip_property_counts`` use Spark's own
  streaming de-duplication and aggregation state, checkpointed with the query.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schema as S
from parcelflow.functions import iso_date, month_index
from parcelflow.sources.versions import VersionLog

ARRIVAL = "_arrival"


def deliveries(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream of delivered rows with ``_file_time``, ``_file`` and ``_row`` for ordering."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    return stream.select("*", F.col("_metadata.file_modification_time").alias("_file_time"),
                         F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _arrival(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(ARRIVAL, F.struct(F.lit(batch_id).alias("batch"), "_file_time", "_file", "_row")).drop(
        "_file_time", "_file", "_row")


def _run(query_writer, checkpoint: str):
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def deed_upsert(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep a deed table keyed by TransId current as deliveries stream in.

    Each micro-batch ``b`` merges its rows into snapshot ``v=b`` and writes ``v=b+1``: a
    row replaces the stored one unless the stored LoadID is higher, later arrivals
    winning ties.  Returns the latest snapshot after the stream is drained.
    """
    cols = S.TRANS_MAIN_ALL_COLUMNS
    snapshots = VersionLog(spark, f"{state_dir}/table")

    def merge(batch: DataFrame, batch_id: int):
        new = _arrival(batch, batch_id).select(*cols, ARRIVAL)
        previous = snapshots.read(batch_id) if batch_id > 0 else None
        rows = new if previous is None else previous.unionByName(new)
        latest = F.max_by(F.struct(*[c for c in cols if c != "TransId"], ARRIVAL), F.struct("LoadID", ARRIVAL))
        merged = rows.groupBy("TransId").agg(latest.alias("_d")).select("TransId", "_d.*")
        snapshots.write(merged, batch_id + 1)

    stream = deliveries(spark, source_dir, _schema(spark, source_dir), files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge), f"{state_dir}/checkpoint")
    return snapshots.read().select(*cols)


def first_delivery(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Pass on each TransId only the first time it is delivered.

    The query's keyed state holds the first row of every TransId and the time of the
    micro-batch that brought it.  A batch hands over the keys it touched; those whose first row
    came with this very batch pass, and no earlier output is read again.  A batch run again
    after a failure keeps its time, so it passes the same rows.
    """
    cols = S.TRANS_MAIN_ALL_COLUMNS
    passed = VersionLog(spark, f"{state_dir}/passed")
    stream = deliveries(spark, source_dir, _schema(spark, source_dir), files_per_trigger)
    row = F.struct(*[c for c in cols if c != "TransId"], "_batch")
    arrival = F.struct("_batch", "_file_time", "_file", "_row")
    first = (stream.withColumn("_batch", F.current_timestamp()).groupBy("TransId").agg(F.min_by(row, arrival).alias("_d"))
             .select("TransId", "_d.*").where(F.col("_batch") == F.current_timestamp()).select(*cols))
    with _state_on_disk(spark):
        _run(first.writeStream.outputMode("update").foreachBatch(_as_versions(passed)), f"{state_dir}/checkpoint")
    return passed.read_upto(passed.latest_version()).select(*cols)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which may outgrow an executor's memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _as_versions(log: VersionLog):
    """foreachBatch sink: the output of each batch is a version."""
    def write(batch: DataFrame, batch_id: int):
        log.write(batch, batch_id + 1)
    return write


def monthly_recordings(spark: SparkSession, source_dir: str, state_dir: str, first_load: int = 201501,
                       max_lag_months: int = 12, files_per_trigger: int = 1) -> DataFrame:
    """Distinct deeds per county and recording month, setting late rows aside.

    A dated row is accepted when it came in ``first_load`` (the history load) or at most
    ``max_lag_months`` after its recording month; other dated rows go, with their lag,
    to the ``late`` side table.  Rows without a readable date are ignored.
    """
    stream = deliveries(spark, source_dir, _schema(spark, source_dir), files_per_trigger)
    d = iso_date("RecordingDate")
    lag = (month_index(F.floor(F.col("LoadID") / 100), F.col("LoadID") % 100)
           - month_index(F.year(d), F.month(d))).cast("int")
    dated = stream.where(d.isNotNull()).withColumn("lag_months", lag).withColumn("month", F.date_format(d, "yyyy-MM"))
    accepted = (F.col("LoadID") == first_load) | (F.col("lag_months") <= max_lag_months)
    counts = (dated.where(accepted).select("FIPS", "month", "TransId").dropDuplicates()
              .groupBy("FIPS", "month").agg(F.count(F.lit(1)).alias("deeds")))
    results = VersionLog(spark, f"{state_dir}/counts")
    _run(counts.writeStream.outputMode("complete").foreachBatch(_as_versions(results)),
         f"{state_dir}/checkpoint_counts")
    late = dated.where(~accepted).select(*S.TRANS_MAIN_ALL_COLUMNS, "lag_months")
    _run(late.writeStream.format("parquet").option("path", f"{state_dir}/late"), f"{state_dir}/checkpoint_late")
    return results.read()


def zip_property_counts(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Running deed property rows and distinct deeds per ZIP code (null its own group)."""
    stream = deliveries(spark, source_dir, _schema(spark, source_dir), files_per_trigger)
    rows = stream.groupBy(F.col("PropertyZip").alias("region")).agg(F.count(F.lit(1)).alias("property_rows"))
    deeds = (stream.select(F.col("PropertyZip").alias("region"), "TransId").dropDuplicates()
             .groupBy("region").agg(F.count(F.lit(1)).alias("deeds")))
    row_log, deed_log = VersionLog(spark, f"{state_dir}/rows"), VersionLog(spark, f"{state_dir}/deeds")
    _run(rows.writeStream.outputMode("complete").foreachBatch(_as_versions(row_log)),
         f"{state_dir}/checkpoint_rows")
    _run(deeds.writeStream.outputMode("complete").foreachBatch(_as_versions(deed_log)),
         f"{state_dir}/checkpoint_deeds")
    r, n = row_log.read(), deed_log.read()
    joined = r.join(n, r["region"].eqNullSafe(n["region"]), "full")
    return joined.select(F.coalesce(r["region"], n["region"]).alias("region"),
                         F.coalesce("property_rows", F.lit(0)).alias("property_rows"),
                         F.coalesce("deeds", F.lit(0)).alias("deeds"))


def _schema(spark: SparkSession, source_dir: str):
    """The delivery schema, taken from the files already in the source folder."""
    return spark.read.parquet(source_dir).schema
