"""Monthly deed deliveries: a current deed table kept by upserts, and parcel sales kept
current by rebuilding only the regions a delivery touches.

Both stores commit through a small log, written after the data.  One entry names the folder
written and a delivery it holds: the ``LoadID``, a fingerprint of the rows delivered under it
and their number.  A rerun skips deliveries in the log, further parts of a load are merged, and
what a stopped run wrote without an entry is never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelflow import schema as S
from parcelflow.operators import parcel_sales as P
from parcelflow.operators.regions import requested_regions, select_regions
from parcelflow.plans.common import load
from parcelflow.session import fresh_dir, stored
from parcelflow.sources.sinks import read_regions, write_regions
from parcelflow.sources.tables import ORD, read_or_empty

LOG_SCHEMA = "version int, folder string, LoadID bigint, part bigint, rows bigint"
SNAPSHOTS = "snapshots/"


def _read_log(spark: SparkSession, path: str) -> list:
    return read_or_empty(spark, f"{path}/_log", LOG_SCHEMA).collect()


def _pending_loads(log: list, *tables: DataFrame):
    """Deliveries ``{LoadID: (fingerprint, rows)}`` of ``tables`` not in the log, and the next
    version number (both small)."""
    applied = {(r.LoadID, r.part) for r in log}
    rows = tables[0].select("LoadID", F.xxhash64(F.lit(0), ORD).alias("row"))
    for i, table in enumerate(tables[1:], 1):
        rows = rows.unionByName(table.select("LoadID", F.xxhash64(F.lit(i), ORD).alias("row")))
    parts = (rows.groupBy("LoadID").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("row").alias("sum"))
             .select("LoadID", "rows", F.xxhash64("rows", "sum").alias("part")).collect())
    return ({r.LoadID: (r.part, r.rows) for r in parts if (r.LoadID, r.part) not in applied},
            max((r.version for r in log), default=0) + 1)


def _commit(spark, path, version, folder, loads):
    entries = [F.struct(*(F.lit(value).cast(kind).alias(name) for value, (name, kind) in
                          zip((version, folder, load_id, part, rows), map(str.split, LOG_SCHEMA.split(", ")))))
               for load_id, (part, rows) in loads.items()]
    spark.range(1).coalesce(1).select(F.inline(F.array(*entries))).write.mode("append").parquet(f"{path}/_log")


class DeedTable:
    """A deed table keyed by ``TransId``, stored as appended loads and snapshots below ``path``.

    ``merge`` appends deliveries; ``current`` lays them over the last snapshot: a row replaces
    the one of its TransId unless that has a higher ``LoadID``; among equal loads the later row
    in delivery order (``_ord``) wins.  The result depends neither on how loads are split nor on
    the order they are merged in.  A new snapshot is written when the loads since the last one
    outnumber the rows delivered before it, so a merge costs what its load holds, and each row is
    rewritten only as often as the table doubles.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        return max((r.version for r in _read_log(self.spark, self.path)), default=0)

    def current(self) -> DataFrame | None:
        return self._current(_read_log(self.spark, self.path))

    def _current(self, log: list) -> DataFrame | None:
        if not log:
            return None
        since, snapshot = _last_snapshot(log)
        folders = {r.folder for r in log if r.version > since and not r.folder.startswith(SNAPSHOTS)} | {snapshot}
        rows = self.spark.read.parquet(*(f"{self.path}/{f}" for f in sorted(filter(None, folders))))
        latest = F.max_by(F.struct(*[c for c in rows.columns if c != "TransId"]), F.struct("LoadID", ORD))
        return rows.groupBy("TransId").agg(latest.alias("_d")).select("TransId", "_d.*")

    def merge(self, deliveries: DataFrame) -> int:
        """Apply the loads of ``deliveries`` (trans_main rows with ``_ord``) not applied yet."""
        log = _read_log(self.spark, self.path)
        loads, version = _pending_loads(log, deliveries)
        if not loads:
            return version - 1
        folder = f"loads/{version}-{uuid.uuid4().hex}"
        (deliveries.where(F.col("LoadID").isin(list(loads))).select(*S.TRANS_MAIN_ALL_COLUMNS, ORD)
         .write.mode("errorifexists").parquet(f"{self.path}/{folder}"))
        _commit(self.spark, self.path, version, folder, loads)
        self._compact(log + [Row(version=version, folder=folder, LoadID=load_id, part=part, rows=rows)
                             for load_id, (part, rows) in loads.items()])
        return version

    def _compact(self, log: list) -> None:
        """Write a snapshot if the loads since the last one hold most of all rows delivered."""
        since, _ = _last_snapshot(log)
        new = [r for r in log if r.version > since]
        if len({r.folder for r in new}) > 1 and 2 * sum(r.rows for r in new) > sum(r.rows for r in log):
            version = max(r.version for r in log)
            folder = f"{SNAPSHOTS}{version}-{uuid.uuid4().hex}"
            self._current(log).write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            _commit(self.spark, self.path, version, folder, {None: (None, 0)})


def _last_snapshot(log: list) -> tuple[int, str | None]:
    """The last version that a snapshot holds, and the snapshot's folder."""
    return max(((r.version, r.folder) for r in log if r.folder.startswith(SNAPSHOTS)), default=(0, None))


def load_batches(trans_main: DataFrame, loads_per_batch: int = 12):
    """Delivery batches in ``LoadID`` order: lists of ``loads_per_batch`` load IDs."""
    ids = sorted(r[0] for r in trans_main.select("LoadID").distinct().collect())
    return [ids[i:i + loads_per_batch] for i in range(0, len(ids), loads_per_batch)]


def upsert_transaction_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly deliveries of trans_main, one after the other, into one current deed
    table; a repeated merge of the last one changes nothing."""
    tm = load(spark, data_dir, "trans_main")["trans_main"]
    table = DeedTable(spark, fresh_dir(spark, "deed_table"))
    loads = load_batches(tm, 1)
    for ids in [*loads, *loads[-1:]]:
        table.merge(tm.where(F.col("LoadID").isin(ids)))
    return table.current().select(*S.TRANS_MAIN_ALL_COLUMNS)


class ParcelSalesStore:
    """Per-region parcel sales kept current as deed loads arrive.

    The assessor's side does not change from load to load, so it is assembled and stored at the
    first load applied.  Below ``path``: this side, accumulated ``trans_main`` and ``trans_property`` rows (one folder
    per applied step, keeping each row's delivery ``_ord``), ``parcel_sales``
    partitioned by region, and the log of applied deliveries.
    """

    def __init__(self, spark: SparkSession, path: str, assessor: dict, regions: DataFrame):
        self.spark, self.path, self.assessor, self.regions = spark, path.rstrip("/"), assessor, regions
        self._chars = None

    def _characteristics(self) -> DataFrame:
        """The building characteristics of all requested regions."""
        if self._chars is None:
            t = self.assessor
            chars = P.characteristics(select_regions(t["asmt_main"], self.regions), t["asmt_building"], t["asmt_garage"], t["asmt_pool"])
            self._chars = stored(chars, f"{self.path}/characteristics/{uuid.uuid4().hex}")
        return self._chars

    def _deeds(self, name: str, like: DataFrame, folders: list) -> DataFrame:
        """Rows of deed table ``name`` in the given steps' folders."""
        if not folders:
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(*[f"{self.path}/{name}/{f}" for f in folders])

    def apply(self, trans_main: DataFrame, trans_property: DataFrame):
        """Apply pending loads of the given deliveries; returns the regions rebuilt (or [])."""
        log = _read_log(self.spark, self.path)
        loads, version = _pending_loads(log, trans_main, trans_property)
        if not loads:
            return []
        steps = sorted({r.folder for r in log})
        folder, pending = f"{version}-{uuid.uuid4().hex}", F.col("LoadID").isin(list(loads))
        new_tm, new_tp = trans_main.where(pending), trans_property.where(pending)
        for name, df in (("trans_main", new_tm), ("trans_property", new_tp)):
            # Rows that came with an earlier part of the same load are stored once.
            earlier = sorted({r.folder for r in log if r.LoadID in loads})
            if earlier:
                df = df.join(self._deeds(name, df, earlier).where(pending).select(ORD), ORD, "left_anti").select(*df.columns)
            df.write.mode("errorifexists").parquet(f"{self.path}/{name}/{folder}")
        all_tm = self._deeds("trans_main", new_tm, [*steps, folder])
        all_tp = self._deeds("trans_property", new_tp, [*steps, folder])
        touched_ids = new_tm.select("TransId").distinct()
        zips = (new_tp.select(F.col("PropertyZip").alias("region"))
                .unionByName(all_tp.join(touched_ids, "TransId", "left_semi").select(F.col("PropertyZip").alias("region"))))
        touched = self.regions.join(zips.where(F.col("region").isNotNull()).distinct(), "region", "left_semi")
        touched_path = f"{self.path}/_touched/{version}-{uuid.uuid4().hex}"
        touched.write.mode("errorifexists").parquet(touched_path)
        touched = self.spark.read.parquet(touched_path)
        properties = select_regions(all_tp, touched)
        sales = P.by_parcel(P.transactions(properties, all_tm), all_tp.count())
        chars = self._characteristics().join(F.broadcast(touched), "region", "left_semi")
        rebuilt = P.drop_ordinals(P.parcel_sales(sales, chars, busy=P.busy_parcels(properties)))
        write_regions(rebuilt, f"{self.path}/parcel_sales",
                      order=[F.col("ImportParcelID").asc_nulls_last(), F.col("TransNum")])
        _commit(self.spark, self.path, version, folder, loads)
        return [r[0] for r in touched.collect()]


def incremental_parcel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the requested regions' parcel sales current over the year-sized batches of
    deed loads; returns the parcel sales after the last batch."""
    t = load(spark, data_dir, *S.STAGED_TABLES)
    regions = requested_regions(spark.read.parquet(f"{data_dir}/zip_requests.parquet"))
    assessor = {n: t[n] for n in S.ASSESSMENT_TABLES}
    store = ParcelSalesStore(spark, fresh_dir(spark, "incremental_parcel_sales"), assessor, regions)
    for ids in load_batches(t["trans_main"].select("LoadID").unionByName(t["trans_property"].select("LoadID"))):
        store.apply(t["trans_main"].where(F.col("LoadID").isin(ids)),
                    t["trans_property"].where(F.col("LoadID").isin(ids)))
    schema = P.drop_ordinals(P.assemble(t, regions)["parcel_sales"]).schema
    return read_regions(spark, f"{store.path}/parcel_sales", schema)


class SalesChangeFeed:
    """The parcel sales that each deed load adds or changes, published below ``path``.

    ``changes`` holds one folder per run and in it one per load; the log names the runs that
    ended and the last load of each.  A run publishes the loads after the last one, so a rerun
    repeats none, and what a stopped run wrote is never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _runs(self) -> list:
        return read_or_empty(self.spark, f"{self.path}/_log", "last long, folder string").collect()

    def publish(self, tables: dict, regions: DataFrame) -> int | None:
        """Publish the loads of ``tables`` that are new; returns the last load published so far."""
        after = max((r.last for r in self._runs()), default=-2**63)
        newest = max((r[0] for name in S.TRANSACTION_TABLES for r in tables[name].agg(F.max("LoadID")).collect() if r[0] is not None), default=after)
        if newest > after:
            out = P.assemble(tables, regions)
            folder = f"{self.path}/changes/{uuid.uuid4().hex}"
            sales = P.by_parcel(out["transactions"], tables["trans_property"].count())
            (P.sales_changes(sales, out["characteristics"], after)
             .repartition("LoadID", "region").write.mode("errorifexists").partitionBy("LoadID").parquet(folder))
            self.spark.createDataFrame([(newest, folder)], "last long, folder string").coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return newest if newest > -2**63 else None

    def changes(self) -> DataFrame:
        """All changes published so far."""
        columns = ["LoadID", "change", *S.PARCEL_SALES_COLUMNS]
        types = dict.fromkeys(["lat_match", "long_match"], "int") | dict.fromkeys(["TransNum", *S.BIGINT_COLUMNS], "bigint")
        schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
        runs = [self.spark.read.schema(schema).parquet(r.folder) for r in self._runs()]
        return reduce(DataFrame.unionByName, runs, self.spark.createDataFrame([], schema)).select(*columns)


def parcel_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of parcel sales that each monthly deed load adds or changes."""
    tables = load(spark, data_dir, *S.STAGED_TABLES)
    regions = requested_regions(spark.read.parquet(f"{data_dir}/zip_requests.parquet"))
    feed = SalesChangeFeed(spark, fresh_dir(spark, "parcel_sales_changes"))
    feed.publish(tables, regions)
    return feed.changes()
