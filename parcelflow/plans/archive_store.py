"""Staged tables fed by zipped extracts, as they are delivered.

A new archive extends the seven staged tables.  An archive whose name was staged before
replaces its own earlier rows, and nothing else.  Every delivery of an archive is a folder of
its own in each table, and one log entry, written last, makes all of them current at once.
Readers see the folders of each archive's last entry, so what a stopped run left behind, or a
correction replaced, is never read, and nothing is ever overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.plans.common import run_concurrently
from parcelflow.plans.extract import line_counts, member_tables, region_counts, rejected_lines, staged_rows, stored_by_table
from parcelflow.sources import extract as X
from parcelflow.sources.archives import fingerprint, list_members, read_archive_members
from parcelflow.sources.tables import ORD, read_or_empty, table_path

LOG_SCHEMA = "version int, archive string, place long, delivery string, content string"
COUNTS_SCHEMA = "archive string, member string, lines long, blank_lines long, staged_rows long, rejected_rows long"
REJECTED_SCHEMA = "archive string, member string, line_no long, field_count int, reason string, line binary"
MAX_FILE_ROWS = 1_000_000
_ROW_BITS = 40


class ArchiveStore:
    """The staged tables of all archives delivered to the folder ``path``.

    The layout is checked at once: one that lacks a family is rejected before any data is read.
    """

    def __init__(self, spark: SparkSession, path: str, layout: DataFrame):
        self.spark, self.path = spark, path.rstrip("/")
        self.members = member_tables(X.layout_fields(layout))
        self.fields = dict(self.members.values())

    def _deliveries(self) -> list:
        """The log: a row for each archive delivered, in order of delivery and name."""
        rows = read_or_empty(self.spark, f"{self.path}/_log", LOG_SCHEMA).collect()
        return sorted(rows, key=lambda r: (r.version, r.archive))

    def _log(self) -> dict:
        """Each archive's last log entry."""
        return {r.archive: r for r in self._deliveries()}

    def deliver(self, paths: list[str]) -> list[str]:
        """Stage the archives at ``paths``, each of another name; returns the names of those that
        are new or hold something else than before."""
        log = self._log()
        found = {os.path.basename(p.rstrip("/")): (p, fingerprint(p)) for p in sorted(paths)}
        if len(found) < len(paths):
            raise ValueError("two archives of one delivery have the same name")
        version, run = max((r.version for r in log.values()), default=0) + 1, uuid.uuid4().hex
        same = [name for name, (_, content) in found.items() if name in log and log[name].content == content]
        unchanged = self.spark.createDataFrame([(version, *log[name][1:]) for name in same], LOG_SCHEMA)
        found = {name: v for name, v in found.items() if name not in same}
        if not found:
            unchanged.coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
            return []
        # An archive keeps its place among the others, so corrected rows stay in source order.
        fresh = iter(range(len(log), len(log) + len(found)))
        entries = [(version, name, log[name].place if name in log else next(fresh), f"{run}-{i}", content)
                   for i, (name, (_, content)) in enumerate(found.items())]
        delivered = self.spark.createDataFrame(entries, LOG_SCHEMA)
        places = F.broadcast(delivered.select("archive", "place", "delivery"))
        files = [p for p, _ in found.values()]
        lines = (read_archive_members(self.spark, files, self.members).join(places, "archive")
                 .withColumn(ORD, F.shiftleft("place", _ROW_BITS) + F.col("line_no")).drop("place"))
        parsed = stored_by_table(X.parse_lines(lines, self.members), f"{self.path}/_parsed/{run}")
        members = self.spark.createDataFrame([(a, m) for _, a, _, m in list_members(files, self.members)], "archive string, member string")
        counts = (members.join(places.drop("place"), "archive").join(line_counts(parsed, "delivery"), ["delivery", "archive", "member"], "left")
                  .fillna(0))
        parts = {name: staged_rows(parsed, name, fields, "delivery") for name, fields in self.fields.items()}
        parts |= {"quarantine": rejected_lines(parsed, "delivery"), "counts": counts}
        if "PropertyZip" in [name for name, _ in self.fields.get("asmt_main", [])]:
            parts["catalogue"] = region_counts(parts["asmt_main"], "delivery")
        run_concurrently(lambda n=name, df=df: self._write(df, n) for name, df in parts.items())
        delivered.unionByName(unchanged).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return list(found)

    def _write(self, df: DataFrame, name: str) -> None:
        (df.write.mode("append").partitionBy("delivery").option("maxRecordsPerFile", MAX_FILE_ROWS)
         .parquet(table_path(self.path, name)))

    def _read(self, name: str, schema: str) -> DataFrame:
        current = [r.delivery for r in self._log().values()]
        return read_or_empty(self.spark, table_path(self.path, name), f"{schema}, delivery string").where(
            F.col("delivery").isin(current)).drop("delivery")

    def tables(self) -> dict:
        """The staged tables, each with its rows' source order in ``_ord``."""
        return {name: self._read(name, ", ".join(f"`{f}` {'bigint' if is_int else 'string'}" for f, is_int in fields) + f", {ORD} long")
                for name, fields in self.fields.items()}

    def quarantine(self) -> DataFrame:
        """The rejected lines, as delivered, with the reason."""
        return self._read("quarantine", REJECTED_SCHEMA)

    def catalogue(self) -> DataFrame:
        """ZIP codes of the roll with their numbers of properties, summed over the archives."""
        return self._read("catalogue", "region string, properties long").groupBy("region").agg(F.sum("properties").alias("properties"))

    def catalogue_changes(self) -> DataFrame:
        """``delivery, archive, region, properties_before, properties_after``: the ZIP codes whose
        number of properties, over all archives, a delivery changed.

        Deliveries are numbered from 1, archives that came together by name; those that changed
        nothing count too.  The numbers come from the counts kept with each delivery: what an
        archive brings is added, what it brought before is taken away.
        """
        steps, held = [], {}
        for number, r in enumerate(self._deliveries(), 1):
            if held.get(r.archive) != r.delivery:
                steps += [(number, r.archive, d, sign) for d, sign in ((r.delivery, 1), (held.get(r.archive), -1)) if d]
            held[r.archive] = r.delivery
        steps = self.spark.createDataFrame(steps, "number int, archive string, delivery string, sign int")
        counts = read_or_empty(self.spark, table_path(self.path, "catalogue"), "region string, properties long, delivery string")
        change = (counts.join(steps, "delivery").groupBy(F.col("number").alias("delivery"), "archive", "region")
                  .agg(F.sum(F.col("sign") * F.col("properties")).alias("change")).where("change != 0"))
        after = F.sum("change").over(Window.partitionBy("region").orderBy("delivery"))
        return change.withColumn("properties_after", after).select(
            "delivery", "archive", "region", (F.col("properties_after") - F.col("change")).alias("properties_before"), "properties_after")

    def counts(self) -> DataFrame:
        """Lines of each ``(archive, member)``: all, blank, staged and rejected."""
        return self._read("counts", COUNTS_SCHEMA)
