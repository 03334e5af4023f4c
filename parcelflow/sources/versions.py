"""Write-once versioned tables.

Each attempt to produce version ``n`` of a table writes a new, uniquely named folder;
the version becomes current only when a row ``(version, folder)`` is appended to the
log after the folder is complete.  A replayed attempt (after a failure, or a
micro-batch run again) writes another folder with the same content, so nothing is
ever overwritten or deleted and no attempt is applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.sources.tables import read_or_empty

LOG_SCHEMA = "version long, folder string"


class VersionLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_log", LOG_SCHEMA)

    def write(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as a new attempt of ``version`` and commit it; returns its folder."""
        folder = f"{self.root}/v{version}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        self.spark.createDataFrame([(version, folder)], LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_log")
        return folder

    def latest_version(self) -> int:
        return self._log().agg(F.max("version")).collect()[0][0] or 0

    def folder(self, version: int | None = None) -> str | None:
        log = self._log()
        if version is None:
            version = self.latest_version()
        rows = log.where(F.col("version") == version).select("folder").collect()
        return min(r[0] for r in rows) if rows else None

    def read(self, version: int | None = None) -> DataFrame | None:
        folder = self.folder(version)
        return None if folder is None else self.spark.read.parquet(folder)

    def read_upto(self, version: int) -> DataFrame | None:
        """The union of committed versions 1..``version`` (one attempt each)."""
        rows = (self._log().where(F.col("version") <= version).groupBy("version")
                .agg(F.min("folder").alias("folder")).collect())
        if not rows:
            return None
        return self.spark.read.parquet(*sorted(r.folder for r in rows))
