"""The deed model shared by market analytics.

* The **current deed** of a ``TransId`` is its header row with the highest ``LoadID``;
  among equal loads the later delivery wins.  Computed with ``max_by`` in one hash
  aggregate, so corrected re-deliveries collapse with map-side partial aggregation and
  no sort.
* A **sale** is a distinct ``(TransId, ImportParcelID)`` of deed property rows with a
  parcel ID and a current deed.  Its ``price`` is the deed amount as a decimal when above
  zero, its ``sale_date`` the recording date when it reads as ``YYYY-MM-DD``, and its
  ``region`` the least non-null ZIP among its property rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import schema as S
from parcelflow.functions import iso_date, price


def current_deeds(trans_main: DataFrame, columns=None) -> DataFrame:
    """One row per ``TransId``: the latest delivery of the deed (``columns`` kept)."""
    cols = [c for c in (columns or S.TRANS_MAIN_ALL_COLUMNS) if c != "TransId"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("LoadID", "_ord"))
    return trans_main.groupBy("TransId").agg(latest.alias("_d")).select("TransId", "_d.*")


def sales(trans_main: DataFrame, trans_property: DataFrame, deed_columns=None) -> DataFrame:
    """Sales: ``TransId, ImportParcelID, region, price, sale_date`` plus deed columns.

    ``deed_columns`` defaults to the recording date, stored amount and county.
    """
    deed_columns = deed_columns or ["RecordingDate", "SalesPriceAmount", "FIPS"]
    deeds = current_deeds(trans_main, deed_columns + ["LoadID"]).select("TransId", *deed_columns)
    # Hash-partitioning the property rows on TransId once serves both the grouping on
    # (TransId, ImportParcelID) and the join with the deeds: one shuffle of the largest
    # table instead of two.
    parcels = (trans_property.where(F.col("ImportParcelID").isNotNull())
               .select("TransId", "ImportParcelID", "PropertyZip").repartition("TransId")
               .groupBy("TransId", "ImportParcelID").agg(F.min("PropertyZip").alias("region")))
    return (parcels.join(deeds, "TransId", "inner")
            .withColumn("price", price("SalesPriceAmount"))
            .withColumn("sale_date", iso_date("RecordingDate")))


def priced_dated(sale_df: DataFrame) -> DataFrame:
    """Sales with both a usable price and a readable date."""
    return sale_df.where(F.col("price").isNotNull() & F.col("sale_date").isNotNull())
