"""Nearest comparable sales, exactly, without pairing every sale of a ZIP code.

Candidates are bucketed into grid cells.  A subject is joined only with candidates in
its own and the eight neighbouring cells; it is settled when it has five comparables
and the fifth is closer than any point outside that 3x3 block can be (a rigorous lower
bound from the block's edges), or when the block covers all of its ZIP code's
candidates.  Unsettled subjects retry on a grid four times coarser, and those left
after the coarsest level are compared with their whole ZIP code, so the answer is
always the exact five nearest.  Dense and sparse areas both stay cheap: each level's
join holds about nine cells of candidates per subject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.columns import EARTH_RADIUS_M, decimal_degrees, haversine_m
from parcelflow.session import checkpoint_root

LEVELS_DEG = (0.005, 0.02, 0.08, 0.32, 1.28)
SUBJECT = ["subject_trans_id", "subject_parcel_id"]


def parcel_points(asmt_main: DataFrame) -> DataFrame:
    """A parcel's point: the coordinates of its row with the smallest RowID among rows
    whose two coordinates read as decimal degrees."""
    m = asmt_main.select("ImportParcelID", "RowID", decimal_degrees("PropertyAddressLatitude").alias("lat"),
                         decimal_degrees("PropertyAddressLongitude").alias("lon"))
    m = m.where(F.col("ImportParcelID").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    best = m.groupBy("ImportParcelID").agg(F.min_by(F.struct("lat", "lon"), "RowID").alias("pt"))
    return best.select("ImportParcelID", "pt.lat", "pt.lon")


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy(*SUBJECT).orderBy("distance_m", "comp_trans_id", "comp_parcel_id")
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _pairs(subjects: DataFrame, cands: DataFrame, keys, max_days: int) -> DataFrame:
    c = cands.select(*keys, F.col("TransId").alias("comp_trans_id"), F.col("ImportParcelID").alias("comp_parcel_id"),
                     F.col("sale_date").alias("comp_date"), F.col("lat").alias("clat"), F.col("lon").alias("clon"))
    days = F.datediff("sale_date", "comp_date")
    joined = subjects.join(c, list(keys)).where(
        (F.col("comp_parcel_id") != F.col("subject_parcel_id")) & days.between(1, max_days))
    return joined.withColumn("distance_m", haversine_m("lat", "lon", "clat", "clon"))


def comparable_sales(cands: DataFrame, subject_year: int = 2019, k: int = 5, max_days: int = 365) -> DataFrame:
    """``cands``: ``TransId, ImportParcelID, region, sale_date, lat, lon`` of usable sales.

    Returns ``subject_trans_id, subject_parcel_id, rank, comp_trans_id, comp_parcel_id,
    distance_m`` for each subject dated in ``subject_year`` and its ``k`` nearest.
    """
    checkpoint_root(cands.sparkSession)
    cands = cands.checkpoint()
    extent = cands.groupBy("region").agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                                         F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))
    pending = (cands.where(F.year("sale_date") == subject_year)
               .select(F.col("TransId").alias("subject_trans_id"), F.col("ImportParcelID").alias("subject_parcel_id"),
                       "region", "sale_date", "lat", "lon"))
    done = []
    out_cols = SUBJECT + ["rank", "comp_trans_id", "comp_parcel_id", "distance_m"]
    for g in LEVELS_DEG:
        cx, cy = F.floor(F.col("lon") / g).cast("long"), F.floor(F.col("lat") / g).cast("long")
        subj = pending.withColumn("cx", cx).withColumn("cy", cy)
        shifts = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                                     for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("s")
        probe = subj.select("*", shifts).select(*subj.columns, (F.col("cx") + F.col("s.i")).alias("bx"),
                                                 (F.col("cy") + F.col("s.j")).alias("by"))
        cells = cands.withColumn("bx", cx).withColumn("by", cy)
        ranked = _ranked(_pairs(probe, cells, ["region", "bx", "by"], max_days), k)
        # Lower bound on the distance to any point outside the 3x3 block.
        lat_lo, lat_hi = (F.col("cy") - 1) * g, (F.col("cy") + 2) * g
        lon_lo, lon_hi = (F.col("cx") - 1) * g, (F.col("cx") + 2) * g
        dlat = F.least(F.col("lat") - lat_lo, lat_hi - F.col("lat"))
        dlon = F.least(F.col("lon") - lon_lo, lon_hi - F.col("lon"))
        phi_max = F.radians(F.least(F.lit(90.0), F.greatest(F.abs(lat_lo), F.abs(lat_hi))))
        bound = F.least(F.lit(EARTH_RADIUS_M) * F.radians(dlat),
                        F.lit(2 * EARTH_RADIUS_M) * F.asin(F.cos(phi_max) * F.sin(F.radians(dlon) / 2)))
        covered = ((lat_lo <= F.col("min_lat")) & (lat_hi > F.col("max_lat"))
                   & (lon_lo <= F.col("min_lon")) & (lon_hi > F.col("max_lon")))
        stats = ranked.groupBy(*SUBJECT).agg(F.count(F.lit(1)).alias("n"), F.max("distance_m").alias("dk"))
        status = (subj.join(extent, "region").join(stats, SUBJECT, "left")
                  .withColumn("settled", covered | ((F.coalesce("n", F.lit(0)) == k) & (F.col("dk") < bound)))
                  .select(*SUBJECT, "settled").checkpoint())
        settled = status.where("settled").select(*SUBJECT)
        done.append(ranked.join(settled, SUBJECT, "left_semi").select(*out_cols).checkpoint())
        pending = pending.join(status.where(~F.col("settled")).select(*SUBJECT), SUBJECT, "left_semi").checkpoint()
        if pending.limit(1).count() == 0:
            break
    else:
        done.append(_ranked(_pairs(pending, cands, ["region"], max_days), k).select(*out_cols))
    return reduce(DataFrame.unionByName, done)
