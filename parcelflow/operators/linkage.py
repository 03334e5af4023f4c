"""Recovering parcel IDs for deed properties that lack one.

``address_match`` is the exact rule: equal normalized street address within the same
ZIP code, accepted only when it names a single parcel.  ``fuzzy_parcel_linkage`` widens
it: candidates come from three blocking keys (ZIP plus house number, the assessor
parcel number, and a ~100 m grid cell), are scored on address similarity, parcel number
and distance, and the best-scoring parcel per deed property is kept when it clears a
threshold and beats the runner-up.  Blocking keeps every comparison inside a small
bucket, so no step pairs all rows of a ZIP code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import decimal_degrees, haversine_m, normalize_address


def address_match(trans_property: DataFrame, asmt_main: DataFrame) -> DataFrame:
    cand = (trans_property.where(F.col("ImportParcelID").isNull() & F.col("PropertyFullStreetAddress").isNotNull()
                                 & F.col("PropertyZip").isNotNull())
            .select("TransId", "PropertySequenceNumber", "PropertyZip",
                    normalize_address("PropertyFullStreetAddress").alias("addr")))
    roll = (asmt_main.where(F.col("ImportParcelID").isNotNull())
            .select("ImportParcelID", "PropertyZip", normalize_address("PropertyFullStreetAddress").alias("addr"))
            .distinct())
    m = (cand.join(roll, ["PropertyZip", "addr"]).groupBy("TransId", "PropertySequenceNumber")
         .agg(F.count_distinct("ImportParcelID").alias("_k"), F.min("ImportParcelID").alias("ImportParcelID")))
    return m.where(F.col("_k") == 1).select("TransId", "PropertySequenceNumber", "ImportParcelID")


_CELL_DEG = 0.001  # grid cell of about 100 m
_COMPARED = ["PropertyZip", "UnformattedAssessorParcelNumber", "addr", "lat", "lon"]


def _prepared(df: DataFrame, id_cols: list, name: str) -> DataFrame:
    """Rows of ``df`` by ``id_cols``, with what they are found by and, as struct ``name``, what is
    compared.  A record delivered in several versions is found by each and compared by each."""
    addr = normalize_address("PropertyFullStreetAddress")
    lat, lon = decimal_degrees("PropertyAddressLatitude"), decimal_degrees("PropertyAddressLongitude")
    rows = df.select(*id_cols, "PropertyZip", "UnformattedAssessorParcelNumber", addr.alias("addr"), lat.alias("lat"), lon.alias("lon"))
    versions = rows.dropna(subset=id_cols).groupBy(*id_cols).agg(F.collect_set(F.struct(*_COMPARED)).alias("_versions"))
    return (versions.select("*", F.explode("_versions").alias("_v")).select(*id_cols, "_v.*", F.explode("_versions").alias(name))
            .withColumn("house", F.regexp_extract("addr", r"^([0-9]+)", 1))
            .withColumn("cx", F.floor(F.col("lon") / _CELL_DEG)).withColumn("cy", F.floor(F.col("lat") / _CELL_DEG)))


def _best_parcels(scored: DataFrame, deed: list) -> DataFrame:
    """The highest score of each parcel per ``deed``, of the two best parcels (ties to the smaller
    ID), with ``rank`` and the ``next`` parcel's score."""
    per_parcel = scored.groupBy(*deed, "ImportParcelID").agg(F.max("b").alias("b"))
    w = Window.partitionBy(*deed).orderBy(F.desc("b.score"), F.asc("ImportParcelID"))
    return (per_parcel.withColumn("rank", F.row_number().over(w)).withColumn("next", F.lead("b.score").over(w))
            .where(F.col("rank") <= 2))


def _scored() -> F.Column:
    """How well the assessor's record ``a`` fits the deed property ``d``."""
    longest = F.greatest(F.length("d.addr"), F.length("a.addr"))
    sim = F.when(longest > 0, 1 - F.levenshtein("d.addr", "a.addr") / longest).otherwise(0.0)
    apn = (F.col("d.UnformattedAssessorParcelNumber") == F.col("a.UnformattedAssessorParcelNumber")).cast("double")
    dist = haversine_m("d.lat", "d.lon", "a.lat", "a.lon")
    near = F.when(dist.isNull(), 0.0).otherwise(F.greatest(F.lit(0.0), 1 - dist / 500.0))
    same_zip = (F.col("d.PropertyZip") == F.col("a.PropertyZip")).cast("double")
    score = (0.5 * F.coalesce(sim, F.lit(0.0)) + 0.3 * F.coalesce(apn, F.lit(0.0)) + 0.15 * near
             + 0.05 * F.coalesce(same_zip, F.lit(0.0)))
    return F.struct(score.alias("score"), "RowID", sim.alias("address_similarity"),
                    F.coalesce(apn, F.lit(0.0)).cast("boolean").alias("apn_match"), dist.alias("distance_m"))


def fuzzy_parcel_linkage(trans_property: DataFrame, asmt_main: DataFrame, min_score: float = 0.6,
                         only_unlinked: bool = True) -> DataFrame:
    """Best assessor parcel for each deed property row that lacks a known parcel ID.

    Returns ``TransId, PropertySequenceNumber, ImportParcelID, RowID, score, address_similarity,
    apn_match, distance_m``.  With ``only_unlinked=False`` every deed property row is
    linked, which is how the method's held-out accuracy is measured.

    Candidates are scored where they meet, and each bucket hands on a deed property's two best
    parcels.  The best parcel of all buckets and its runner-up are always among these, so the
    pairs, which grow faster than the tables, are never shuffled.
    """
    roll = asmt_main.where(F.col("ImportParcelID").isNotNull())
    deeds = trans_property
    if only_unlinked:
        given = F.col("ImportParcelID").isNotNull()
        deeds = deeds.where(~given).unionByName(deeds.where(given).join(roll.select("ImportParcelID"), "ImportParcelID", "left_anti"))
    key = ["TransId", "PropertySequenceNumber"]
    d, a = _prepared(deeds, key, "d"), _prepared(roll, ["ImportParcelID", "RowID"], "a")
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (d.where(F.col("cx").isNotNull() & F.col("cy").isNotNull()).withColumn("_i", F.explode(steps)).withColumn("_j", F.explode(steps))
              .withColumn("cx", F.col("cx") + F.col("_i")).withColumn("cy", F.col("cy") + F.col("_j")))
    found = []
    for rows, bucket in ((d.where(F.col("house") != ""), ["PropertyZip", "house"]),
                         (d, ["UnformattedAssessorParcelNumber"]), (around, ["cx", "cy"])):
        # A merge join leaves each bucket in one task, where its best parcels are picked.
        pairs = rows.select(*bucket, *key, "d").hint("merge").join(a.select(*bucket, "ImportParcelID", "RowID", "a"), bucket)
        best = _best_parcels(pairs.select(*bucket, *key, "ImportParcelID", _scored().alias("b")), [*bucket, *key])
        found.append(best.select(*key, "ImportParcelID", "b"))
    ranked = _best_parcels(reduce(DataFrame.unionByName, found), key)
    best = ranked.where((F.col("rank") == 1) & (F.col("b.score") >= min_score)
                        & (F.col("next").isNull() | (F.col("b.score") - F.col("next") >= 0.05)))
    return best.select(*key, "ImportParcelID", "b.RowID", "b.score", "b.address_similarity", "b.apn_match", "b.distance_m")
