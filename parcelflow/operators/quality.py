"""Load checks on staged tables: sizes and repeats, orphans, conflicting copies,
declared-versus-delivered counts, ZIP and coordinate agreement between the families.

All of them are single hash aggregates or equi-joins followed by one; "are all values of
a column equal" is tested with min, max and null counts rather than distinct counts, so
no check needs a per-column expand or a sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow import schema as S
from parcelflow.functions import decimal_degrees, haversine_m


def _data_columns(df: DataFrame):
    return [c for c in df.columns if not c.startswith("_ord")]


def _differs(c: str) -> F.Column:
    """Aggregate: true when the group's values of ``c`` are not all equal (null equals null)."""
    col = F.col(c)
    some_null = F.count(F.lit(1)) > F.count(col)
    some_value = F.count(col) > 0
    return (F.min(col) != F.max(col)) | (some_null & some_value)


def _names_where(flags) -> F.Column:
    """Comma-joined names of the flagged columns, in the given order; '' when none."""
    return F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])


def staged_table_profile(tables: dict) -> DataFrame:
    """Per staged table: rows, distinct rows, repeated and null first-column keys.

    One chain of aggregations: rows are grouped whole (copies), copies by key, keys
    overall, so nothing but counts crosses a shuffle.
    """
    parts = []
    for name in S.STAGED_TABLES:
        df = tables[name].select(*_data_columns(tables[name]))
        key = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = copies.groupBy(key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated_keys", "null_keys"))
    return reduce(DataFrame.unionByName, parts)


def orphan_children(tables: dict) -> DataFrame:
    """Per child table: rows and rows whose parent key is missing."""
    main_ids = tables["asmt_main"].select("RowID").where(F.col("RowID").isNotNull()).distinct()
    bkey = ["RowID", "BuildingOrImprovementNumber"]
    buildings = tables["asmt_building"].select(*bkey).dropna().distinct()
    deed_ids = tables["trans_main"].select("TransId").distinct()
    prop_ids = tables["trans_property"].select("TransId").distinct()

    def count(name, parents, key):
        child = tables[name].select(*key)
        found = parents.withColumn("_found", F.lit(True))
        return (child.join(found, key, "left")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_found").isNull()).alias("orphan_rows"))
                .select(F.lit(name).alias("table_name"), "rows", "orphan_rows"))

    parts = [count("asmt_building", main_ids, ["RowID"]), count("asmt_sale", main_ids, ["RowID"]),
             count("asmt_garage", buildings, bkey), count("asmt_pool", buildings, bkey),
             count("trans_property", deed_ids, ["TransId"]), count("trans_main", prop_ids, ["TransId"])]
    return reduce(DataFrame.unionByName, parts)


def repeated_rowid_conflicts(asmt_main: DataFrame) -> DataFrame:
    cols = _data_columns(asmt_main)
    aggs = [F.count(F.lit(1)).alias("copies")] + [_differs(c).alias(f"_d{i}") for i, c in enumerate(cols)]
    g = asmt_main.groupBy("RowID").agg(*aggs).where(F.col("copies") > 1)
    return g.select("RowID", "copies",
                    _names_where([(c, F.col(f"_d{i}")) for i, c in enumerate(cols)]).alias("differing_columns"))


def corrected_deliveries(trans_main: DataFrame) -> DataFrame:
    cols = [c for c in _data_columns(trans_main)]
    versions = trans_main.select(*cols).distinct()
    watched = [c for c in cols if c not in ("TransId", "LoadID")]
    aggs = ([F.count(F.lit(1)).alias("versions"), F.min("LoadID").alias("first_load"),
             F.max("LoadID").alias("last_load")] + [_differs(c).alias(f"_d{i}") for i, c in enumerate(watched)])
    g = versions.groupBy("TransId").agg(*aggs).where(F.col("versions") >= 2)
    return g.select("TransId", "versions", "first_load", "last_load",
                    _names_where([(c, F.col(f"_d{i}")) for i, c in enumerate(watched)]).alias("changed_columns"))


def building_count_consistency(asmt_main: DataFrame, asmt_building: DataFrame) -> DataFrame:
    declared = asmt_main.groupBy("RowID").agg(F.max("NoOfBuildings").alias("declared"))
    found = asmt_building.groupBy("RowID").agg(F.count_distinct("BuildingOrImprovementNumber").alias("found"))
    out = declared.join(found, "RowID", "left").withColumn("found", F.coalesce("found", F.lit(0)).cast("long"))
    return out.where(F.col("declared").isNull() | (F.col("declared") != F.col("found"))).select(
        "RowID", "declared", "found")


def garage_pool_prevalence(asmt_main: DataFrame, asmt_garage: DataFrame, asmt_pool: DataFrame) -> DataFrame:
    props = asmt_main.select(F.col("PropertyZip").alias("region"), "RowID").distinct()
    g = asmt_garage.select("RowID").distinct().withColumn("_g", F.lit(1))
    p = asmt_pool.select("RowID").distinct().withColumn("_p", F.lit(1))
    out = (props.join(g, "RowID", "left").join(p, "RowID", "left").groupBy("region")
           .agg(F.count(F.lit(1)).alias("properties"), F.count("_g").alias("with_garage"),
                F.count("_p").alias("with_pool")))
    return out.select("region", "properties", "with_garage", "with_pool",
                      (F.col("with_garage") / F.col("properties")).alias("garage_share"),
                      (F.col("with_pool") / F.col("properties")).alias("pool_share"))


def assessor_sale_sequence_check(asmt_sale: DataFrame) -> DataFrame:
    w = Window.partitionBy("RowID").orderBy("SaleSeqNum", "_ord").rowsBetween(Window.unboundedPreceding, -1)
    marked = asmt_sale.withColumn("_prev", F.max("RecordingDate").over(w))
    back = F.col("RecordingDate").isNotNull() & (F.col("RecordingDate") < F.col("_prev"))
    g = marked.groupBy("RowID").agg(
        F.count(F.lit(1)).alias("sales"), F.count("SaleSeqNum").alias("seqs"),
        F.min("SaleSeqNum").alias("lo"), F.max("SaleSeqNum").alias("hi"),
        F.size(F.collect_set("SaleSeqNum")).alias("distinct_seqs"), F.max(back.cast("int")).alias("back"))
    one_to_n = (F.col("lo") == 1) & (F.col("hi") == F.col("sales")) & (F.col("distinct_seqs") == F.col("sales"))
    problem = (F.when(F.col("seqs") < F.col("sales"), F.lit("null_seq"))
               .when(~one_to_n, F.lit("not_1_to_n"))
               .when(F.col("back") == 1, F.lit("date_order")))
    return g.select("RowID", "sales", problem.alias("problem")).where(F.col("problem").isNotNull())


def deed_zip_mismatch(trans_property: DataFrame, asmt_main: DataFrame) -> DataFrame:
    deeds = trans_property.select("TransId", "ImportParcelID", F.col("PropertyZip").alias("deed_zip")).where(
        F.col("ImportParcelID").isNotNull() & F.col("deed_zip").isNotNull())
    roll = asmt_main.select("ImportParcelID", F.col("PropertyZip").alias("assessor_zip")).where(
        F.col("ImportParcelID").isNotNull() & F.col("assessor_zip").isNotNull())
    pairs = deeds.join(roll, "ImportParcelID").where(F.col("deed_zip") != F.col("assessor_zip"))
    return pairs.groupBy("deed_zip", "assessor_zip").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("TransId").alias("trans_ids"))


def parcel_link_rates(trans_property: DataFrame, asmt_main: DataFrame) -> DataFrame:
    same = (asmt_main.where(F.col("ImportParcelID").isNotNull() & F.col("PropertyZip").isNotNull())
            .select("ImportParcelID", "PropertyZip").distinct().withColumn("_same", F.lit(1)))
    anyz = (asmt_main.where(F.col("ImportParcelID").isNotNull()).select("ImportParcelID").distinct()
            .withColumn("_any", F.lit(1)))
    rows = (trans_property.select("ImportParcelID", "PropertyZip")
            .join(same, ["ImportParcelID", "PropertyZip"], "left").join(anyz, "ImportParcelID", "left"))
    out = rows.groupBy(F.col("PropertyZip").alias("region")).agg(
        F.count(F.lit(1)).alias("deed_rows"), F.count("ImportParcelID").alias("with_parcel_id"),
        F.count("_same").alias("linked_same_zip"), F.count("_any").alias("linked_any_zip"))
    return out.withColumn("link_rate", F.col("linked_same_zip") / F.col("deed_rows"))


def coordinate_distance_audit(trans_property: DataFrame, asmt_main: DataFrame) -> DataFrame:
    deeds = trans_property.select(
        "TransId", "PropertySequenceNumber", "ImportParcelID",
        F.col("PropertyAddressLatitude").alias("dlat_t"), F.col("PropertyAddressLongitude").alias("dlon_t"),
        decimal_degrees("PropertyAddressLatitude").alias("dlat"),
        decimal_degrees("PropertyAddressLongitude").alias("dlon"))
    roll = asmt_main.select(
        "RowID", "ImportParcelID",
        F.col("PropertyAddressLatitude").alias("alat_t"), F.col("PropertyAddressLongitude").alias("alon_t"),
        decimal_degrees("PropertyAddressLatitude").alias("alat"),
        decimal_degrees("PropertyAddressLongitude").alias("alon"))
    deeds = deeds.where(F.col("ImportParcelID").isNotNull() & F.col("dlat").isNotNull() & F.col("dlon").isNotNull())
    roll = roll.where(F.col("ImportParcelID").isNotNull() & F.col("alat").isNotNull() & F.col("alon").isNotNull())
    pairs = deeds.join(roll, "ImportParcelID")
    return pairs.select(
        "TransId", "PropertySequenceNumber", "RowID",
        ((F.col("dlat_t") == F.col("alat_t")) & (F.col("dlon_t") == F.col("alon_t"))).alias("text_match"),
        haversine_m("dlat", "dlon", "alat", "alon").alias("distance_m"))


def impute_missing_coordinates(asmt_main: DataFrame) -> DataFrame:
    m = asmt_main.select("RowID", "PropertyZip", decimal_degrees("PropertyAddressLatitude").alias("lat"),
                         decimal_degrees("PropertyAddressLongitude").alias("lon"))
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    centres = (m.where(located & F.col("PropertyZip").isNotNull()).groupBy("PropertyZip")
               .agg(F.avg("lat").alias("imputed_lat"), F.avg("lon").alias("imputed_long")))
    missing = m.where(~located).select("RowID", "PropertyZip").distinct()
    return (missing.join(centres, "PropertyZip", "left")
            .select("RowID", F.col("PropertyZip").alias("region"), "imputed_lat", "imputed_long"))


def zip_county_crosswalk(asmt_main: DataFrame) -> DataFrame:
    counts = (asmt_main.where(F.col("PropertyZip").isNotNull())
              .groupBy(F.col("PropertyZip").alias("region"), "FIPS").agg(F.count(F.lit(1)).alias("properties")))
    total = F.sum("properties").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("properties") / total)


def region_request_coverage(regions: DataFrame, asmt_main: DataFrame, trans_property: DataFrame) -> DataFrame:
    props = asmt_main.groupBy(F.col("PropertyZip").alias("region")).agg(F.count(F.lit(1)).alias("properties"))
    deeds = trans_property.groupBy(F.col("PropertyZip").alias("region")).agg(F.count(F.lit(1)).alias("deed_rows"))
    out = regions.join(props, "region", "left").join(deeds, "region", "left")
    out = out.select("region", F.coalesce("properties", F.lit(0)).alias("properties"),
                     F.coalesce("deed_rows", F.lit(0)).alias("deed_rows"))
    return out.withColumn("has_data", (F.col("properties") > 0) | (F.col("deed_rows") > 0))


def distinct_regions(asmt_main: DataFrame) -> DataFrame:
    return asmt_main.groupBy(F.col("PropertyZip").alias("region")).agg(F.count(F.lit(1)).alias("properties"))
