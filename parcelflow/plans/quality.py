"""Load-check jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow import schema as S
from parcelflow.operators import quality as Q
from parcelflow.operators.regions import requested_regions
from parcelflow.plans.common import load
from parcelflow.session import fresh_dir


def staged_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated and null keys of every staged table."""
    return Q.staged_table_profile(load(spark, data_dir, *S.STAGED_TABLES))


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose parent row is missing, per table."""
    return Q.orphan_children(load(spark, data_dir, *S.STAGED_TABLES))


def repeated_rowid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties delivered more than once and the fields their copies disagree on."""
    return Q.repeated_rowid_conflicts(load(spark, data_dir, "asmt_main")["asmt_main"])


def corrected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeds delivered in several versions, the loads involved and the changed fields."""
    return Q.corrected_deliveries(load(spark, data_dir, "trans_main")["trans_main"])


def building_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties whose declared building count disagrees with the building rows delivered."""
    t = load(spark, data_dir, "asmt_main", "asmt_building")
    return Q.building_count_consistency(t["asmt_main"], t["asmt_building"])


def garage_pool_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of properties per ZIP code with a garage and with a pool."""
    t = load(spark, data_dir, "asmt_main", "asmt_garage", "asmt_pool")
    return Q.garage_pool_prevalence(t["asmt_main"], t["asmt_garage"], t["asmt_pool"])


def assessor_sale_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties whose assessor sale history is not numbered 1..n in date order."""
    return Q.assessor_sale_sequence_check(load(spark, data_dir, "asmt_sale")["asmt_sale"])


def deed_zip_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deed-to-parcel links whose deed ZIP differs from the assessor's ZIP."""
    t = load(spark, data_dir, "trans_property", "asmt_main")
    return Q.deed_zip_mismatch(t["trans_property"], t["asmt_main"])


def parcel_link_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deed ZIP code, how many deed property rows find the assessor's parcel."""
    t = load(spark, data_dir, "trans_property", "asmt_main")
    return Q.parcel_link_rates(t["trans_property"], t["asmt_main"])


def coordinate_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each deed's coordinates and its linked assessor parcel's."""
    t = load(spark, data_dir, "trans_property", "asmt_main")
    return Q.coordinate_distance_audit(t["trans_property"], t["asmt_main"])


def impute_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of the ZIP code for properties without coordinates."""
    return Q.impute_missing_coordinates(load(spark, data_dir, "asmt_main")["asmt_main"])


def zip_county_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each ZIP code's properties in each county."""
    return Q.zip_county_crosswalk(load(spark, data_dir, "asmt_main")["asmt_main"])


def region_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned request list with whether each region holds any properties or deeds."""
    t = load(spark, data_dir, "asmt_main", "trans_property")
    regions = requested_regions(spark.read.parquet(f"{data_dir}/zip_requests.parquet"))
    return Q.region_request_coverage(regions, t["asmt_main"], t["trans_property"])


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of ZIP codes in the roll with property counts, stored for later runs."""
    out = fresh_dir(spark, "region_catalogue") + "/catalogue.parquet"
    Q.distinct_regions(load(spark, data_dir, "asmt_main")["asmt_main"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
