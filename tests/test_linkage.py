"""Fuzzy parcel linkage, measured by hiding parcel IDs that are known."""

from pyspark.sql import functions as F

from parcelflow.operators.linkage import fuzzy_parcel_linkage
from parcelflow.plans.common import load
from tests.frames import frame, shuffled_rows


def test_fuzzy_linkage_recovers_hidden_parcels(spark, sf01):
    t = load(spark, sf01, "trans_property", "asmt_main")
    known = t["asmt_main"].where(F.col("ImportParcelID").isNotNull()).select("ImportParcelID").distinct()
    truth = (t["trans_property"].join(known, "ImportParcelID", "left_semi")
             .select("TransId", "PropertySequenceNumber", F.col("ImportParcelID").alias("true_id")))
    linked = fuzzy_parcel_linkage(t["trans_property"], t["asmt_main"], only_unlinked=False)
    j = linked.join(truth, ["TransId", "PropertySequenceNumber"])
    total = truth.count()
    hits = j.where(F.col("ImportParcelID") == F.col("true_id")).count()
    assert hits / j.count() >= 0.95
    assert hits / total >= 0.8


def test_fuzzy_linkage_one_row_per_deed_property(spark, sf001):
    t = load(spark, sf001, "trans_property", "asmt_main")
    linked = fuzzy_parcel_linkage(t["trans_property"], t["asmt_main"])
    assert linked.count() == linked.select("TransId", "PropertySequenceNumber").distinct().count()


def test_candidate_pairs_are_not_shuffled(spark):
    """A made-up tower of 150 flats at one house number, and a deed without parcel ID for each."""
    flats = [(f"12 OAK ST APT {i}", f"{7000 + i}", "33101") for i in range(150)]
    columns = ["PropertyFullStreetAddress", "UnformattedAssessorParcelNumber", "PropertyZip"]
    roll = frame(spark, "asmt_main", ["RowID", "ImportParcelID", *columns], [(f"R{i}", i, *flat) for i, flat in enumerate(flats)])
    deeds = frame(spark, "trans_property", ["TransId", *columns], [(i, *flat) for i, flat in enumerate(flats)])
    linked = fuzzy_parcel_linkage(deeds.withColumn("PropertySequenceNumber", F.lit(1)), roll)
    assert shuffled_rows(linked) < 150 * 150 / 5
    assert {(r.TransId, r.ImportParcelID) for r in linked.collect()} == {(i, i) for i in range(150)}
