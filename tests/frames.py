"""Small hand-built staged tables for tests.  Columns not given are null; ``_ord`` is
the row's position in the list, as it would be read from a delivered file."""

from parcelflow import schema as S

BIGINT = {"ImportParcelID", "TaxYear", "NoOfBuildings", "BuildingOrImprovementNumber", "YearBuilt",
          "EffectiveYearBuilt", "SaleSeqNum", "TransId", "PropertySequenceNumber", "LoadID"}

COLUMNS = {
    "asmt_main": S.MAIN_COLUMNS,
    "asmt_building": ["RowID"] + S.BUILDING_COLUMNS + ["BuildingAreaSqFt"],
    "asmt_sale": ["RowID"] + S.ASSESSOR_SALE_COLUMNS,
    "asmt_garage": ["RowID", "BuildingOrImprovementNumber"] + S.GARAGE_ROLLUP_COLUMNS,
    "asmt_pool": ["RowID", "BuildingOrImprovementNumber"] + S.POOL_ROLLUP_COLUMNS,
    "trans_main": S.TRANS_MAIN_ALL_COLUMNS,
    "trans_property": ["TransId"] + S.DEED_PROPERTY_COLUMNS + ["LoadID"],
}


def frame(spark, table, given, rows):
    """Table ``table`` from ``rows`` of the ``given`` columns, every other column null."""
    cols = COLUMNS[table]
    ddl = ", ".join(f"`{c}` {'bigint' if c in BIGINT else 'string'}" for c in cols) + ", _ord bigint"
    full = [tuple(dict(zip(given, r)).get(c) for c in cols) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ddl)


def golden(spark):
    """The hand-worked case: region 33101, with a parcel in another region (R4).

    Every parcel, deed, coordinate and code here is made up for the test.
    """
    t = {
        "asmt_main": frame(spark, "asmt_main",
                           ["RowID", "ImportParcelID", "PropertyZip", "PropertyAddressLatitude", "PropertyAddressLongitude"],
                           [("R1", 9, "33101", "25.10", "-80.10"), ("R2", 10, "33101", None, "-80.20"),
                            ("R3", None, "33101", "25.30", "-80.30"), ("R4", 11, "02134", "42.30", "-71.10")]),
        "asmt_building": frame(spark, "asmt_building", ["RowID", "BuildingOrImprovementNumber"],
                               [("R1", 1), ("R1", 2), ("R4", 1)]),
        "asmt_garage": frame(spark, "asmt_garage",
                             ["RowID", "BuildingOrImprovementNumber", "GarageStndCode", "GarageAreaSqFt", "GarageNoOfCars"],
                             [("R1", 1, "DT", None, "1"), ("R1", 1, "AT", "400", "2"), ("R1", 1, "DT", "250", None),
                              ("R2", 1, "CP", "100", "1")]),
        "asmt_pool": frame(spark, "asmt_pool", ["RowID", "BuildingOrImprovementNumber", "PoolStndCode", "PoolSize"],
                           [("R1", 2, "IG", "300")]),
        "asmt_sale": frame(spark, "asmt_sale", ["RowID", "SaleSeqNum"], [("R1", 1), ("R1", 2)]),
        "trans_main": frame(spark, "trans_main", ["TransId", "RecordingDate", "LoadID"],
                            [(100, "2019-05-01", 201901), (101, "2015-03-02", 201901), (102, None, 201901),
                             (103, "2018-01-01", 201901), (104, "2017-07-07", 201901)]),
        "trans_property": frame(spark, "trans_property",
                                ["TransId", "ImportParcelID", "PropertyZip", "PropertyAddressLatitude",
                                 "PropertyAddressLongitude", "LoadID"],
                                [(100, 9, "33101", "25.10", "-80.10", 201901), (101, 9, "33101", "25.1", "-80.10", 201901),
                                 (101, 10, "33101", None, "-80.20", 201901), (102, 10, "33101", "25.20", "-80.99", 201901),
                                 (103, None, "33101", "25.30", "-80.30", 201901), (104, 11, "33101", "42.30", "-71.10", 201901)]),
    }
    regions = spark.createDataFrame([("33101",)], "region string")
    return t, regions


def shuffled_rows(df):
    """Run ``df`` and count the rows that its shuffles write."""
    df.collect()

    def count(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(plan.plan())
        own = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return (own.get().value() if own.isDefined() else 0) + sum(count(children.apply(i)) for i in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())
