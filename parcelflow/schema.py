"""The property data model: table names, the columns each analysis table keeps, and
output column orders.

The seven staged tables come in two families: the assessor's roll (``asmt_*``) and the
deed registry (``trans_*``).  ``ImportParcelID`` is the only link between them.
"""

ASSESSMENT_TABLES = ["asmt_main", "asmt_building", "asmt_sale", "asmt_garage", "asmt_pool"]
TRANSACTION_TABLES = ["trans_property", "trans_main"]
STAGED_TABLES = ["asmt_main", "asmt_building", "asmt_sale", "asmt_garage", "asmt_pool",
                 "trans_property", "trans_main"]

# Raw extract members and the staged table each one becomes.
MEMBER_TABLES = {
    ("ZAsmt", "Main"): "asmt_main",
    ("ZAsmt", "Building"): "asmt_building",
    ("ZAsmt", "SaleData"): "asmt_sale",
    ("ZAsmt", "Garage"): "asmt_garage",
    ("ZAsmt", "Pool"): "asmt_pool",
    ("ZTrans", "PropertyInfo"): "trans_property",
    ("ZTrans", "Main"): "trans_main",
}

# Tables reached from an anchor table through a key, and that key.
CHILD_KEYS = {
    "asmt_building": "RowID",
    "asmt_sale": "RowID",
    "asmt_garage": "RowID",
    "asmt_pool": "RowID",
    "trans_main": "TransId",
}
ANCHOR_KEYS = {"asmt_main": "RowID", "trans_property": "TransId"}
ANCHOR_OF = {"asmt_building": "asmt_main", "asmt_sale": "asmt_main", "asmt_garage": "asmt_main",
             "asmt_pool": "asmt_main", "trans_main": "trans_property"}

# Columns of the assessor's main table kept for analysis, in output order.
MAIN_COLUMNS = [
    "RowID", "FIPS", "ImportParcelID", "UnformattedAssessorParcelNumber", "County",
    "PropertyFullStreetAddress", "PropertyCity", "PropertyState", "PropertyZip", "CensusTract",
    "LotSizeAcres", "TaxAmount", "TaxYear", "NoOfBuildings", "PropertyAddressLatitude",
    "PropertyAddressLongitude", "PropertyAddressCensusTractAndBlock",
]

# Building columns kept, without the RowID key.
BUILDING_COLUMNS = [
    "BuildingOrImprovementNumber", "TotalRooms", "TotalBedrooms", "TotalCalculatedBathCount",
    "TotalActualBathCount", "YearBuilt", "EffectiveYearBuilt", "FireplaceFlag", "NoOfStories",
    "PropertyLandUseStndCode", "BuildingQualityStndCode", "BuildingConditionStndCode",
]

GARAGE_ROLLUP_COLUMNS = ["GarageStndCode", "GarageAreaSqFt", "GarageNoOfCars"]
POOL_ROLLUP_COLUMNS = ["PoolStndCode", "PoolSize"]

# Assessor sale history columns, without the RowID key.
ASSESSOR_SALE_COLUMNS = ["SaleSeqNum", "SalesPriceAmount", "SalesPriceAmountStndCode",
                         "RecordingDate", "DocumentDate"]

# Deed header columns kept, in output order.
DEED_COLUMNS = ["TransId", "FIPS", "State", "County", "RecordingDate", "SalesPriceAmount",
                "SalesPriceAmountStndCode", "DataClassStndCode", "PropertyUseStndCode"]

# Deed property columns kept, without the TransId key.
DEED_PROPERTY_COLUMNS = [
    "ImportParcelID", "PropertySequenceNumber", "UnformattedAssessorParcelNumber",
    "PropertyFullStreetAddress", "PropertyCity", "PropertyState", "PropertyZip",
    "PropertyAddressLatitude", "PropertyAddressLongitude", "PropertyAddressCensusTractAndBlock",
]

# All columns of the deed header table, in table order.
TRANS_MAIN_ALL_COLUMNS = [
    "TransId", "FIPS", "State", "County", "DataClassStndCode", "RecordingDate",
    "RecordingDocumentNumber", "DocumentDate", "SalesPriceAmount", "SalesPriceAmountStndCode",
    "PropertyUseStndCode", "LoadID",
]

CHARACTERISTICS_COLUMNS = (["region"] + MAIN_COLUMNS + BUILDING_COLUMNS + GARAGE_ROLLUP_COLUMNS
                           + POOL_ROLLUP_COLUMNS)
ASSESSMENT_SALES_COLUMNS = CHARACTERISTICS_COLUMNS + ASSESSOR_SALE_COLUMNS
TRANSACTIONS_COLUMNS = ["region"] + DEED_COLUMNS + DEED_PROPERTY_COLUMNS

# The deed columns a parcel sale keeps.
SALE_COLUMNS = ["ImportParcelID", "RecordingDate", "SalesPriceAmount", "SalesPriceAmountStndCode",
                "PropertyAddressLatitude", "PropertyAddressLongitude", "PropertyUseStndCode"]

_RENAMED = {"PropertyAddressLatitude": "za_lat", "PropertyAddressLongitude": "za_long"}
PARCEL_SALES_COLUMNS = (
    ["region"] + SALE_COLUMNS
    + [_RENAMED.get(c, c) for c in MAIN_COLUMNS if c != "ImportParcelID"]
    + BUILDING_COLUMNS + GARAGE_ROLLUP_COLUMNS + POOL_ROLLUP_COLUMNS
    + ["lat_match", "long_match", "TransNum"]
)

BIGINT_COLUMNS = {"ImportParcelID", "TaxYear", "NoOfBuildings", "BuildingOrImprovementNumber", "YearBuilt", "EffectiveYearBuilt",
                  "SaleSeqNum", "TransId", "PropertySequenceNumber", "LoadID"}

# The columns of each staged table that the analysis tables are built from.
ANALYSIS_COLUMNS = {
    "asmt_main": MAIN_COLUMNS,
    "asmt_building": ["RowID"] + BUILDING_COLUMNS,
    "asmt_sale": ["RowID"] + ASSESSOR_SALE_COLUMNS,
    "asmt_garage": ["RowID", "BuildingOrImprovementNumber"] + GARAGE_ROLLUP_COLUMNS,
    "asmt_pool": ["RowID", "BuildingOrImprovementNumber"] + POOL_ROLLUP_COLUMNS,
    "trans_property": ["TransId"] + DEED_PROPERTY_COLUMNS + ["LoadID"],
    "trans_main": DEED_COLUMNS + ["LoadID"],
}
