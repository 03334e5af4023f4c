WITH regions AS (
  SELECT DISTINCT lpad(trim(zipcode), 5, '0') AS region FROM zip_requests
  WHERE regexp_full_match(trim(zipcode), '[0-9]{1,5}')
),
am AS (SELECT *, row_number() OVER () AS _ord FROM asmt_main),
ab AS (SELECT *, row_number() OVER () AS _ord FROM asmt_building),
ag AS (SELECT *, row_number() OVER () AS _ord FROM asmt_garage),
ap AS (SELECT *, row_number() OVER () AS _ord FROM asmt_pool),
sa AS (SELECT *, row_number() OVER () AS _ord FROM asmt_sale),
tm AS (SELECT *, row_number() OVER () AS _ord FROM trans_main),
tp AS (SELECT *, row_number() OVER () AS _ord FROM trans_property),
m AS (SELECT am.PropertyZip AS region, am.* FROM am JOIN regions r ON am.PropertyZip = r.region),
g AS (
  SELECT RowID, BuildingOrImprovementNumber,
    string_agg(GarageStndCode, ',' ORDER BY _ord) AS GarageStndCode,
    arg_min(GarageAreaSqFt, _ord) FILTER (WHERE GarageAreaSqFt IS NOT NULL) AS GarageAreaSqFt,
    arg_min(GarageNoOfCars, _ord) FILTER (WHERE GarageNoOfCars IS NOT NULL) AS GarageNoOfCars
  FROM ag WHERE RowID IS NOT NULL AND BuildingOrImprovementNumber IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT RowID, BuildingOrImprovementNumber,
    string_agg(PoolStndCode, ',' ORDER BY _ord) AS PoolStndCode,
    arg_min(PoolSize, _ord) FILTER (WHERE PoolSize IS NOT NULL) AS PoolSize
  FROM ap WHERE RowID IS NOT NULL AND BuildingOrImprovementNumber IS NOT NULL
  GROUP BY ALL
),
chars AS (
  SELECT m.region, m.RowID, m.FIPS, m.ImportParcelID, m.UnformattedAssessorParcelNumber, m.County, m.PropertyFullStreetAddress, m.PropertyCity, m.PropertyState, m.PropertyZip, m.CensusTract, m.LotSizeAcres, m.TaxAmount, m.TaxYear, m.NoOfBuildings, m.PropertyAddressLatitude, m.PropertyAddressLongitude, m.PropertyAddressCensusTractAndBlock, b.BuildingOrImprovementNumber, b.TotalRooms, b.TotalBedrooms, b.TotalCalculatedBathCount, b.TotalActualBathCount, b.YearBuilt, b.EffectiveYearBuilt, b.FireplaceFlag, b.NoOfStories, b.PropertyLandUseStndCode, b.BuildingQualityStndCode, b.BuildingConditionStndCode,
    g.GarageStndCode, g.GarageAreaSqFt, g.GarageNoOfCars, p.PoolStndCode, p.PoolSize,
    m._ord AS _ord_main, b._ord AS _ord_building
  FROM m
  LEFT JOIN ab b ON b.RowID = m.RowID
  LEFT JOIN g ON g.RowID = m.RowID AND g.BuildingOrImprovementNumber = b.BuildingOrImprovementNumber
  LEFT JOIN p ON p.RowID = m.RowID AND p.BuildingOrImprovementNumber = b.BuildingOrImprovementNumber
),
tpr AS (SELECT tp.PropertyZip AS region, tp.* FROM tp JOIN regions r ON tp.PropertyZip = r.region),
tx AS (
  SELECT tpr.region, h.TransId, h.FIPS, h.State, h.County, h.RecordingDate, h.SalesPriceAmount, h.SalesPriceAmountStndCode, h.DataClassStndCode, h.PropertyUseStndCode, tpr.ImportParcelID, tpr.PropertySequenceNumber, tpr.UnformattedAssessorParcelNumber, tpr.PropertyFullStreetAddress, tpr.PropertyCity, tpr.PropertyState, tpr.PropertyZip, tpr.PropertyAddressLatitude, tpr.PropertyAddressLongitude, tpr.PropertyAddressCensusTractAndBlock, h._ord AS _ord_deed, tpr._ord AS _ord_property
  FROM tm h JOIN tpr ON tpr.TransId = h.TransId
)
SELECT tx.region, tx.ImportParcelID AS ImportParcelID, tx.RecordingDate, tx.SalesPriceAmount, tx.SalesPriceAmountStndCode,
  tx.PropertyAddressLatitude, tx.PropertyAddressLongitude, tx.PropertyUseStndCode,
  c.RowID, c.FIPS, c.UnformattedAssessorParcelNumber, c.County, c.PropertyFullStreetAddress, c.PropertyCity, c.PropertyState, c.PropertyZip, c.CensusTract, c.LotSizeAcres, c.TaxAmount, c.TaxYear, c.NoOfBuildings, c.PropertyAddressLatitude AS za_lat, c.PropertyAddressLongitude AS za_long, c.PropertyAddressCensusTractAndBlock,
  c.BuildingOrImprovementNumber, c.TotalRooms, c.TotalBedrooms, c.TotalCalculatedBathCount, c.TotalActualBathCount, c.YearBuilt, c.EffectiveYearBuilt, c.FireplaceFlag, c.NoOfStories, c.PropertyLandUseStndCode, c.BuildingQualityStndCode, c.BuildingConditionStndCode, c.GarageStndCode, c.GarageAreaSqFt, c.GarageNoOfCars, c.PoolStndCode, c.PoolSize,
  CASE WHEN tx.PropertyAddressLatitude = c.PropertyAddressLatitude THEN 1 ELSE 0 END AS lat_match,
  CASE WHEN tx.PropertyAddressLongitude = c.PropertyAddressLongitude THEN 1 ELSE 0 END AS long_match,
  row_number() OVER (PARTITION BY tx.region, tx.ImportParcelID
    ORDER BY tx.RecordingDate ASC NULLS LAST, tx._ord_deed, tx._ord_property, c._ord_main, c._ord_building NULLS LAST) AS TransNum
FROM tx JOIN chars c ON c.region = tx.region AND tx.ImportParcelID = c.ImportParcelID
