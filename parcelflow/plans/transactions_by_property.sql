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
tpr AS (SELECT tp.PropertyZip AS region, tp.* FROM tp JOIN regions r ON tp.PropertyZip = r.region),
tx AS (
  SELECT tpr.region, h.TransId, h.FIPS, h.State, h.County, h.RecordingDate, h.SalesPriceAmount, h.SalesPriceAmountStndCode, h.DataClassStndCode, h.PropertyUseStndCode, tpr.ImportParcelID, tpr.PropertySequenceNumber, tpr.UnformattedAssessorParcelNumber, tpr.PropertyFullStreetAddress, tpr.PropertyCity, tpr.PropertyState, tpr.PropertyZip, tpr.PropertyAddressLatitude, tpr.PropertyAddressLongitude, tpr.PropertyAddressCensusTractAndBlock, h._ord AS _ord_deed, tpr._ord AS _ord_property
  FROM tm h JOIN tpr ON tpr.TransId = h.TransId
)
SELECT region, TransId, FIPS, State, County, RecordingDate, SalesPriceAmount, SalesPriceAmountStndCode, DataClassStndCode, PropertyUseStndCode, ImportParcelID, PropertySequenceNumber, UnformattedAssessorParcelNumber, PropertyFullStreetAddress, PropertyCity, PropertyState, PropertyZip, PropertyAddressLatitude, PropertyAddressLongitude, PropertyAddressCensusTractAndBlock FROM tx
