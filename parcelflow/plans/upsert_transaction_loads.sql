WITH tm AS (SELECT *, row_number() OVER () AS _ord FROM trans_main)
SELECT TransId, FIPS, State, County, DataClassStndCode, RecordingDate, RecordingDocumentNumber, DocumentDate,
  SalesPriceAmount, SalesPriceAmountStndCode, PropertyUseStndCode, LoadID
FROM tm QUALIFY row_number() OVER (PARTITION BY TransId ORDER BY LoadID DESC, _ord DESC) = 1
