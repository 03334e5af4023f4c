WITH v AS (SELECT DISTINCT * FROM trans_main)
SELECT TransId, count(*) AS versions, min(LoadID) AS first_load, max(LoadID) AS last_load,
  concat_ws(',', CASE WHEN count(DISTINCT FIPS) + max(CASE WHEN FIPS IS NULL THEN 1 ELSE 0 END) > 1 THEN 'FIPS' END, CASE WHEN count(DISTINCT State) + max(CASE WHEN State IS NULL THEN 1 ELSE 0 END) > 1 THEN 'State' END, CASE WHEN count(DISTINCT County) + max(CASE WHEN County IS NULL THEN 1 ELSE 0 END) > 1 THEN 'County' END, CASE WHEN count(DISTINCT DataClassStndCode) + max(CASE WHEN DataClassStndCode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DataClassStndCode' END, CASE WHEN count(DISTINCT RecordingDate) + max(CASE WHEN RecordingDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'RecordingDate' END, CASE WHEN count(DISTINCT RecordingDocumentNumber) + max(CASE WHEN RecordingDocumentNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'RecordingDocumentNumber' END, CASE WHEN count(DISTINCT DocumentDate) + max(CASE WHEN DocumentDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DocumentDate' END, CASE WHEN count(DISTINCT SalesPriceAmount) + max(CASE WHEN SalesPriceAmount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SalesPriceAmount' END, CASE WHEN count(DISTINCT SalesPriceAmountStndCode) + max(CASE WHEN SalesPriceAmountStndCode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SalesPriceAmountStndCode' END, CASE WHEN count(DISTINCT PropertyUseStndCode) + max(CASE WHEN PropertyUseStndCode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyUseStndCode' END) AS changed_columns
FROM v GROUP BY TransId HAVING count(*) >= 2
