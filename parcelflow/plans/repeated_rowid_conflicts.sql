SELECT RowID, count(*) AS copies,
  concat_ws(',', CASE WHEN count(DISTINCT RowID) + max(CASE WHEN RowID IS NULL THEN 1 ELSE 0 END) > 1 THEN 'RowID' END, CASE WHEN count(DISTINCT ImportParcelID) + max(CASE WHEN ImportParcelID IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ImportParcelID' END, CASE WHEN count(DISTINCT FIPS) + max(CASE WHEN FIPS IS NULL THEN 1 ELSE 0 END) > 1 THEN 'FIPS' END, CASE WHEN count(DISTINCT State) + max(CASE WHEN State IS NULL THEN 1 ELSE 0 END) > 1 THEN 'State' END, CASE WHEN count(DISTINCT County) + max(CASE WHEN County IS NULL THEN 1 ELSE 0 END) > 1 THEN 'County' END, CASE WHEN count(DISTINCT ExtractDate) + max(CASE WHEN ExtractDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ExtractDate' END, CASE WHEN count(DISTINCT AssessorParcelNumber) + max(CASE WHEN AssessorParcelNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'AssessorParcelNumber' END, CASE WHEN count(DISTINCT UnformattedAssessorParcelNumber) + max(CASE WHEN UnformattedAssessorParcelNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'UnformattedAssessorParcelNumber' END, CASE WHEN count(DISTINCT ParcelSequenceNumber) + max(CASE WHEN ParcelSequenceNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ParcelSequenceNumber' END, CASE WHEN count(DISTINCT PropertyHouseNumber) + max(CASE WHEN PropertyHouseNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyHouseNumber' END, CASE WHEN count(DISTINCT PropertyStreetPreDirectional) + max(CASE WHEN PropertyStreetPreDirectional IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyStreetPreDirectional' END, CASE WHEN count(DISTINCT PropertyStreetName) + max(CASE WHEN PropertyStreetName IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyStreetName' END, CASE WHEN count(DISTINCT PropertyStreetSuffix) + max(CASE WHEN PropertyStreetSuffix IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyStreetSuffix' END, CASE WHEN count(DISTINCT PropertyStreetPostDirectional) + max(CASE WHEN PropertyStreetPostDirectional IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyStreetPostDirectional' END, CASE WHEN count(DISTINCT PropertyBuildingNumber) + max(CASE WHEN PropertyBuildingNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyBuildingNumber' END, CASE WHEN count(DISTINCT PropertyFullStreetAddress) + max(CASE WHEN PropertyFullStreetAddress IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyFullStreetAddress' END, CASE WHEN count(DISTINCT PropertyCity) + max(CASE WHEN PropertyCity IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyCity' END, CASE WHEN count(DISTINCT PropertyState) + max(CASE WHEN PropertyState IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyState' END, CASE WHEN count(DISTINCT LegalLotNumber) + max(CASE WHEN LegalLotNumber IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LegalLotNumber' END, CASE WHEN count(DISTINCT LegalBlock) + max(CASE WHEN LegalBlock IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LegalBlock' END, CASE WHEN count(DISTINCT LegalSubdivisionName) + max(CASE WHEN LegalSubdivisionName IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LegalSubdivisionName' END, CASE WHEN count(DISTINCT LotSizeAcres) + max(CASE WHEN LotSizeAcres IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LotSizeAcres' END, CASE WHEN count(DISTINCT LotSizeSquareFeet) + max(CASE WHEN LotSizeSquareFeet IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LotSizeSquareFeet' END, CASE WHEN count(DISTINCT TaxAmount) + max(CASE WHEN TaxAmount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'TaxAmount' END, CASE WHEN count(DISTINCT TaxYear) + max(CASE WHEN TaxYear IS NULL THEN 1 ELSE 0 END) > 1 THEN 'TaxYear' END, CASE WHEN count(DISTINCT TaxDelinquencyYear) + max(CASE WHEN TaxDelinquencyYear IS NULL THEN 1 ELSE 0 END) > 1 THEN 'TaxDelinquencyYear' END, CASE WHEN count(DISTINCT NoOfBuildings) + max(CASE WHEN NoOfBuildings IS NULL THEN 1 ELSE 0 END) > 1 THEN 'NoOfBuildings' END, CASE WHEN count(DISTINCT CensusTract) + max(CASE WHEN CensusTract IS NULL THEN 1 ELSE 0 END) > 1 THEN 'CensusTract' END, CASE WHEN count(DISTINCT PropertyZip4) + max(CASE WHEN PropertyZip4 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyZip4' END, CASE WHEN count(DISTINCT PropertyZip) + max(CASE WHEN PropertyZip IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyZip' END, CASE WHEN count(DISTINCT PropertyAddressLatitude) + max(CASE WHEN PropertyAddressLatitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyAddressLatitude' END, CASE WHEN count(DISTINCT PropertyAddressLongitude) + max(CASE WHEN PropertyAddressLongitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyAddressLongitude' END, CASE WHEN count(DISTINCT PropertyAddressCensusTractAndBlock) + max(CASE WHEN PropertyAddressCensusTractAndBlock IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PropertyAddressCensusTractAndBlock' END) AS differing_columns
FROM asmt_main GROUP BY RowID HAVING count(*) > 1
