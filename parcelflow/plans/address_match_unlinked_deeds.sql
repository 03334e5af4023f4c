WITH c AS (
  SELECT TransId, PropertySequenceNumber, PropertyZip, upper(regexp_replace(trim(PropertyFullStreetAddress), ' +', ' ', 'g')) AS addr
  FROM trans_property WHERE ImportParcelID IS NULL AND PropertyFullStreetAddress IS NOT NULL AND PropertyZip IS NOT NULL),
a AS (SELECT DISTINCT ImportParcelID, PropertyZip, upper(regexp_replace(trim(PropertyFullStreetAddress), ' +', ' ', 'g')) AS addr
      FROM asmt_main WHERE ImportParcelID IS NOT NULL),
m AS (SELECT c.TransId, c.PropertySequenceNumber, count(DISTINCT a.ImportParcelID) AS k, min(a.ImportParcelID) AS ImportParcelID
      FROM c JOIN a ON a.PropertyZip = c.PropertyZip AND a.addr = c.addr GROUP BY 1, 2)
SELECT TransId, PropertySequenceNumber, ImportParcelID FROM m WHERE k = 1
