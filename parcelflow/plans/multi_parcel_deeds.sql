WITH tm AS (SELECT *, row_number() OVER () AS _ord FROM trans_main),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransId ORDER BY LoadID DESC, _ord DESC) AS rn FROM tm)
  WHERE rn = 1
),
p AS (SELECT TransId, count(DISTINCT ImportParcelID) AS parcels, count(DISTINCT PropertyZip) AS zips
      FROM trans_property GROUP BY TransId)
SELECT p.TransId, p.parcels, p.zips, c.SalesPriceAmount FROM p JOIN cur c ON c.TransId = p.TransId WHERE p.parcels >= 2
