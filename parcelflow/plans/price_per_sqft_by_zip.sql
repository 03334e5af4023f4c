WITH tm AS (SELECT *, row_number() OVER () AS _ord FROM trans_main),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransId ORDER BY LoadID DESC, _ord DESC) AS rn FROM tm)
  WHERE rn = 1
),
sales AS (
  SELECT p.TransId, p.ImportParcelID, p.region, c.RecordingDate, c.SalesPriceAmount, c.FIPS,
    CASE WHEN TRY_CAST(c.SalesPriceAmount AS DECIMAL(18,2)) > 0
         THEN TRY_CAST(c.SalesPriceAmount AS DECIMAL(18,2)) END AS price,
    CASE WHEN regexp_full_match(c.RecordingDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(c.RecordingDate AS DATE) END AS sale_date
  FROM (SELECT TransId, ImportParcelID, min(PropertyZip) AS region
        FROM trans_property WHERE ImportParcelID IS NOT NULL GROUP BY TransId, ImportParcelID) p
  JOIN cur c ON c.TransId = p.TransId
),
owners AS (SELECT DISTINCT ImportParcelID, RowID FROM asmt_main WHERE ImportParcelID IS NOT NULL),
b AS (SELECT DISTINCT * FROM asmt_building),
areas AS (SELECT o.ImportParcelID, sum(TRY_CAST(b.BuildingAreaSqFt AS BIGINT)) AS area
          FROM owners o JOIN b ON b.RowID = o.RowID GROUP BY 1),
x AS (SELECT s.region, CAST(s.price AS DOUBLE) / a.area AS ppsf FROM sales s JOIN areas a ON a.ImportParcelID = s.ImportParcelID
      WHERE s.price IS NOT NULL AND a.area > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY ppsf) AS rk, count(*) OVER (PARTITION BY region) AS n FROM x)
SELECT region, count(*) AS sales, max(ppsf) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS median_ppsf
FROM r GROUP BY region
