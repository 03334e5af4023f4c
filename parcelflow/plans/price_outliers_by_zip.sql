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
s AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY price) AS rk, count(*) OVER (PARTITION BY region) AS n
      FROM sales WHERE price IS NOT NULL AND region IS NOT NULL),
m AS (SELECT region, CAST(max(price) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS DECIMAL(18,2)) AS zip_median
      FROM s GROUP BY region)
SELECT s.ImportParcelID, s.TransId, s.region, CAST(s.price AS DECIMAL(18,2)) AS price, m.zip_median,
  CAST(s.price AS DOUBLE) / CAST(m.zip_median AS DOUBLE) AS ratio
FROM s JOIN m ON m.region = s.region
WHERE s.price > m.zip_median * 10 OR s.price < m.zip_median / 10
