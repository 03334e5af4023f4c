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
pairs AS (
  SELECT a.PropertyZip AS region, CAST(TRY_CAST(a.TaxAmount AS DECIMAL(18,2)) AS DOUBLE) / CAST(s.price AS DOUBLE) AS rate
  FROM sales s JOIN asmt_main a ON a.ImportParcelID = s.ImportParcelID
  WHERE s.price IS NOT NULL AND year(s.sale_date) IN (2018, 2019)
    AND TRY_CAST(a.TaxAmount AS DECIMAL(18,2)) > 0 AND a.PropertyZip IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY rate) AS rk, count(*) OVER (PARTITION BY region) AS n FROM pairs)
SELECT region, count(*) AS pairs, max(rate) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS median_rate
FROM r GROUP BY region
