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
ps AS (SELECT * FROM sales WHERE price IS NOT NULL AND sale_date IS NOT NULL),
pairs AS (
  SELECT ImportParcelID, TransId AS first_trans_id, RecordingDate AS first_date, sale_date AS d1, price AS p1,
    lead(TransId) OVER w AS second_trans_id, lead(RecordingDate) OVER w AS second_date,
    lead(sale_date) OVER w AS d2, lead(price) OVER w AS p2
  FROM ps WINDOW w AS (PARTITION BY ImportParcelID ORDER BY sale_date, TransId)
)
SELECT ImportParcelID, first_trans_id, second_trans_id, CAST(d2 - d1 AS INTEGER) AS days_between,
  CAST(p1 AS DECIMAL(18,2)) AS first_price, CAST(p2 AS DECIMAL(18,2)) AS second_price,
  CAST(p2 - p1 AS DECIMAL(18,2)) AS price_change
FROM pairs WHERE second_trans_id IS NOT NULL AND d2 - d1 BETWEEN 0 AND 365
