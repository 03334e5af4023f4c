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
  SELECT m.PropertyZip AS region, m.ImportParcelID, s.RecordingDate, TRY_CAST(s.SalesPriceAmount AS DECIMAL(18,2)) AS amount
  FROM asmt_sale s JOIN asmt_main m ON m.RowID = s.RowID WHERE m.ImportParcelID IS NOT NULL)
SELECT region, count(*) AS pairs,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sales d WHERE d.ImportParcelID = pairs.ImportParcelID
                                  AND d.RecordingDate = pairs.RecordingDate)) AS date_matched,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sales d WHERE d.ImportParcelID = pairs.ImportParcelID
                                  AND d.RecordingDate = pairs.RecordingDate
                                  AND TRY_CAST(d.SalesPriceAmount AS DECIMAL(18,2)) = pairs.amount)) AS price_matched
FROM pairs GROUP BY region
