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
assessed AS (
  SELECT m.ImportParcelID, v.AssessmentYear AS year, arg_max(v.value, v._ord) AS value
  FROM (SELECT *, TRY_CAST(TotalAssessedValue AS DECIMAL(18,2)) AS value, row_number() OVER () AS _ord FROM asmt_value) v
  JOIN asmt_main m ON m.RowID = v.RowID WHERE v.value > 0 GROUP BY ALL
),
rated AS (
  SELECT s.region, year(s.sale_date) AS year, CAST(s.price AS DOUBLE) AS paid, CAST(a.value AS DOUBLE) AS value,
    CAST(a.value AS DOUBLE) / CAST(s.price AS DOUBLE) AS ratio
  FROM (SELECT *, count(*) OVER (PARTITION BY TransId) AS parcels FROM sales) s
  JOIN assessed a ON a.ImportParcelID = s.ImportParcelID AND a.year = year(s.sale_date)
  WHERE s.parcels = 1 AND s.price IS NOT NULL
),
medians AS (
  SELECT region, year, quantile_disc(ratio, 0.5) AS m FROM rated GROUP BY region, year
)
SELECT r.region, CAST(r.year AS INTEGER) AS year, count(*) AS sales, any_value(m) AS median_ratio,
  100 * avg(abs(ratio - m)) / any_value(m) AS cod, avg(ratio) / (sum(value) / sum(paid)) AS prd
FROM rated r JOIN medians q ON r.region IS NOT DISTINCT FROM q.region AND r.year = q.year GROUP BY r.region, r.year
