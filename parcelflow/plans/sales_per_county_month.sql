WITH tm AS (SELECT *, row_number() OVER () AS _ord FROM trans_main),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransId ORDER BY LoadID DESC, _ord DESC) AS rn FROM tm)
  WHERE rn = 1
),
d AS (SELECT FIPS, CASE WHEN regexp_full_match(RecordingDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(RecordingDate AS DATE) END AS d,
        CASE WHEN TRY_CAST(SalesPriceAmount AS DECIMAL(18,2)) > 0 THEN TRY_CAST(SalesPriceAmount AS DECIMAL(18,2)) END AS p
      FROM cur)
SELECT FIPS, strftime(d, '%Y-%m') AS month, count(*) AS deeds, count(p) AS priced_deeds,
  CAST(sum(p) AS DECIMAL(18,2)) AS total_price
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
