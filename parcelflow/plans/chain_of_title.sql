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
names AS (
  SELECT DISTINCT TransId, PartyType, name FROM (
    SELECT TransId, PartyType, upper(coalesce(nullif(trim(regexp_replace(NonIndividualName, '[ \t\n\x0B\f\r]+', ' ', 'g')), ''),
      nullif(trim(regexp_replace(concat_ws(' ', FirstMiddleName, LastName), '[ \t\n\x0B\f\r]+', ' ', 'g')), ''))) AS name FROM trans_name)
  WHERE name IS NOT NULL
),
steps AS (
  SELECT ImportParcelID, TransId, row_number() OVER w AS position, lag(TransId) OVER w AS previous
  FROM sales WHERE sale_date IS NOT NULL WINDOW w AS (PARTITION BY ImportParcelID ORDER BY sale_date, TransId)
)
SELECT ImportParcelID, TransId, CAST(position AS INTEGER) AS position, previous AS previous_trans_id,
  CASE WHEN position = 1 THEN 'first'
       WHEN TransId NOT IN (SELECT TransId FROM names WHERE PartyType = 'SELLER')
         OR previous NOT IN (SELECT TransId FROM names WHERE PartyType = 'BUYER') THEN 'unknown'
       WHEN EXISTS (SELECT 1 FROM names s JOIN names b ON s.name = b.name WHERE s.TransId = steps.TransId
         AND s.PartyType = 'SELLER' AND b.TransId = steps.previous AND b.PartyType = 'BUYER') THEN 'linked'
       ELSE 'broken' END AS link
FROM steps
