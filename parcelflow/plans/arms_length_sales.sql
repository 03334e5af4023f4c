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
      nullif(trim(regexp_replace(LastName, '[ \t\n\x0B\f\r]+', ' ', 'g')), ''))) AS name FROM trans_name)
  WHERE name IS NOT NULL
),
reasons AS (
  SELECT ImportParcelID, TransId,
    CASE WHEN price IS NULL THEN 'no_price'
         WHEN count(*) OVER (PARTITION BY TransId) > 1 THEN 'several_parcels'
         WHEN TransId NOT IN (SELECT TransId FROM names WHERE PartyType = 'SELLER')
           OR TransId NOT IN (SELECT TransId FROM names WHERE PartyType = 'BUYER') THEN 'unknown_parties'
         WHEN TransId IN (SELECT s.TransId FROM names s JOIN names b USING (TransId, name)
           WHERE s.PartyType = 'SELLER' AND b.PartyType = 'BUYER') THEN 'related_parties' END AS reason
  FROM sales
)
SELECT ImportParcelID, TransId, reason IS NULL AS arms_length, reason FROM reasons
