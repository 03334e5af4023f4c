WITH regions AS (
  SELECT DISTINCT lpad(trim(zipcode), 5, '0') AS region FROM zip_requests
  WHERE regexp_full_match(trim(zipcode), '[0-9]{1,5}')
),
m AS (SELECT a.RowID, r.region FROM asmt_main a JOIN regions r ON a.PropertyZip = r.region),
mk AS (SELECT DISTINCT RowID, region FROM m),
p AS (SELECT t.TransId, r.region FROM trans_property t JOIN regions r ON t.PropertyZip = r.region),
pk AS (SELECT DISTINCT TransId, region FROM p),
c AS (
  SELECT 'asmt_main' AS table_name, region, count(*) AS n FROM m GROUP BY 2
  UNION ALL SELECT 'trans_property', region, count(*) FROM p GROUP BY 2
  UNION ALL SELECT 'asmt_building', k.region, count(*) FROM asmt_building x JOIN mk k ON k.RowID = x.RowID GROUP BY 2
  UNION ALL SELECT 'asmt_sale', k.region, count(*) FROM asmt_sale x JOIN mk k ON k.RowID = x.RowID GROUP BY 2
  UNION ALL SELECT 'asmt_garage', k.region, count(*) FROM asmt_garage x JOIN mk k ON k.RowID = x.RowID GROUP BY 2
  UNION ALL SELECT 'asmt_pool', k.region, count(*) FROM asmt_pool x JOIN mk k ON k.RowID = x.RowID GROUP BY 2
  UNION ALL SELECT 'trans_main', k.region, count(*) FROM trans_main x JOIN pk k ON k.TransId = x.TransId GROUP BY 2
),
t AS (SELECT unnest(['asmt_main', 'asmt_building', 'asmt_sale', 'asmt_garage', 'asmt_pool', 'trans_property', 'trans_main']) AS table_name)
SELECT t.table_name, r.region, coalesce(c.n, 0) AS row_count
FROM regions r, t LEFT JOIN c ON c.table_name = t.table_name AND c.region = r.region
