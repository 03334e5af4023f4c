WITH regions AS (
  SELECT DISTINCT lpad(trim(zipcode), 5, '0') AS region FROM zip_requests
  WHERE regexp_full_match(trim(zipcode), '[0-9]{1,5}')
)
SELECT r.region,
  (SELECT count(*) FROM asmt_main a WHERE a.PropertyZip = r.region) AS properties,
  (SELECT count(*) FROM trans_property t WHERE t.PropertyZip = r.region) AS deed_rows,
  (SELECT count(*) FROM asmt_main a WHERE a.PropertyZip = r.region) + (SELECT count(*) FROM trans_property t WHERE t.PropertyZip = r.region) > 0 AS has_data
FROM regions r
