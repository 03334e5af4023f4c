WITH m AS (SELECT RowID, PropertyZip, CASE WHEN regexp_full_match(trim(PropertyAddressLatitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLatitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(PropertyAddressLongitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLongitude) AS DOUBLE) END AS lon FROM asmt_main),
c AS (SELECT PropertyZip, avg(lat) AS imputed_lat, avg(lon) AS imputed_long FROM m
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND PropertyZip IS NOT NULL GROUP BY 1),
x AS (SELECT DISTINCT RowID, PropertyZip FROM m WHERE lat IS NULL OR lon IS NULL)
SELECT x.RowID, x.PropertyZip AS region, c.imputed_lat, c.imputed_long FROM x LEFT JOIN c ON c.PropertyZip = x.PropertyZip
