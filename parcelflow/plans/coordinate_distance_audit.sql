WITH t AS (SELECT TransId, PropertySequenceNumber, ImportParcelID, PropertyAddressLatitude AS lat_t, PropertyAddressLongitude AS lon_t,
    CASE WHEN regexp_full_match(trim(PropertyAddressLatitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLatitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(PropertyAddressLongitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLongitude) AS DOUBLE) END AS lon FROM trans_property),
a AS (SELECT RowID, ImportParcelID, PropertyAddressLatitude AS lat_t, PropertyAddressLongitude AS lon_t,
    CASE WHEN regexp_full_match(trim(PropertyAddressLatitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLatitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(PropertyAddressLongitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLongitude) AS DOUBLE) END AS lon FROM asmt_main)
SELECT t.TransId, t.PropertySequenceNumber, a.RowID, (t.lat_t = a.lat_t AND t.lon_t = a.lon_t) AS text_match,
  2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(a.lat) - radians(t.lat)) / 2), 2)
    + cos(radians(t.lat)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(t.lon)) / 2), 2)))) AS distance_m
FROM t JOIN a ON a.ImportParcelID = t.ImportParcelID
WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL AND a.lat IS NOT NULL AND a.lon IS NOT NULL
