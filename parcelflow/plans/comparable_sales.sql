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
pts AS (
  SELECT ImportParcelID, arg_min(lat, RowID) AS lat, arg_min(lon, RowID) AS lon FROM (
    SELECT ImportParcelID, RowID, CASE WHEN regexp_full_match(trim(PropertyAddressLatitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLatitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(PropertyAddressLongitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(PropertyAddressLongitude) AS DOUBLE) END AS lon
    FROM asmt_main WHERE ImportParcelID IS NOT NULL)
  WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1),
c AS (SELECT s.TransId, s.ImportParcelID, s.region, s.sale_date, p.lat, p.lon
      FROM sales s JOIN pts p ON p.ImportParcelID = s.ImportParcelID
      WHERE s.price IS NOT NULL AND s.sale_date IS NOT NULL AND s.region IS NOT NULL),
pairs AS (
  SELECT a.TransId AS subject_trans_id, a.ImportParcelID AS subject_parcel_id, b.TransId AS comp_trans_id,
    b.ImportParcelID AS comp_parcel_id,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_m
  FROM c a JOIN c b ON b.region = a.region AND b.ImportParcelID <> a.ImportParcelID
    AND a.sale_date - b.sale_date BETWEEN 1 AND 365
  WHERE year(a.sale_date) = 2019)
SELECT subject_trans_id, subject_parcel_id, rank, comp_trans_id, comp_parcel_id, distance_m FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject_trans_id, subject_parcel_id
    ORDER BY distance_m, comp_trans_id, comp_parcel_id) AS INTEGER) AS rank FROM pairs)
WHERE rank <= 5
