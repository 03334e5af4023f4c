SELECT t.PropertyZip AS region, count(*) AS deed_rows, count(t.ImportParcelID) AS with_parcel_id,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM asmt_main a WHERE a.ImportParcelID = t.ImportParcelID AND a.PropertyZip = t.PropertyZip)) AS linked_same_zip,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM asmt_main a WHERE a.ImportParcelID = t.ImportParcelID)) AS linked_any_zip,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM asmt_main a WHERE a.ImportParcelID = t.ImportParcelID AND a.PropertyZip = t.PropertyZip)) / count(*) AS link_rate
FROM trans_property t GROUP BY 1
