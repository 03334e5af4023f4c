SELECT t.PropertyZip AS deed_zip, a.PropertyZip AS assessor_zip, count(*) AS pairs, count(DISTINCT t.TransId) AS trans_ids
FROM trans_property t JOIN asmt_main a ON a.ImportParcelID = t.ImportParcelID
WHERE t.PropertyZip IS NOT NULL AND a.PropertyZip IS NOT NULL AND t.PropertyZip <> a.PropertyZip
GROUP BY 1, 2
