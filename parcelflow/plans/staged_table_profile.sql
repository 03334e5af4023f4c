SELECT 'asmt_main' AS table_name, (SELECT count(*) FROM asmt_main) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM asmt_main)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT RowID FROM asmt_main WHERE RowID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM asmt_main WHERE RowID IS NULL) AS null_keys
UNION ALL
SELECT 'asmt_building' AS table_name, (SELECT count(*) FROM asmt_building) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM asmt_building)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT RowID FROM asmt_building WHERE RowID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM asmt_building WHERE RowID IS NULL) AS null_keys
UNION ALL
SELECT 'asmt_sale' AS table_name, (SELECT count(*) FROM asmt_sale) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM asmt_sale)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT RowID FROM asmt_sale WHERE RowID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM asmt_sale WHERE RowID IS NULL) AS null_keys
UNION ALL
SELECT 'asmt_garage' AS table_name, (SELECT count(*) FROM asmt_garage) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM asmt_garage)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT RowID FROM asmt_garage WHERE RowID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM asmt_garage WHERE RowID IS NULL) AS null_keys
UNION ALL
SELECT 'asmt_pool' AS table_name, (SELECT count(*) FROM asmt_pool) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM asmt_pool)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT RowID FROM asmt_pool WHERE RowID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM asmt_pool WHERE RowID IS NULL) AS null_keys
UNION ALL
SELECT 'trans_property' AS table_name, (SELECT count(*) FROM trans_property) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM trans_property)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT TransId FROM trans_property WHERE TransId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM trans_property WHERE TransId IS NULL) AS null_keys
UNION ALL
SELECT 'trans_main' AS table_name, (SELECT count(*) FROM trans_main) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM trans_main)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT TransId FROM trans_main WHERE TransId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM trans_main WHERE TransId IS NULL) AS null_keys
