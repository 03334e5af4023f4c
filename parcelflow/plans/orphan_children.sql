SELECT 'asmt_building' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM asmt_main m WHERE m.RowID = c.RowID)) AS orphan_rows FROM asmt_building c
UNION ALL
SELECT 'asmt_sale', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM asmt_main m WHERE m.RowID = c.RowID)) FROM asmt_sale c
UNION ALL
SELECT 'asmt_garage', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM asmt_building b WHERE b.RowID = c.RowID
  AND b.BuildingOrImprovementNumber = c.BuildingOrImprovementNumber)) FROM asmt_garage c
UNION ALL
SELECT 'asmt_pool', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM asmt_building b WHERE b.RowID = c.RowID
  AND b.BuildingOrImprovementNumber = c.BuildingOrImprovementNumber)) FROM asmt_pool c
UNION ALL
SELECT 'trans_property', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trans_main m WHERE m.TransId = c.TransId)) FROM trans_property c
UNION ALL
SELECT 'trans_main', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trans_property p WHERE p.TransId = c.TransId)) FROM trans_main c
