WITH d AS (SELECT RowID, max(NoOfBuildings) AS declared FROM asmt_main GROUP BY RowID),
f AS (SELECT RowID, count(DISTINCT BuildingOrImprovementNumber) AS found FROM asmt_building GROUP BY RowID)
SELECT d.RowID, d.declared, coalesce(f.found, 0) AS found FROM d LEFT JOIN f ON f.RowID = d.RowID
WHERE d.declared IS NULL OR d.declared <> coalesce(f.found, 0)
