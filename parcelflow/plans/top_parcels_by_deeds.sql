WITH c AS (SELECT ImportParcelID, count(DISTINCT TransId) AS deeds FROM trans_property WHERE ImportParcelID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY deeds DESC, ImportParcelID) AS INTEGER) AS rank, ImportParcelID, deeds
FROM c QUALIFY rank <= 100
