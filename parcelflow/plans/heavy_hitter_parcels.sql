WITH c AS (SELECT ImportParcelID, count(*) AS f FROM trans_property WHERE ImportParcelID IS NOT NULL GROUP BY 1)
SELECT ImportParcelID, f AS estimated_rows FROM c
WHERE f >= 0.0005 * (SELECT count(*) FROM trans_property WHERE ImportParcelID IS NOT NULL)
