WITH RECURSIVE named AS (SELECT DISTINCT TransId, ImportParcelID AS p FROM trans_property WHERE ImportParcelID IS NOT NULL),
e AS (SELECT DISTINCT a.p AS s, b.p AS d FROM named a JOIN named b ON a.TransId = b.TransId),
reach(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM reach r JOIN e ON e.s = r.d)
SELECT s AS ImportParcelID, min(d) AS group_id, count(DISTINCT d) AS group_size FROM reach GROUP BY s
