WITH d AS (SELECT LoadID, CASE WHEN regexp_full_match(RecordingDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(RecordingDate AS DATE) END AS d FROM trans_main)
SELECT LoadID, CAST((LoadID // 100) * 12 + LoadID % 100 - (year(d) * 12 + month(d)) AS INTEGER) AS lag_months,
  count(*) AS rows
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
