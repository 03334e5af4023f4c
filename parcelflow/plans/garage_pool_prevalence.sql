WITH p AS (SELECT DISTINCT PropertyZip AS region, RowID FROM asmt_main),
x AS (SELECT region, count(*) AS properties,
        count(*) FILTER (WHERE RowID IN (SELECT RowID FROM asmt_garage)) AS with_garage,
        count(*) FILTER (WHERE RowID IN (SELECT RowID FROM asmt_pool)) AS with_pool
      FROM p GROUP BY region)
SELECT region, properties, with_garage, with_pool, with_garage / properties AS garage_share, with_pool / properties AS pool_share FROM x
