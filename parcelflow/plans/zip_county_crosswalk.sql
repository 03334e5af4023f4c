WITH c AS (SELECT PropertyZip AS region, FIPS, count(*) AS properties FROM asmt_main WHERE PropertyZip IS NOT NULL GROUP BY 1, 2)
SELECT region, FIPS, properties, properties / sum(properties) OVER (PARTITION BY region) AS share FROM c
