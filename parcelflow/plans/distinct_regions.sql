SELECT PropertyZip AS region, count(*) AS properties FROM asmt_main GROUP BY 1
