WITH ag AS (SELECT *, row_number() OVER () AS _ord FROM asmt_garage),
ap AS (SELECT *, row_number() OVER () AS _ord FROM asmt_pool),
g AS (
  SELECT RowID, BuildingOrImprovementNumber,
    string_agg(GarageStndCode, ',' ORDER BY _ord) AS GarageStndCode,
    arg_min(GarageAreaSqFt, _ord) FILTER (WHERE GarageAreaSqFt IS NOT NULL) AS GarageAreaSqFt,
    arg_min(GarageNoOfCars, _ord) FILTER (WHERE GarageNoOfCars IS NOT NULL) AS GarageNoOfCars
  FROM ag WHERE RowID IS NOT NULL AND BuildingOrImprovementNumber IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT RowID, BuildingOrImprovementNumber,
    string_agg(PoolStndCode, ',' ORDER BY _ord) AS PoolStndCode,
    arg_min(PoolSize, _ord) FILTER (WHERE PoolSize IS NOT NULL) AS PoolSize
  FROM ap WHERE RowID IS NOT NULL AND BuildingOrImprovementNumber IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM g
