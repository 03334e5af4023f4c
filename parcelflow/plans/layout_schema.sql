SELECT family, TableName AS table_name, CAST(count(*) AS INTEGER) AS field_count,
  string_agg(FieldName || ' ' || CASE WHEN lower(DateType) IN ('smallint', 'bigint') THEN 'bigint' ELSE 'string' END, ', ' ORDER BY position) AS schema
FROM layout GROUP BY 1, 2
